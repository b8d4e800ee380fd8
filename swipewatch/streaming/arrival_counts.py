"""Streaming jobs that emit trailing arrival counts per customer without waiting for a watermark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_micros, when

from swipewatch import storage
from swipewatch.functions.verdicts import NO_REASON, rule_reason
from swipewatch.operators.json_decoding import decode_json
from swipewatch.operators.trailing import TrailingSum, with_trailing_sums
from swipewatch.schema import LEAST_LONG, LONG, POSITION_COLUMNS
from swipewatch.settings import ALERT_TRIGGER, AMOUNT_THRESHOLD, DAY_MS, VelocityRule
from swipewatch.sinks.base import Batch, Sink
from swipewatch.streaming.history import MICROS_PER_MS, ArrivalHistory
from swipewatch.streaming.service import Output, StreamService, Transform

_DAY_MICROS = DAY_MS * MICROS_PER_MS


def _to_arrivals(df: DataFrame, archived: bool) -> DataFrame:
    return df.withColumns(
        {
            "arrival": unix_micros("received_at"),
            "archived": lit(archived),
            "arrivals": lit(1).cast(LONG),
        }
    )


class ArrivalCounter:
    """A sink that adds trailing counts to each batch, writes it out, then updates the history."""

    def __init__(
        self,
        history: ArrivalHistory,
        counts: Mapping[str, TrailingSum],
        row_id: Sequence[str],
        postprocess: Transform,
        output: Sink,
    ) -> None:
        self._history = history
        self._counts = counts
        self._row_id = row_id
        self._finish, self._output = postprocess, output
        self._horizons = sorted(
            {trailing_sum.horizon for trailing_sum in counts.values()}
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        arrivals_df = _to_arrivals(df, archived=False)
        min_arrival, max_arrival = arrivals_df.agg(
            F.min("arrival"), F.max("arrival")
        ).first()
        if min_arrival is None:
            return
        # The history is updated last, so a retried batch found there was already written out.
        if not (batch.maybe_repeated and self._history.holds(batch.label)):
            customers_df = arrivals_df.select("customer_id").distinct()
            with storage.Scratch() as scratch:
                history_df = scratch.store(
                    self._history.recall(
                        customers_df, min_arrival, max_arrival, self._horizons
                    )
                )
                counts_df = self._count(arrivals_df, history_df).select(
                    *df.columns, *self._counts
                )
                self._output.write(self._finish(counts_df), batch)
        retention_cutoff = max_arrival - self._horizons[-1]
        self._history.add(
            arrivals_df.filter(col("arrival") > retention_cutoff), batch.label
        )
        self._history.forget_until(retention_cutoff)

    def _count(self, arrivals_df: DataFrame, history_df: DataFrame) -> DataFrame:
        # Break ties on arrival time by sorting history rows before the current batch's rows.
        min_row_id = {name: lit(LEAST_LONG) for name in self._row_id}
        return with_trailing_sums(
            arrivals_df.unionByName(
                history_df.withColumns(min_row_id), allowMissingColumns=True
            ),
            ["customer_id"],
            self._counts,
            time="arrival",
            row_id=self._row_id,
        ).filter(isnotnull("received_at"))


def rule_labeller(
    history: ArrivalHistory,
    row_id: Sequence[str],
    output: Sink,
    threshold: float,
    velocity: VelocityRule,
) -> Sink:
    """Build a sink that adds trailing counts and labels rows by the amount and velocity rules."""
    counts = {
        "count_60s": TrailingSum(col("arrivals"), velocity.horizon_ms * MICROS_PER_MS),
        "count_24h": TrailingSum(col("arrivals"), _DAY_MICROS),
    }
    reason = rule_reason(col("count_60s") >= velocity.min_previous, threshold)

    def add_fraud_labels(df: DataFrame) -> DataFrame:
        return df.withColumns({"is_fraud": reason != NO_REASON, "fraud_reason": reason})

    return ArrivalCounter(history, counts, row_id, add_fraud_labels, output)


def start_rule_labelling(
    service: StreamService,
    deliveries: DataFrame,
    *,
    output: Sink,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
    history: ArrivalHistory | None = None,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Label every delivery by the amount and velocity rules, windowing on `received_at`.

    Callers that restart the job repeatedly should pass the same `history` instance each time.
    """
    history = history or ArrivalHistory(service.spark, service.checkpoint_dir)
    labeller = rule_labeller(history, ["record_id"], output, threshold, velocity)
    input_df = deliveries.select(
        "record_id", "received_at", "transaction_id", "customer_id", "amount"
    )
    service.start(
        "labelling",
        input_df,
        [Output("labels", labeller)],
        trigger=trigger,
        reread=True,
    )


def start_activity_counts(
    service: StreamService,
    records: DataFrame,
    archive: DataFrame,
    *,
    output: Sink,
    history: ArrivalHistory | None = None,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Add the customer's trailing 24-hour arrival count, archive included, to each JSON record.

    `archive` only needs to cover the 24 hours before the first record. It is loaded once, on the
    first start. `from_archive` is the part of `count_24h` that came from the archive.
    """
    counts = {
        "from_archive": TrailingSum(
            when(col("archived"), col("arrivals")), _DAY_MICROS
        ),
        "count_24h": TrailingSum(col("arrivals"), _DAY_MICROS),
    }
    history = history or ArrivalHistory(service.spark, service.checkpoint_dir)
    history.seed(_to_arrivals(archive, archived=True))
    counter = ArrivalCounter(history, counts, POSITION_COLUMNS, lambda df: df, output)
    input_df = decode_json(records, fields=["customer_id"]).filter(
        isnotnull("customer_id")
    )
    service.start(
        "activity", input_df, [Output("counts", counter)], trigger=trigger, reread=True
    )
