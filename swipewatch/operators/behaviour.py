"""Build customer profiles and detect anomalies from each customer's transaction history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    try_subtract,
    when,
)

from swipewatch.functions.clock import millis_to_timestamp, whole_days_between
from swipewatch.functions.geo import great_circle_km, has_valid_coordinates
from swipewatch.functions.money import (
    add_up,
    money_to_double,
    cents,
    mean_amount,
    build_money,
    vast,
)
from swipewatch.functions.verdicts import is_alert
from swipewatch.operators.running import (
    RunningAggregate,
    count_before,
    max_before,
    min_before,
    sum_before,
    with_running,
)
from swipewatch.settings import AMOUNT_THRESHOLD, HOUR_MS

OUTSIZE_FACTOR, MIN_HISTORY = 10, 5
MIN_JUMP_KM, MAX_SPEED_KMH = 500, 1000

# Aggregate function used for each column when merging a customer's partial profiles.
_PROFILE_MERGE_FUNCTIONS = {
    "transaction_count": F.sum,
    "amounts": F.sum,
    "total": add_up,
    "first_timestamp": F.min,
    "last_timestamp": F.max,
    "alerts": F.sum,
}


def _with_history(deliveries: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    valid_df = deliveries.filter(isnotnull("customer_id") & isnotnull("timestamp"))
    return with_running(
        valid_df, ["customer_id"], ["timestamp", "record_id"], **aggregates
    )


def _prior_amount_aggregates(condition: Column) -> dict[str, RunningAggregate]:
    return {
        "amounts": count_before(condition),
        "cents_before": sum_before(when(condition, cents())),
        "vast_before": sum_before(when(condition, vast())),
    }


def _prior_mean_amount() -> Column:
    return mean_amount(
        build_money(col("cents_before"), col("vast_before")), col("amounts")
    )


def profile_features(deliveries: DataFrame) -> DataFrame:
    """Compute point-in-time customer features per transaction, using only earlier transactions."""
    history_df = _with_history(
        deliveries,
        previous_transactions=count_before(),
        **_prior_amount_aggregates(isnotnull("amount")),
        first_timestamp=min_before(col("timestamp")),
    )
    first_seen = least("first_timestamp", "timestamp")
    return history_df.select(
        "record_id",
        "customer_id",
        "timestamp",
        "previous_transactions",
        _prior_mean_amount().alias("average_transaction_amount"),
        whole_days_between(first_seen, col("timestamp")).alias("account_age_days"),
    )


def _is_payment() -> Column:
    return col("amount") >= 0.01


def _is_amount_outlier(factor: int, min_history: int) -> Column:
    fits_in_cents = vast().isNull() & (col("vast_before") == 0)
    # Cross-multiply to compare against the mean without losing precision to division.
    exceeds_exact = cents() * col("amounts") > col("cents_before") * factor
    exceeds_limit = when(fits_in_cents, exceeds_exact).otherwise(
        col("amount") > _prior_mean_amount() * factor
    )
    return (col("amounts") >= min_history) & exceeds_limit


def find_amount_outliers(
    deliveries: DataFrame, factor: int = OUTSIZE_FACTOR, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Find payments that exceed `factor` times the mean of the customer's earlier payments."""
    history_df = _with_history(
        deliveries.filter(_is_payment()), **_prior_amount_aggregates(lit(True))
    )
    outliers_df = history_df.filter(_is_amount_outlier(factor, min_history))
    return outliers_df.select(
        "record_id",
        "customer_id",
        money_to_double(build_money()).alias("amount"),
        col("amounts").alias("history_count"),
        _prior_mean_amount().alias("history_average"),
    ).withColumn("ratio", col("amount") / col("history_average"))


def _is_in_person() -> Column:
    return ~col("is_online") & has_valid_coordinates(col("location"))


def _visit_struct() -> Column:
    return struct("timestamp", "record_id", "location.latitude", "location.longitude")


def _travel_distance_and_time() -> tuple[Column, Column]:
    """Return the distance (km) and elapsed time (ms) between `previous` and `visit`."""
    distance = great_circle_km(col("visit"), col("previous"))
    return distance, try_subtract("visit.timestamp", "previous.timestamp")


def _is_impossible_travel(min_distance_km: float, max_speed_kmh: float) -> Column:
    distance, elapsed_ms = _travel_distance_and_time()
    return (distance > min_distance_km) & (
        distance > elapsed_ms / HOUR_MS * max_speed_kmh
    )


def find_impossible_travel(
    deliveries: DataFrame,
    min_distance_km: float = MIN_JUMP_KM,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Find in-person payments too far from the customer's previous one to be reached in time."""
    visits_df = deliveries.filter(_is_in_person()).withColumn("visit", _visit_struct())
    history_df = _with_history(visits_df, previous=max_before(col("visit")))
    distance, elapsed_ms = _travel_distance_and_time()
    return history_df.filter(
        _is_impossible_travel(min_distance_km, max_speed_kmh)
    ).select(
        "record_id",
        col("previous.record_id").alias("previous_record_id"),
        "customer_id",
        distance.alias("distance_km"),
        elapsed_ms.alias("elapsed_ms"),
    )


def find_behaviour_anomalies(deliveries: DataFrame) -> DataFrame:
    """Find impossible travel (`is_jump`) and amount outliers (`is_outsized`) in a single pass."""
    visits_df = deliveries.withColumn("visit", when(_is_in_person(), _visit_struct()))
    aggregates = {
        "previous": max_before(col("visit")),
        **_prior_amount_aggregates(_is_payment()),
    }
    flags_df = _with_history(visits_df, **aggregates).select(
        "record_id",
        _is_impossible_travel(MIN_JUMP_KM, MAX_SPEED_KMH).alias("is_jump"),
        (_is_payment() & _is_amount_outlier(OUTSIZE_FACTOR, MIN_HISTORY)).alias(
            "is_outsized"
        ),
    )
    return flags_df.filter("is_jump OR is_outsized")


def profile_sums(
    transactions: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Compute partial aggregates per customer that can be combined with `merge_profile_sums`."""
    return (
        transactions.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_count"),
            count("amount").alias("amounts"),
            add_up(build_money()).alias("total"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            count_if(is_alert(threshold)).alias("alerts"),
        )
    )


def merge_profile_sums(sums: DataFrame) -> DataFrame:
    aggregates = [
        agg_fn(col(name)).alias(name)
        for name, agg_fn in _PROFILE_MERGE_FUNCTIONS.items()
    ]
    return sums.groupBy("customer_id").agg(*aggregates)


def profiles(sums: DataFrame) -> DataFrame:
    """Format profile aggregates for reporting, with the mean amount and times as timestamps."""
    total = col("total")
    return sums.select(
        "customer_id",
        "transaction_count",
        money_to_double(total).alias("total_amount"),
        mean_amount(total, col("amounts")).alias("average_transaction_amount"),
        millis_to_timestamp(col("first_timestamp")).alias("first_seen"),
        millis_to_timestamp(col("last_timestamp")).alias("last_seen"),
        "alerts",
    )
