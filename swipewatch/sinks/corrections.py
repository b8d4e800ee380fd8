"""Batch jobs that apply corrections to a lake from raw topic records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from swipewatch.operators.alerts import alert_documents
from swipewatch.operators.dedup import get_latest_versions
from swipewatch.operators.detection import detect_records
from swipewatch.operators.json_decoding import decode_json, with_message
from swipewatch.schema import MESSAGE_V2, POSITION_COLUMNS, TOPIC_ORDER, select_fields
from swipewatch.settings import AMOUNT_THRESHOLD
from swipewatch.sinks.lake import DAY_COLUMNS, Lake, collect_day_partitions
from swipewatch.sinks.swap import replace_table


def merge_records(lake: Lake, records: DataFrame, quarantine_path: str) -> None:
    """Upsert the latest JSON record for each transaction into a current-state lake.

    Records without a transaction ID are quarantined with their raw bytes.
    """
    parsed_df = with_message(records, select_fields(MESSAGE_V2, ["transaction_id"]))
    missing_id_df = parsed_df.filter(isnull("message.transaction_id")).drop("message")
    replace_table(missing_id_df, quarantine_path)
    updates_df = get_latest_versions(decode_json(records), TOPIC_ORDER).select(
        *MESSAGE_V2.names
    )
    lake.upsert(updates_df, ["transaction_id"], action="merge_action")


def reprocess_records(
    lake: Lake,
    records: DataFrame,
    alerts_path: str,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Rerun detection on JSON records, upsert them into the lake, and return the alerts table.

    The alerts table is partitioned by day, like the lake. A record's event date cannot change, so
    only the affected partitions of each are read and rewritten, unless the alerts table is new and
    needs a full backfill. Lake rows and alerts for records no longer in the topic are preserved.
    """
    detected_df = detect_records(records, threshold)
    alert_lake = Lake(records.sparkSession, alerts_path)
    partitions = lake.upsert(detected_df, TOPIC_ORDER, days_can_change=False)
    if not alert_lake.exists():
        partitions = collect_day_partitions(lake.files())
    stored_df = lake.read_only(partitions, detected_df.schema)
    documents = alert_documents(stored_df, keep=[*POSITION_COLUMNS, *DAY_COLUMNS])
    alert_lake.replace_days(partitions, documents)
    return alert_lake.read(documents.drop(*DAY_COLUMNS).schema).drop(*DAY_COLUMNS)
