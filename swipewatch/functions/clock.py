"""UTC time arithmetic, independent of the session time zone and safe for any producer timestamp."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_millis,
    try_subtract,
    unix_millis,
    when,
)

from swipewatch.schema import GREATEST_LONG, LEAST_LONG
from swipewatch.settings import DAY_MS

# Spark stores timestamps as 64-bit microseconds.
_MAX_TIMESTAMP_MS = GREATEST_LONG // 1000

# Capture groups: (1) date, hour and minute; (2) seconds and fraction; (3) UTC offset.
_ISO_8601 = r"\A([+-]?\d{4,6}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, including for negative (pre-1970) values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def whole_days_between(start_ms: Column, end_ms: Column) -> Column:
    """Count full 24-hour periods, even when subtracting the timestamps would overflow."""
    day_ms = lit(DAY_MS)
    partial_day = (pmod(end_ms, day_ms) < pmod(start_ms, day_ms)).cast("long")
    return floor_div(end_ms, DAY_MS) - floor_div(start_ms, DAY_MS) - partial_day


def millis_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    in_range = epoch_ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS)
    return timestamp_millis(when(in_range, epoch_ms))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_millis(timestamp), DAY_MS).cast("int"))


def transaction_time() -> Column:
    """Return the message's event time as a timestamp."""
    return millis_to_timestamp(col("timestamp"))


def event_date() -> Column:
    return to_utc_date(transaction_time())


def received_date() -> Column:
    return to_utc_date("received_at")


def delivery_delay_ms() -> Column:
    """Return the delay from event time to arrival, which is negative for future-dated messages."""
    received_ms = unix_millis("received_at")
    event_ms = col("timestamp")
    on_overflow = when(event_ms < received_ms, GREATEST_LONG).when(
        event_ms > received_ms, LEAST_LONG
    )
    return coalesce(try_subtract(received_ms, event_ms), on_overflow)


def is_on_time(allowed_lateness_ms: int) -> Column:
    """Check that the delivery delay is non-negative and below the allowed lateness. Never null."""
    return coalesce(delivery_delay_ms().between(0, allowed_lateness_ms - 1), lit(False))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. A missing offset defaults to UTC."""

    def extract_group(group: int, default: str | None) -> Column:
        extracted = regexp_extract(text, _ISO_8601, group)
        return when(extracted != "", extracted).otherwise(default)

    return concat(
        extract_group(1, None), extract_group(2, ":00"), extract_group(3, "Z")
    ).try_cast("timestamp")
