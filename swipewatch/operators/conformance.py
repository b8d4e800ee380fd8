"""Validate messages against their schema and report data quality metrics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_values,
    octet_length,
    replace,
    size,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType

from swipewatch.functions.clock import received_date
from swipewatch.operators.json_decoding import value_text, with_json_object
from swipewatch.schema import (
    MESSAGE_V2,
    NON_NULL_FIELDS,
    REQUIRED_FIELDS,
    ENUM_SYMBOLS,
    TEXT,
    build_schema,
)

VALID = "valid"


def value_bytes() -> Column:
    return zeroifnull(octet_length("record_value")).cast("long")


def _is_unknown_symbol(field: str) -> Column:
    return ~col(field).isin(*ENUM_SYMBOLS[field])


def _first_and_last_received() -> list[Column]:
    return [
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ]


def _is_missing_required_field() -> Column:
    return reduce(or_, [col(f"message.{path}").isNull() for path in REQUIRED_FIELDS])


def _has_unknown_symbol() -> Column:
    return reduce(
        or_,
        [~col(f"message.{field}").isin(*ENUM_SYMBOLS[field]) for field in ENUM_SYMBOLS],
    )


def violates_schema() -> Column:
    """Check for a null `message`, missing required field or unknown enum symbol. Never null."""
    return _is_missing_required_field() | _has_unknown_symbol()


def validate(records: DataFrame) -> DataFrame:
    """Add the decoded `message`, `value_bytes` and a `status` naming the first validation error."""
    status = (
        when(value_bytes() == 0, "empty")
        .when(col("message").isNull(), "malformed")
        .when(col("mistyped"), "wrong_type")
        .when(_is_missing_required_field(), "missing_required")
        .when(_has_unknown_symbol(), "unknown_symbol")
        .otherwise(VALID)
    )
    parsed_df = with_json_object(records, MESSAGE_V2, value_text())
    return parsed_df.withColumns({"value_bytes": value_bytes(), "status": status}).drop(
        "mistyped"
    )


def find_unknown_symbols(deliveries: DataFrame) -> DataFrame:
    """Return each unknown enum value with its count and first and last received times."""
    candidates = [
        struct(
            lit(field).alias("field_name"),
            when(_is_unknown_symbol(field), col(field)).alias("bad_value"),
        )
        for field in ENUM_SYMBOLS
    ]
    return (
        deliveries.filter(reduce(or_, map(_is_unknown_symbol, ENUM_SYMBOLS)))
        .select("received_at", inline(array(*candidates)))
        .filter(col("bad_value").isNotNull())
        .groupBy("field_name", "bad_value")
        .agg(count("*").alias("violations"), *_first_and_last_received())
    )


def count_required_field_nulls(transactions: DataFrame) -> DataFrame:
    """Count nulls in each field that the schema declares non-nullable, in a single scan."""
    null_counts = [
        struct(lit(path).alias("field_name"), count_if(isnull(path)).alias("null_rows"))
        for path in NON_NULL_FIELDS
    ]
    return (
        transactions.agg(
            array(*null_counts).alias("fields"), count("*").alias("total_rows")
        )
        .select(inline("fields"), "total_rows")
        .withColumn("null_share", zeroifnull(try_divide("null_rows", "total_rows")))
    )


def count_schema_versions(records: DataFrame) -> DataFrame:
    """Count records by received date and schema version. Any non-null `is_fraud` implies V2."""
    version = (
        when(col("message").isNull(), "unreadable")
        .when(col("message.is_fraud").isNull(), "V1")
        .otherwise("V2")
    )
    date_window = Window.partitionBy("received_date")
    return (
        with_json_object(records, build_schema(is_fraud=TEXT), value_text())
        .groupBy(
            received_date().alias("received_date"), version.alias("schema_version")
        )
        .agg(count("*").alias("messages"))
        .withColumn("share", col("messages") / F.sum("messages").over(date_window))
    )


def last_entry_per_key(keys: Column, values: Column) -> Column:
    """Zip the arrays into (`key`, `value`) entries, keeping the last entry for duplicate keys."""
    entries = arrays_zip(keys.alias("key"), values.alias("value"))

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    all_distinct = size(array_distinct(keys)) == size(keys)
    return when(all_distinct, entries).otherwise(F.filter(entries, is_last))


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile top-level keys and their JSON types to reveal added, renamed and retyped fields."""
    # Parsed as strings, "true" and true are identical. Adding a space after every quote marks
    # string values and is harmless after a closing quote. Field names come from the original JSON.
    marked_json = replace(value_text(), lit('"'), lit('" '))
    first_char = substring("value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        with_json_object(records, MapType(TEXT, TEXT), marked_json)
        .filter(isnotnull("message"))
        .withColumn("names", json_object_keys(value_text()))
        .select("*", inline(last_entry_per_key(col("names"), map_values("message"))))
        .groupBy(col("key").alias("field_name"), json_type.alias("json_type"))
        .agg(count("*").alias("messages"), *_first_and_last_received())
        .withColumn("declared", col("field_name").isin(MESSAGE_V2.names))
    )
