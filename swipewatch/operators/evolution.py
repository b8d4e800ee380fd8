"""Schema evolution between V1 and V2 messages, including field defaults."""

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from swipewatch.schema import (
    FIELD_DEFAULTS,
    MESSAGE_V1,
    MESSAGE_V2,
    VERDICT_FIELDS,
    field_paths,
)
from swipewatch.storage import materialize

_FIELD_TYPES = dict(field_paths(MESSAGE_V2))


def _get_default_value(path: str) -> Column:
    value = FIELD_DEFAULTS[path]
    return (create_map() if value == {} else lit(value)).cast(_FIELD_TYPES[path])


def _needs_default(path: str) -> Column:
    parent_path, _, _ = path.rpartition(".")
    is_null = col(path).isNull()
    return is_null & col(parent_path).isNotNull() if parent_path else is_null


def count_needed_defaults() -> Column:
    """Count the fields in each row that `with_defaults` would fill."""
    return reduce(add, [_needs_default(path).cast("int") for path in FIELD_DEFAULTS])


def with_defaults(
    transactions: DataFrame, paths: Iterable[str] = tuple(FIELD_DEFAULTS)
) -> DataFrame:
    """Fill null fields with their schema defaults. A null parent struct stays null."""
    columns: dict[str, Column] = {}
    for path in paths:
        name, _, subfield = path.partition(".")
        value = coalesce(path, _get_default_value(path))
        columns[name] = (
            columns.get(name, col(name)).withField(subfield, value)
            if subfield
            else value
        )
    return transactions.withColumns(columns)


def as_v2(
    transactions: DataFrame, missing_fields: Iterable[str] = VERDICT_FIELDS
) -> DataFrame:
    """Add the V2 fields missing from V1 rows as typed null columns."""
    return transactions.withColumns(
        {name: lit(None).cast(_FIELD_TYPES[name]) for name in missing_fields}
    )


def as_v1(transactions: DataFrame) -> DataFrame:
    """Select only the 17 fields of the V1 schema."""
    return transactions.select(*MESSAGE_V1.names)


def migrate(legacy: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the archive with the V1 transactions it lacks, as V2 rows with an `origin` column.

    All-null rows come from undecodable messages and are not migrated.
    """
    # Null IDs never match and would skew the join by landing in a single task.
    has_id = col("transaction_id").isNotNull()
    legacy_ids, archived_ids = (
        df.filter(has_id).select("transaction_id").distinct()
        for df in (legacy, archive)
    )
    # Materialize the shared IDs so Spark can broadcast a small set or split a skewed join key.
    shared_ids = materialize(
        legacy_ids.join(archived_ids, "transaction_id", "left_semi")
    )
    legacy_only_df = legacy.filter(has_id).join(
        shared_ids, "transaction_id", "left_anti"
    )
    migrated_df = as_v2(legacy_only_df.unionByName(legacy.filter(~has_id)))

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select(lit(origin).alias("origin"), *MESSAGE_V2.names)

    has_content = reduce(or_, [col(name).isNotNull() for name in MESSAGE_V2.names])
    combined_df = with_origin(archive, "archive").unionByName(
        with_origin(migrated_df, "legacy")
    )
    return with_defaults(combined_df.filter(has_content), VERDICT_FIELDS)
