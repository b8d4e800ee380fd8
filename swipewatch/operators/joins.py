"""A join that handles skewed keys without relying on adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

MAX_HOT_KEYS = 1000


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a lookup `table`, broadcasting hot keys to avoid skew.

    `table` must be unique on `keys`, with each key's row count in its `weight` column. The top
    `MAX_HOT_KEYS` keys by weight are broadcast, so no shuffled key holds more than
    1 / `MAX_HOT_KEYS` of the rows. Both inputs are scanned twice and should be materialized.
    """
    keys = list(keys)
    hot_keys = broadcast(table.orderBy(desc(weight), *keys).limit(MAX_HOT_KEYS))
    shuffle_joined = df.join(hot_keys, keys, "left_anti").join(table, keys, how)
    return shuffle_joined.unionByName(df.join(hot_keys, keys))
