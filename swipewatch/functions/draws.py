"""Deterministic sampling by row key hash, so reruns and task retries give the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_PROBABILITY_BUCKETS = 1_000_000


def _hash_to_bucket(key: Column, salt: str, num_buckets: Column) -> Column:
    return pmod(xxhash64(key, lit(salt)), num_buckets)


def sample_bernoulli(key: Column, salt: str, probability: float) -> Column:
    """Return true with the given probability. Different salts give independent samples."""
    return _hash_to_bucket(key, salt, lit(_PROBABILITY_BUCKETS)) < round(
        probability * _PROBABILITY_BUCKETS
    )


def sample_uniform_score(key: Column, salt: str, low: float, high: float) -> Column:
    """Sample a score with two decimal places uniformly from `low` to `high`, inclusive."""
    scaled_low = round(low * 100)
    scaled_high = round(high * 100)
    return (
        scaled_low + _hash_to_bucket(key, salt, lit(scaled_high - scaled_low + 1))
    ) / 100
