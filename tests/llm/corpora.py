"""Small synthetic corpora for the tests."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from swipewatch.schema import LONG, TEXT, build_schema
from tests.building import create_dataframe

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)

# Column names the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block bucket carried_1 check copy count cut data digest draw epoch fingerprint ids "
    "kept key lang_pred leader matches n_bytes offset own rank row score shard size slot spans "
    "start verdict"
).split()


def generate_text(seed: int, words: int, alphabet: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(words)
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    records = []
    for doc_id, text, *rest in rows:
        lang, source = (*rest, *("en", "web")[len(rest) :])
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return create_dataframe(
        spark,
        (dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records),
        DOCUMENT_SCHEMA,
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, a dotted column name and a map column."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"a.b": lit(1), "notes": create_map(lit(1), lit(2))}
    )


def build_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty/blank/long texts, and duplicate IDs and rows."""
    duplicate_row = (5, generate_text(5, 120), "en", "web")
    return [
        (0, None, "en", "web"),
        (1, "", None, "web"),
        (2, " \t\n\x0b\x0c\r ", "en", None),
        (3, "ÉCOLE Ünï 漢字 🙂 x\x00y", None, None),
        (4, generate_text(4, 60_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(6, 90), "en", "web"),
        (6, generate_text(60, 80), "en", "books"),
        (None, generate_text(7, 100), "en", "web"),
        (None, None, None, None),
        (-(2**63), "one", "en", "web"),
        (2**63 - 1, "12 34", "en", "web"),
    ]


def generate_clustered_keys(seed: int) -> list[int]:
    """Generate 64-bit keys: a full subtrie, plus bit-flip walks from min, max and random keys."""
    rng = random.Random(seed)
    keys = set(range(1 << 40, (1 << 40) + 40))
    for key in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))):
        for _ in range(15):
            keys.add(key)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                key ^= 1 << bit
    return sorted(keys)


def to_signed_int64(key: int) -> int:
    return key - (key >> 63 << 64)
