"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. See each stage and its operators
for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.llm.frames import workspace
from swipewatch.llm.jobs import read_corpus, plan_default_mixture
from swipewatch.llm.language_id import (
    compute_code_length_limits,
    keep_known_languages,
    train_language_model,
)
from swipewatch.llm.mixing import apply_mixture
from swipewatch.llm.near_dedup import drop_near_duplicates
from swipewatch.llm.packing import pack_documents
from swipewatch.llm.substring_dedup import drop_repeated_passages
from swipewatch.storage import ManagedFolder, releasing_tables

# Minimum passage length. The byte threshold (about 50 short words) covers scripts without spaces.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled languages and drop documents that match none of them."""
    model = train_language_model(docs)
    return keep_known_languages(
        docs, model, limits=compute_code_length_limits(docs, model)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents left empty as a result."""
    return drop_repeated_passages(docs, window=PASSAGE_BYTES, words=PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight. A document sampled twice yields two rows with the same id."""
    return apply_mixture(docs, plan_default_mixture(docs), shard_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack rows into 1024-token sequences, returning the segments with their ids."""
    return pack_documents(docs, capacity=1024, separator_id=0)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared storage.

    Intermediate tables are deleted once nothing depends on them. Only the final result is kept.
    """
    docs = read_corpus(spark, sf_dir)
    previous_tables = []
    with workspace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            with releasing_tables():
                docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_tables)
            previous_tables = [docs]
        with releasing_tables():
            return ManagedFolder(spark, "sequences").store(
                STAGES[-1][1](spark, docs, sf_dir)
            )
