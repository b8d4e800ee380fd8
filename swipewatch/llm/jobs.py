"""Predefined corpus jobs. Each takes `(spark, data_dir)` and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from swipewatch.llm.language_id import identify_language, train_language_model
from swipewatch.llm.licenses import scan_licenses
from swipewatch.llm.mixing import cycling_weights, plan_mixture
from swipewatch.llm.near_dedup import near_duplicate_groups
from swipewatch.llm.packing import pack_documents
from swipewatch.llm.sharding import assign_shards, write_shards
from swipewatch.llm.substring_dedup import remove_duplicate_substrings
from swipewatch.llm.top_k import build_index, quantise, search_top_k
from swipewatch.llm.warc import WarcArchive
from swipewatch.sources.tables import table_path
from swipewatch.storage import ManagedFolder, size_in_bytes

MIN_TASK_BYTES = 1 << 19
ROW_GROUP_BYTES = 1 << 27


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it if it is too small to scan in parallel."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    files = df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    total_bytes = sum(size_in_bytes(spark, file) for file in files)
    num_partitions = min(parallelism, total_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if len(files) < num_partitions and total_bytes < ROW_GROUP_BYTES
        else df
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking pairs within two bits."""
    groups_df = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with their checksums."""
    chunks_df = pack_documents(
        read_corpus(spark, data_dir), capacity=1024, separator_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    docs_df = read_corpus(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs_df.filter(~is_held_out))
    return identify_language(docs_df.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 400-byte substrings and return per-document deduplication statistics.

    Fifty words rarely reach 400 bytes, so duplicate passages of more than 50 words are also
    reported, removed or not. `n_passages` is their count and `n_passage_bytes` their total size.
    """
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated_df = remove_duplicate_substrings(docs_df, window=400, mark_words=51)
    passage_bytes = expr(
        "aggregate(passages, 0L, (size, span) -> size + span.end - span.start)"
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        passage_bytes.alias("n_passage_bytes"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    num_shards: int = 64,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents to balanced shards and return each document's shard assignment."""
    output_path = output_dir or ManagedFolder(spark, "corpus").path
    sharded_df = assign_shards(read_corpus(spark, data_dir), range(num_shards))
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return write_shards(sharded_df, f"{output_path}/shards").select(
        "doc_id", "slot", "shard", text_bytes.alias("n_bytes")
    )


def plan_default_mixture(docs_df: DataFrame) -> DataFrame:
    """Plan for 150% of the word count, cycling source weights 3, 1, 2, up to two epochs each."""
    return plan_mixture(docs_df, cycling_weights(3, 1, 2), volume=1.5, max_epochs=2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report the words sampled from each document."""
    return plan_default_mixture(read_corpus(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        array_join(col("shards").cast("array<string>"), ",").alias("shards"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license notice with its coverage and span, or nulls if a document has none."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir))
    return scanned_df.select("doc_id", inline_outer("matches")).withColumnsRenamed(
        {"start": "start_byte", "end": "end_byte"}
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches across all embeddings, using every 20th `vec_id` as a query."""
    vectors_df = quantise(read_corpus(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicates as revisit records, and read back record metadata."""
    archive = WarcArchive(spark, output_dir or ManagedFolder(spark, "warc").path)
    archive.write(read_corpus(spark, data_dir, "pages"), min_revisit_bytes=100)
    return archive.read(archive.index()).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
