"""Corpus table schemas and helpers for reading, keying and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hirelake.sources.scratch import stored

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Keys are fixed-width, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select("doc_id", null_to_empty("text").alias("text"))


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from `doc_id` and a hash of the text.

    The key distinguishes documents with null or duplicate IDs and is stable across task retries.
    """
    return struct(
        docs["doc_id"].alias("doc_id"),
        xxhash64(null_to_empty(docs["text"])).alias("text_hash"),
    )


def with_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID column and materialize the result to keep the IDs stable."""
    return stored(rows.withColumn(name, monotonically_increasing_id()))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count materialized keys and add a broadcast hint if small. Larger sets use a shuffle join."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against the `doc` keys in `rejected`, which should be materialized."""
    return docs.join(
        broadcast_if_small(rejected), document_key(docs) == rejected["doc"], "left_anti"
    )
