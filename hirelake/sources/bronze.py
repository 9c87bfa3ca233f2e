"""Readers for bronze documents, which have a `response_id`, `fetched_at` and raw `body`."""

from enum import StrEnum

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from hirelake import schemas
from hirelake.functions.dates import utc_date

# File names often contain the fetch timestamp. Hadoop cannot open a local file with a colon in
# its name unless the checksum file lookup is disabled.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class BronzeLayout(StrEnum):
    """Storage layout of a bronze directory."""

    # Parquet partitioned by fetch date, as written by the ingest job.
    PARQUET = "parquet"
    # One JSON document per file, identified by file name and modification time.
    JSON = "json"


def read_bronze(
    spark: SparkSession, path: str, layout: BronzeLayout = BronzeLayout.PARQUET
) -> DataFrame:
    """Read all documents in a bronze directory."""
    return _load_documents(spark.read, path, layout)


def stream_bronze(
    spark: SparkSession,
    path: str,
    layout: BronzeLayout = BronzeLayout.PARQUET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a bronze directory as a stream, processing each file once."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if layout == BronzeLayout.JSON:
        # A file's mtime is its fetch time, and by default Spark skips files arriving over a week late.
        reader = reader.option("maxFileAge", "36500d")
    return _load_documents(reader, path, layout)


def _load_documents(
    reader: DataFrameReader | DataStreamReader, path: str, layout: BronzeLayout
) -> DataFrame:
    if BronzeLayout(layout) is BronzeLayout.PARQUET:
        return reader.schema(schemas.BRONZE_SCHEMA).parquet(path)
    modified_at = col("_metadata.file_modification_time")
    raw_df = reader.options(**_NO_LOCAL_CHECKSUMS).text(path, wholetext=True)
    return raw_df.select(
        col("_metadata.file_name").alias("response_id"),
        modified_at.alias("fetched_at"),
        col("value").alias("body"),
        utc_date(modified_at).alias("fetch_date"),
    )
