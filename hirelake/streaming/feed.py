"""Read the posting feed as a stream, or replay a stored feed through a streaming job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas


def stream_feed(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed records from the Parquet files that arrive in `input_path`."""
    reader = spark.readStream.schema(schemas.POSTING_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


def split_into_batches(
    df: DataFrame, split_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into roughly equal batches by ranges of the non-null numeric `split_col`."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = df.select(percentile_approx(split_col, quantiles)).first()[0] or []
    batches = []
    for lower, upper in pairwise([None, *boundaries[:-1], None]):
        batch = df if lower is None else df.filter(split_col > lower)
        batches.append(batch if upper is None else batch.filter(split_col <= upper))
    return batches


def replay_feed(
    feed: DataFrame,
    job: Callable[[DataFrame], StreamingQuery],
    input_path: str,
    num_batches: int = 3,
) -> None:
    """Replay a stored feed through `job` in `record_id` order, simulating scheduled runs.

    The job is restarted for each batch and resumes from its checkpoint. `feed` needs only the
    columns that the job uses.
    """
    for batch in split_into_batches(feed, col("record_id"), num_batches):
        batch.write.parquet(input_path, mode="append")
        job(stream_feed(feed.sparkSession, input_path)).awaitTermination()
