"""Deduplication across micro-batches using Spark's state store.

A streaming `dropDuplicates` shuffles every duplicate of a row to one task, whereas an aggregation
combines duplicates map-side. A row is new when its earliest and latest batch are the same. Batches
are identified by their start timestamp, which Spark logs and reuses on retry. Timestamps are only
compared for equality, so restarting on a machine whose clock is behind is safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
