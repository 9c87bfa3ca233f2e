"""Task count estimates for stages that sort far more data than they read.

Spark starts with a fixed number of partitions and only coalesces them, based on compressed size.
When a stage multiplies its rows, per-task memory would therefore grow with the input.
"""

import math

from pyspark.sql import SparkSession

TASK_BYTES = 128 * 1024 * 1024


def estimate_task_count(spark: SparkSession, rows: int, row_bytes: int) -> int:
    """Return a task count that uses all cores and limits each task's sort to about `TASK_BYTES`."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / rows_per_task(row_bytes)),
    )


def rows_per_task(row_bytes: int) -> int:
    """Return the target number of rows per sort task for the given row size."""
    return max(TASK_BYTES // row_bytes, 1)
