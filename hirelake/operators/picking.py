"""Filter wide Parquet tables using joins and windows without shuffling the full rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, broadcast, col, expr

from hirelake.operators.keyed import fingerprint
from hirelake.operators.skew import BROADCAST_BYTES

# The size of Spark's bitmaps.
_BITMAP_BYTES = 4096


def picked(scan: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `filter_rows`, which must only drop rows, to a plain Parquet scan.

    The filter reads only the columns it needs. Its result is broadcast to a second scan as bitmaps
    with one bit per row. Tables with too many rows or files for that are filtered directly.
    """
    if scan.count() // 8 + len(scan.inputFiles()) * _BITMAP_BYTES > BROADCAST_BYTES:
        return filter_rows(scan)
    indexed = scan.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "bitmap_bucket_number(_metadata.row_index + 1) AS _bucket",
        "bitmap_bit_position(_metadata.row_index + 1) AS _bit",
    ).withColumn("_part", fingerprint(["_file", "_bucket"]))
    selected_by_bucket = filter_rows(indexed).groupBy(
        col("_part").alias("_chosen_part")
    )
    bitmaps = selected_by_bucket.agg(bitmap_construct_agg("_bit").alias("_bitmap"))
    byte_sql = "int(conv(hex(substring(_bitmap, int(_bit DIV 8) + 1, 1)), 16, 10))"
    is_selected = expr(
        f"_part = _chosen_part AND getbit({byte_sql}, int(_bit % 8)) = 1"
    )
    return indexed.join(broadcast(bitmaps), is_selected, "left_semi").select(
        scan.columns
    )
