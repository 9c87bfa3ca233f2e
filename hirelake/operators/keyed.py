"""Key-based deduplication, upserts and table comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, struct

FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`.

    Spark applies the limit in every task before the shuffle, so a hot key sends `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows by key. Faster than `dropDuplicates` on long text columns."""
    return top_n_per_key(df, [key], [key])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each non-null key."""
    non_null_df = df
    for key in keys:
        non_null_df = non_null_df.filter(col(key).isNotNull())
    return top_n_per_key(non_null_df, keys, [desc(column) for column in order_by])


def semi_join_batch(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch.

    Unlike an outer join, a semi join lets Spark broadcast a small batch and skip the target shuffle.
    """
    return target.join(batch.select(*keys), list(keys), "left_semi")


def filter_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in a much larger target. The batch is evaluated twice."""
    existing_keys = semi_join_batch(target.select(*keys), batch, keys)
    return batch.join(existing_keys, list(keys), "left_anti").select(batch.columns)


def filter_new_or_newer(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return batch rows with a new key or greater `order_by` values than the target row."""
    target_versions = target.select(*keys, struct(*order_by).alias("_stored"))
    is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
    return (
        batch.join(target_versions, list(keys), "left")
        .filter(is_newer)
        .select(batch.columns)
    )


def merge(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch into the target, replacing matched rows in full and keeping all others."""
    return batch.unionByName(target.join(batch.select(*keys), list(keys), "left_anti"))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash (`high`, `low`) for comparing rows without their full contents."""
    # xxhash64 skips nulls, so hash an explicit null flag for each column.
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def merge_metrics(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], content: Column
) -> DataFrame:
    """Return one row of upsert counts for `merge`, assuming unique keys on both sides.

    Every matched key counts as `updated`, and also as `modified` if its non-null `content` differs.
    """
    old, new = col("_old"), col("_new")
    joined = target.select(*keys, content.alias("_old")).join(
        batch.select(*keys, content.alias("_new")), list(keys), "full"
    )
    return joined.agg(
        count_if(old.isNull()).alias("inserted"),
        count_if(old.isNotNull() & new.isNotNull()).alias("updated"),
        count_if(old != new).alias("modified"),
        count_if(new.isNull()).alias("untouched"),
    )
