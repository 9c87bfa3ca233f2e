"""Previews and merge dry runs for a batch of deduplicated postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from hirelake.operators.keyed import fingerprint, merge_metrics
from hirelake.plans.postings import enrich
from hirelake.schemas import (
    CONTENT_COLUMNS,
    EDUCATION_COLUMN,
    INGESTED_AT,
    MIN_YEARS_COLUMN,
)


def batch_size(batch: DataFrame) -> DataFrame:
    """Return a single row with the posting count as `batch_rows`."""
    return batch.select(count("*").alias("batch_rows"))


def preview(batch: DataFrame, n: int = 100) -> DataFrame:
    """Return the first `n` postings by `job_id`, with their extracted columns and the batch size.

    Extraction runs only on those `n` descriptions.
    """
    return enrich(batch.orderBy("job_id").limit(n)).select(
        row_number().over(Window.orderBy("job_id")).cast("bigint").alias("position"),
        "job_id",
        "job_title",
        "employer_name",
        "skills",
        MIN_YEARS_COLUMN,
        EDUCATION_COLUMN,
        batch_size(batch).scalar().alias("batch_rows"),
    )


def merge_summary(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row of merge counts and flags. Only `content_changed` requires a gold rebuild."""
    return merge_metrics(
        target, batch, ["job_id"], fingerprint(CONTENT_COLUMNS)
    ).selectExpr(
        "inserted",
        "updated",
        "inserted + updated AS rows_changed",
        "modified",
        "untouched",
        "inserted + updated + untouched AS silver_rows",
        "inserted + updated > 0 AS silver_rows_changed",
        "inserted + modified > 0 AS content_changed",
    )


def change_log(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Preview a merge of deduplicated feed records, with one row per new posting or changed field.

    A change is `stale` when its record was fetched before the target row was written.
    """

    def build_change(column: str, kind: Column) -> Column:
        return struct(lit(column).alias("column_name"), kind.alias("change_kind"))

    def detect_field_change(column: str) -> Column:
        old, new = col("old")[column], col(column)
        kind = (
            when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("replaced")
        )
        return when(~old.eqNullSafe(new), build_change(column, kind))

    changes = when(
        col("old").isNull(), array(build_change("job_id", lit("inserted")))
    ).otherwise(array_compact(array(*map(detect_field_change, CONTENT_COLUMNS))))
    is_stale = coalesce(col("fetched_at") < col(INGESTED_AT), lit(False))
    # Descriptions dominate the table size, so compare their hashes to avoid shuffling the text.
    text_hash = when(
        col("job_description").isNotNull(), fingerprint(["job_description"])
    )
    before, after = (
        df.withColumn("job_description", text_hash) for df in (target, batch)
    )
    before = before.select("job_id", INGESTED_AT, struct(*CONTENT_COLUMNS).alias("old"))
    return after.join(before, "job_id", "left").select(
        "job_id", inline(changes), "record_id", is_stale.alias("stale")
    )
