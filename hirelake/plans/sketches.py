"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from hirelake.functions.dates import week_start
from hirelake.functions.text import name_key
from hirelake.plans.postings import explode_skills, filter_positive_pay

# A theta sketch keeps the 2^14 smallest hashes, in at most 128 KB. It is exact up to that many
# values and has a standard error of 0.8% beyond. Input order and duplicates do not affect it.
SKETCH_BITS = 14

# Merge per-task sketches into this many groups first, so that no single task merges them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return spark_partition_id() % MERGE_GROUPS


def _distinct_sketches(df: DataFrame, value_col: str, *group_cols: str) -> DataFrame:
    """Return each group's row `count` and a `sketch` of its distinct non-null values."""
    # Hash first because the sketch ignores empty strings, which are valid IDs.
    hashed = when(col(value_col).isNotNull(), xxhash64(value_col))
    return (
        df.groupBy(*group_cols, _merge_group())
        .agg(
            count("*").alias("count"),
            theta_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), _union_sketches())
    )


def _union_sketches() -> Column:
    return theta_union_agg("sketch", SKETCH_BITS).alias("sketch")


def posting_sketches(feed: DataFrame) -> DataFrame:
    """Build a `sketch` of distinct job IDs per publisher and fetch week."""
    records = feed.filter(
        "job_id IS NOT NULL AND job_publisher IS NOT NULL"
    ).withColumns(
        {"publisher": col("job_publisher"), "week_start": week_start("fetched_at")}
    )
    return _distinct_sketches(records, "job_id", "publisher", "week_start").drop(
        "count"
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Union the sketches in each group. A posting in several sketches is counted once."""
    return sketches.groupBy(*group_cols).agg(_union_sketches())


def distinct_postings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings per publisher and week, per publisher and overall.

    Expects the output of `posting_sketches`.
    """
    by_publisher = merge_sketches(sketches, "publisher")
    overall = merge_sketches(by_publisher.withColumn("scope", lit("all")), "scope")
    return (
        sketches.withColumn("scope", lit("week"))
        .unionByName(
            by_publisher.withColumn("scope", lit("publisher")), allowMissingColumns=True
        )
        .unionByName(overall, allowMissingColumns=True)
        .withColumn("distinct_postings", theta_sketch_estimate("sketch"))
        .select("scope", "publisher", "week_start", "distinct_postings")
    )


def employers_per_skill(silver: DataFrame) -> DataFrame:
    """Return the exact posting count and approximate distinct employer count per skill."""
    normalized = silver.withColumn("employer", name_key("employer_name"))
    sketches = _distinct_sketches(
        explode_skills(normalized, "employer"), "employer", "skill"
    )
    employer_count = theta_sketch_estimate("sketch").alias("employers")
    return sketches.select("skill", col("count").alias("posting_count"), employer_count)


def salary_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles per skill, within `rank_error`."""
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    values = percentile_approx(
        "mid_salary_annual", list(probs.values()), round(1 / rank_error)
    )
    return (
        explode_skills(filter_positive_pay(silver), "mid_salary_annual")
        .groupBy("skill")
        .agg(
            count("*").alias("posting_count"),
            *(values[index].alias(name) for index, name in enumerate(probs)),
        )
    )


def frequent_employers(
    feed: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all employers with at least `share` of feed records, and none below `share - error`.

    Counts come from a frequent-items sketch whose size depends only on `error`.
    """
    # The sketch's error is at most 3.5 / size of the row count. Limiting it to half of `error`
    # lets the threshold sit midway between `share - error` and `share`.
    size = math.ceil(7 / error)
    threshold = share - error / 2
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {size}), {math.ceil(2 / threshold)})"
    return (
        feed.filter("employer_name IS NOT NULL")
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(employer_name, {size})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(expr(top_k).alias("top"), F.sum("rows").alias("rows"))
        .select("rows", inline("top").alias("employer_name", "deliveries"))
        .filter(col("deliveries") >= col("rows") * threshold)
        .drop("rows")
    )
