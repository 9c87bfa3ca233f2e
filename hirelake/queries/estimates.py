"""Approximate queries that use bounded-size sketches with small, known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import sketches
from hirelake.queries.common import materialize_table, silver_postings
from hirelake.sources import dataset


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per publisher and week, then estimate distinct postings from the sketches."""
    weekly_sketches = sketches.posting_sketches(dataset.posting_feed(spark, data_dir))
    return sketches.distinct_postings(
        materialize_table(weekly_sketches, "posting_sketches")
    )


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill, a demand metric one large agency cannot inflate."""
    return sketches.employers_per_skill(silver_postings(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of annual salary for each skill."""
    return sketches.salary_quantiles(silver_postings(spark, data_dir))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which employers account for at least 0.5% of feed records."""
    return sketches.frequent_employers(dataset.posting_feed(spark, data_dir))
