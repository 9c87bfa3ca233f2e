"""Readers for the five input tables, each a file or directory at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas

SCHEMAS = {
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "posting_feed": schemas.POSTING_FEED_SCHEMA,
    "job_postings": schemas.JOB_POSTINGS_SCHEMA,
    "skill_aliases": schemas.SKILL_ALIASES_SCHEMA,
    "dashboard_choices": schemas.DASHBOARD_CHOICES_SCHEMA,
}


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read API responses, one row per logged request. Rows sharing a `response_id` are duplicates."""
    return _read_table(spark, data_dir, "api_responses")


def posting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, one row per posting observation. Rows sharing a `record_id` are duplicates."""
    return _read_table(spark, data_dir, "posting_feed")


def job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored postings, one typed row per `job_id`, without the extracted columns."""
    return _read_table(spark, data_dir, "job_postings")


def skill_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-defined skill dictionary, one row per term."""
    return _read_table(spark, data_dir, "skill_aliases")


def dashboard_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard filter settings, one row per view."""
    return _read_table(spark, data_dir, "dashboard_choices")


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` only if the DataFrame has fewer partitions than the default parallelism.

    Compressed text is small on disk but slow to search, so a few files could bottleneck on one core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
