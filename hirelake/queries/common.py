"""Input and warehouse setup helpers shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.gold import publish_gold
from hirelake.jobs.ingest import land_responses
from hirelake.jobs.refresh import Warehouse
from hirelake.jobs.silver import load_postings
from hirelake.plans.postings import enrich, latest_feed_postings
from hirelake.schemas import JOB_COLUMNS
from hirelake.sources import dataset
from hirelake.sources.scratch import create_scratch_dir
from hirelake.sources.table import Table

# Default ingestion timestamp for queries that load postings, fixed to keep results reproducible.
RUN_TIME = datetime(2026, 1, 15, tzinfo=UTC)


def stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored postings with enough partitions for parallel text extraction."""
    return dataset.ensure_min_partitions(
        dataset.job_postings(spark, data_dir), "job_id"
    )


def silver_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings enriched with skills, years of experience and education."""
    return enrich(stored_postings(spark, data_dir))


def feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job columns of the latest feed record for each posting."""
    return latest_feed_postings(dataset.posting_feed(spark, data_dir)).select(
        *JOB_COLUMNS
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse.under(create_scratch_dir(spark, "warehouse"))


def create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and ingest the logged API responses into its bronze layer."""
    warehouse = create_empty_warehouse(spark)
    land_responses(dataset.api_responses(spark, data_dir), warehouse.bronze)
    return warehouse


def create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the stored postings into its silver table."""
    warehouse = create_empty_warehouse(spark)
    load_postings(stored_postings(spark, data_dir), warehouse.silver)
    return warehouse


def create_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with `create_silver_warehouse` and publish its gold tables."""
    warehouse = create_silver_warehouse(spark, data_dir)
    publish_gold(spark, warehouse.silver, warehouse.gold)
    return warehouse


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a table in a new scratch directory and read it back."""
    table = Table(df.sparkSession, create_scratch_dir(df.sparkSession, name))
    table.replace(df)
    return table.read()
