"""Register the silver and gold tables as SQL views."""

from pyspark.sql import SparkSession

from hirelake.jobs.gold import GOLD_TABLES, read_gold
from hirelake.jobs.refresh import Warehouse
from hirelake.jobs.silver import read_silver
from hirelake.sources.names import register_view
from hirelake.sources.table import Table

SILVER_VIEW_NAME = "job_postings"


def register_views(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create temporary views over the current snapshots of silver (`job_postings`) and gold."""
    read_silver(spark, warehouse.silver).createOrReplaceTempView(SILVER_VIEW_NAME)
    for name, df in read_gold(spark, warehouse.gold)._asdict().items():
        df.createOrReplaceTempView(name)


def register_in_catalog(
    spark: SparkSession, warehouse: Warehouse, database: str
) -> list[str]:
    """Register silver and gold views in a Spark catalog database and return their qualified names.

    This only needs to run once. Each view then tracks its table's latest published version.
    """
    paths = {
        SILVER_VIEW_NAME: warehouse.silver,
        **{n: f"{warehouse.gold}/{n}" for n in GOLD_TABLES},
    }
    for name, path in paths.items():
        register_view(Table(spark, path), database, name)
    return [f"{database}.{name}" for name in paths]
