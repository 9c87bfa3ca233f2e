"""End-to-end pipeline run: responses to bronze, bronze to silver, silver to gold."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.changes import ChangeLog
from hirelake.jobs.gold import correct_gold, publish_gold, find_stale_tables
from hirelake.jobs.ingest import IngestReport, land_responses
from hirelake.jobs.silver import MergeReport, load_silver
from hirelake.sources import files
from hirelake.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Storage paths of the bronze, silver and gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Warehouse":
        """Return the default layout under a root folder."""
        return cls(f"{root}/bronze", f"{root}/silver/job_postings", f"{root}/gold")


@dataclass(frozen=True)
class RefreshReport:
    """Results of each pipeline stage. `published` lists the gold tables that were replaced."""

    ingest: IngestReport
    merge: MergeReport
    published: list[str]


def refresh_stale_gold(
    spark: SparkSession, warehouse: Warehouse, incremental: bool = False
) -> list[str]:
    """Publish only the stale gold tables and return their names.

    Silver commits its change marker together with the merge, so gold catches up even if the run
    that changed silver was interrupted and the current run made no changes.
    """
    stale_tables = find_stale_tables(spark, warehouse.silver, warehouse.gold)
    publish = correct_gold if incremental else publish_gold
    publish(spark, warehouse.silver, warehouse.gold, stale_tables)
    return stale_tables


def refresh(
    responses_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    aliases: DataFrame | None = None,
) -> RefreshReport:
    """Ingest the responses, merge all of bronze into silver, and rebuild gold if silver changed.

    A failed stage raises an exception, so downstream stages do not run.
    """
    spark = responses_df.sparkSession
    ingest_report = land_responses(responses_df, warehouse.bronze)
    merge_report = load_silver(
        spark, warehouse.bronze, warehouse.silver, run_time, aliases=aliases
    )
    return RefreshReport(
        ingest_report, merge_report, refresh_stale_gold(spark, warehouse)
    )


def unused_folders(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """List the silver and gold folders that are safe to delete while no job is running."""
    gold_names = files.list_matching_names(spark, f"{warehouse.gold}/*")
    tables = [Table(spark, warehouse.silver), ChangeLog(spark, warehouse.silver).table]
    tables += (Table(spark, f"{warehouse.gold}/{name}") for name in gold_names)
    return [
        folder
        for table in tables
        if table.latest()
        for folder in table.unused_folders()
    ]
