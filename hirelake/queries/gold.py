"""Queries that compute, publish and refresh the gold tables."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hirelake.jobs.gold import publish_gold, read_gold, read_gold_table
from hirelake.jobs.refresh import Warehouse, refresh_stale_gold, refresh
from hirelake.jobs.silver import load_postings
from hirelake.plans import dashboard, gold, postings
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import (
    RUN_TIME,
    create_empty_warehouse,
    feed_batch,
    stored_postings,
    create_gold_warehouse,
)
from hirelake.queries.silver import BRONZE_BATCH, DEDUPE_POSTINGS_SQL, SILVER_UPSERT_SQL
from hirelake.sources import dataset

# The first run of `refresh_if_changed` processes the responses fetched before this time.
FIRST_RUN_CUTOFF = datetime(2025, 11, 15, tzinfo=UTC)


def _merge_feed(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    load_postings(
        postings.with_ingested_at(feed_batch(spark, data_dir), RUN_TIME),
        warehouse.silver,
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per skill and rank the skills by demand."""
    with_skills_df = postings.with_skills(stored_postings(spark, data_dir))
    return dashboard.ranked_skills(gold.skill_demand(with_skills_df))


SKILL_DEMAND_SQL = f"""
SELECT *, row_number() OVER (ORDER BY posting_count DESC, skill) AS position
FROM {sql.skill_demand("job_postings")}
"""


def experience_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per required experience range, in ascending order of experience."""
    min_years_df = postings.with_min_years(stored_postings(spark, data_dir))
    return dashboard.ordered_experience(gold.experience_requirements(min_years_df))


EXPERIENCE_REQUIREMENTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY experience_range) AS position
FROM {sql.experience_requirements("job_postings")}
"""


def location_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean annual salary range per city, ranked by count of postings with a salary."""
    return dashboard.ranked_locations(
        gold.location_salary(dataset.job_postings(spark, data_dir))
    )


LOCATION_SALARY_TREND_SQL = f"""
SELECT *, row_number() OVER (ORDER BY posting_count DESC, state, city) AS position
FROM {sql.location_salary("job_postings")}
"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, publish the three gold tables from it, and return their union."""
    return gold.union_gold_tables(
        read_gold(spark, create_gold_warehouse(spark, data_dir).gold)
    )


SILVER_TO_GOLD_SQL = sql.gold_rows("job_postings")


def gold_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite the stored postings' gold tables with tables built from the feed."""
    existing_warehouse = create_gold_warehouse(spark, data_dir)
    feed_warehouse = create_empty_warehouse(spark)
    _merge_feed(spark, data_dir, feed_warehouse)
    publish_gold(spark, feed_warehouse.silver, existing_warehouse.gold)
    return gold.union_gold_tables(read_gold(spark, existing_warehouse.gold))


GOLD_OVERWRITE_SQL = f"WITH batch AS ({DEDUPE_POSTINGS_SQL}) {sql.gold_rows('batch')}"


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged API responses through bronze, silver and gold in an empty warehouse."""
    warehouse = create_empty_warehouse(spark)
    refresh(dataset.api_responses(spark, data_dir), warehouse, RUN_TIME)
    return gold.union_gold_tables(read_gold(spark, warehouse.gold))


RESPONSES_TO_GOLD_SQL = f"WITH batch AS ({BRONZE_BATCH}) {sql.gold_rows('batch')}"


def refresh_if_changed(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Return metrics for three daily refreshes: responses before the cutoff, the rest, and none.

    The last run merges all of bronze again, but modifies nothing and skips the gold rebuild.
    """
    responses_df = dataset.api_responses(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    is_before_cutoff = col("fetched_at") < first_run_until
    metrics_dfs = []
    for run_no, batch_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff, lit(False)], start=1
    ):
        result = refresh(
            responses_df.filter(batch_filter),
            warehouse,
            RUN_TIME + timedelta(days=run_no),
        )
        metric_columns = {
            name: lit(getattr(result.merge, name)).cast("bigint").alias(name)
            for name in (
                "inserted",
                "updated",
                "rows_changed",
                "modified",
                "silver_rows",
            )
        }
        silver_rows = metric_columns.pop("silver_rows")
        metrics_dfs.append(
            read_gold_table(spark, warehouse.gold, "skill_demand").select(
                lit(run_no).alias("run_no"),
                *metric_columns.values(),
                lit(bool(result.published)).alias("gold_rebuilt"),
                silver_rows,
                coalesce(F.sum("posting_count"), lit(0)).alias("gold_skill_mentions"),
            )
        )
    return reduce(DataFrame.union, metrics_dfs)


REFRESH_IF_CHANGED_SQL = f"""
WITH early_responses AS (
    SELECT * FROM api_responses WHERE fetched_at < TIMESTAMPTZ '{FIRST_RUN_CUTOFF.isoformat()}'
), early AS ({BRONZE_BATCH.replace("api_responses", "early_responses")}),
whole AS ({BRONZE_BATCH}),
sizes AS (
    SELECT (SELECT count(*) FROM early) AS first_rows, (SELECT count(*) FROM whole) AS all_rows,
        (SELECT count(*) FROM (FROM early EXCEPT FROM whole)) AS edits,
        (SELECT count(*) FROM {sql.skill_mentions("early")}) AS first_mentions,
        (SELECT count(*) FROM {sql.skill_mentions("whole")}) AS all_mentions
)
SELECT 1 AS run_no, first_rows AS inserted, 0 AS updated, first_rows AS rows_changed, 0 AS modified,
    true AS gold_rebuilt, first_rows AS silver_rows, first_mentions AS gold_skill_mentions
FROM sizes
UNION ALL
SELECT 2, all_rows - first_rows, first_rows, all_rows, edits, all_rows - first_rows + edits > 0,
    all_rows, all_mentions
FROM sizes
UNION ALL
SELECT 3, 0, all_rows, all_rows, 0, false, all_rows, all_mentions FROM sizes
"""


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after recovering from a refresh interrupted with only one table published."""
    warehouse = create_gold_warehouse(spark, data_dir)
    _merge_feed(spark, data_dir, warehouse)
    publish_gold(spark, warehouse.silver, warehouse.gold, ["skill_demand"])

    _merge_feed(spark, data_dir, warehouse)
    refresh_stale_gold(spark, warehouse)
    return gold.union_gold_tables(read_gold(spark, warehouse.gold))


REFRESH_AFTER_STOP_SQL = (
    f"WITH merged AS ({SILVER_UPSERT_SQL}) {sql.gold_rows('merged')}"
)


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's inserts and updates to gold incrementally and compare before and after."""
    warehouse = create_gold_warehouse(spark, data_dir)
    gold_before = read_gold(spark, warehouse.gold)
    _merge_feed(spark, data_dir, warehouse)
    refresh_stale_gold(spark, warehouse, incremental=True)
    return gold.compare_gold_tables(gold_before, read_gold(spark, warehouse.gold))


GOLD_INCREMENTAL_UPDATE_SQL = f"""
SELECT gold_table, label, city, coalesce(earlier.posting_count, 0) AS count_before,
    coalesce(later.posting_count, 0) AS posting_count, later.avg_min_salary, later.avg_max_salary
FROM ({SILVER_TO_GOLD_SQL}) AS earlier
FULL JOIN ({REFRESH_AFTER_STOP_SQL}) AS later USING (gold_table, label, city)
"""
