"""Queries on posting changes and listing duration, derived from feed records."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import lifecycle
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import materialize_table
from hirelake.queries.silver import DEDUPE_POSTINGS_SQL, DROP_NULL_IDS_SQL
from hirelake.schemas import CONTENT_COLUMNS
from hirelake.sources import dataset

_CONTENT_COLUMN_LIST = ", ".join(CONTENT_COLUMNS)
_POSTING_WINDOW = "sightings AS (PARTITION BY job_id ORDER BY fetched_at, record_id)"
_LISTING_PERIODS = f"""(
    SELECT * FROM ({DEDUPE_POSTINGS_SQL}) JOIN (
        SELECT job_id, {sql.utc_date("min(fetched_at)")} AS first_date,
            {sql.utc_date("max(fetched_at)")} AS last_date
        FROM posting_feed GROUP BY job_id
    ) USING (job_id)
)"""


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize SCD Type 2 posting history, preserving the versions that a merge overwrites."""
    history_df = lifecycle.posting_history(dataset.posting_feed(spark, data_dir))
    return materialize_table(history_df, "posting_history")


POSTING_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER sightings AS place, count(*) OVER (PARTITION BY job_id) AS records,
        row({_CONTENT_COLUMN_LIST}) IS DISTINCT FROM lag(row({_CONTENT_COLUMN_LIST})) OVER sightings AS opens
    FROM ({DROP_NULL_IDS_SQL}) WINDOW {_POSTING_WINDOW}
)
SELECT job_id, row_number() OVER sightings AS version, fetched_at AS valid_from,
    lead(fetched_at) OVER sightings AS valid_to, record_id AS first_record_id,
    coalesce(lead(place) OVER sightings, records + 1) - place AS sightings, {_CONTENT_COLUMN_LIST}
FROM marked WHERE opens WINDOW {_POSTING_WINDOW}
"""


def salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annual salary change between a posting's feed records, with its direction."""
    return lifecycle.salary_revisions(dataset.posting_feed(spark, data_dir))


SALARY_REVISIONS_SQL = f"""
WITH steps AS (
    SELECT record_id, job_id, fetched_at,
        lag(min_salary_annual) OVER sightings AS old_min_annual,
        lag(max_salary_annual) OVER sightings AS old_max_annual,
        min_salary_annual AS new_min_annual, max_salary_annual AS new_max_annual
    FROM {sql.with_annual_pay(f"({DROP_NULL_IDS_SQL})")}
    WHERE mid_salary_annual IS NOT NULL WINDOW {_POSTING_WINDOW}
)
SELECT *,
    CASE WHEN new_min_annual >= old_min_annual AND new_max_annual >= old_max_annual THEN 'raised'
         WHEN new_min_annual <= old_min_annual AND new_max_annual <= old_max_annual THEN 'cut'
         ELSE 'mixed' END AS direction
FROM steps WHERE new_min_annual <> old_min_annual OR new_max_annual <> old_max_annual
"""


def active_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-seen and last-seen postings per state and day."""
    return lifecycle.active_daily(dataset.posting_feed(spark, data_dir))


ACTIVE_POSTINGS_DAILY_SQL = f"""
WITH days AS (
    SELECT *, first_date + unnest(range(last_date - first_date + 1))::INT AS active_date
    FROM {_LISTING_PERIODS}
)
SELECT state, active_date, count(*) AS active,
    count(*) FILTER (active_date = first_date) AS first_seen,
    count(*) FILTER (active_date = last_date) AS last_seen
FROM days GROUP BY ALL
"""


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing duration per experience range with Kaplan-Meier, censoring open postings."""
    return lifecycle.time_on_market(dataset.posting_feed(spark, data_dir))


TIME_ON_MARKET_SQL = f"""
WITH listed AS (
    SELECT experience_range, (last_date - first_date)::INT AS days_listed,
        (SELECT {sql.utc_date("max(fetched_at)")} FROM posting_feed) - last_date > 14 AS has_closed
    FROM {sql.with_extracted_columns(_LISTING_PERIODS)}
), closings AS (
    SELECT experience_range, days_listed,
        (SELECT count(*) FROM listed AS other WHERE other.experience_range = listed.experience_range
            AND other.days_listed >= listed.days_listed) AS at_risk,
        count(*) AS closed
    FROM listed WHERE has_closed GROUP BY experience_range, days_listed
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY experience_range ORDER BY days_listed)
    AS share_still_listed
FROM closings
"""


def skill_demand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct skill demand as of the start of each week, since gold keeps no history."""
    return lifecycle.skill_demand_as_of(dataset.posting_feed(spark, data_dir))


SKILL_DEMAND_AS_OF_SQL = f"""
WITH mondays AS (
    SELECT unnest(generate_series(
        {sql.utc_date("min(fetched_at)", "week")} + 7,
        {sql.utc_date("max(fetched_at)", "week")} + 7, INTERVAL 7 DAY))::DATE AS as_of
    FROM posting_feed
), standing AS (
    SELECT as_of, skills
    FROM mondays JOIN {sql.with_extracted_columns("posting_feed")} ON {sql.utc_date("fetched_at")} < as_of
    WHERE job_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, job_id ORDER BY fetched_at DESC, record_id DESC)
)
SELECT as_of, skill, count(*) AS posting_count
FROM (SELECT as_of, unnest(skills) AS skill FROM standing) GROUP BY ALL
"""
