"""Queries on employers, publishers (job boards) and the job openings that postings advertise."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import market, openings
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import silver_postings
from hirelake.sources import dataset

_OPENINGS = f"""(
    SELECT job_id, publisher,
        [{", ".join(map(sql.name_key, ("employer_name", "job_title", "state", "city")))}] AS opening
    FROM job_postings WHERE list_count(opening) = 4
)"""


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting and location counts, remote share, pay and top three skills per employer."""
    return market.employer_profiles(silver_postings(spark, data_dir))


EMPLOYER_PROFILES_SQL = f"""
WITH named AS (
    SELECT *, {sql.name_key("employer_name")} AS employer
    FROM {sql.with_annual_pay(sql.SILVER)} WHERE employer IS NOT NULL
), wanted AS (
    SELECT employer, skill, count(*) AS postings
    FROM (SELECT employer, unnest(skills) AS skill FROM named) GROUP BY ALL
), leaders AS (
    SELECT employer, list(skill ORDER BY postings DESC, skill)[:3] AS best FROM wanted GROUP BY ALL
)
SELECT employer, count(*) AS posting_count,
    count(DISTINCT (state, city)) FILTER (state IS NOT NULL AND city IS NOT NULL) AS locations,
    avg(is_remote::INT) AS remote_share, avg(mid_salary_annual) AS avg_mid_salary,
    max(posted_at) AS last_posted_at, {sql.pipe_delimited("best")} AS top_skills
FROM named LEFT JOIN leaders USING (employer) GROUP BY employer, best
"""


def remote_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remote share and salary disclosure rate per month and employment type."""
    return market.remote_share_monthly(dataset.job_postings(spark, data_dir))


REMOTE_SHARE_MONTHLY_SQL = f"""
SELECT {sql.utc_date("posted_at", "month")} AS month_start, employment_type,
    count(*) AS posting_count, count(*) FILTER (is_remote) AS remote_count,
    count(*) - count(is_remote) AS unknown_count,
    remote_count / nullif(count(is_remote), 0) AS remote_share,
    count(mid_salary_annual) / count(*) AS salaried_share
FROM {sql.with_annual_pay("job_postings")} WHERE posted_at IS NOT NULL
GROUP BY month_start, employment_type
"""


def publisher_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each publisher pair's openings, regardless of job ID."""
    return openings.publisher_overlap(dataset.job_postings(spark, data_dir))


PUBLISHER_OVERLAP_SQL = f"""
WITH carried AS (
    SELECT publisher, opening, count(*) OVER (PARTITION BY publisher) AS openings
    FROM {_OPENINGS} GROUP BY publisher, opening
)
SELECT a.publisher AS publisher_a, b.publisher AS publisher_b, count(*) AS shared_openings,
    a.openings AS openings_a, b.openings AS openings_b,
    count(*) / (a.openings + b.openings - count(*)) AS jaccard
FROM carried AS a JOIN carried AS b ON a.opening = b.opening AND a.publisher < b.publisher
GROUP BY a.publisher, b.publisher, a.openings, b.openings
"""


def cross_posting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings for the same opening into connected components.

    Postings are connected if they share an apply link or a normalized employer, title and location.
    """
    return openings.cross_posting_groups(dataset.job_postings(spark, data_dir))


CROSS_POSTING_GROUPS_SQL = f"""
WITH RECURSIVE traits AS (
    SELECT job_id, opening AS trait FROM {_OPENINGS}
    UNION ALL SELECT job_id, [apply_link] FROM job_postings WHERE apply_link <> ''
), spokes AS (SELECT job_id, min(job_id) OVER (PARTITION BY trait) AS hub FROM traits),
links AS MATERIALIZED (
    SELECT job_id, hub AS other FROM spokes UNION SELECT hub, job_id FROM spokes
), reached AS (
    SELECT job_id, job_id AS origin FROM job_postings
    UNION SELECT other, origin FROM reached JOIN links USING (job_id) WHERE origin < other
)
SELECT job_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY job_id
"""


def skill_demand_by_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand deduplicated by opening, and how much reposts inflate the gold count."""
    return openings.skill_demand_by_opening(silver_postings(spark, data_dir))


SKILL_DEMAND_BY_OPENING_SQL = f"""
SELECT skill, count(*) AS posting_count, count(DISTINCT group_id) AS opening_count,
    posting_count / opening_count AS inflation
FROM {sql.SKILL_MENTIONS} JOIN ({CROSS_POSTING_GROUPS_SQL}) USING (job_id) GROUP BY skill
"""
