"""Queries for skill demand trends and skill co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import similarity, skill_network, skill_trends
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import silver_postings

_POSTED_WEEK = sql.utc_date("posted_at", "week")
_TOTAL_POSTINGS = "(SELECT count(*) FROM job_postings)"


def skill_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate skill demand by dictionary category, including each category's top skill."""
    return skill_trends.category_demand(silver_postings(spark, data_dir))


SKILL_CATEGORY_DEMAND_SQL = f"""
WITH found AS (
    SELECT job_id, skill, category, count(*) OVER (PARTITION BY skill) AS demand
    FROM {sql.SKILL_MENTIONS} JOIN {sql.CATEGORIES} USING (skill)
)
SELECT category, count(DISTINCT job_id) AS posting_count, count(*) AS skill_mentions,
    count(DISTINCT skill) AS skills_seen, posting_count / {_TOTAL_POSTINGS} AS posting_share,
    first(skill ORDER BY demand DESC, skill) AS top_skill
FROM found GROUP BY category
"""


def skill_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's weekly posting count, posting share and rolling four-week total."""
    return skill_trends.weekly_demand(silver_postings(spark, data_dir))


SKILL_DEMAND_WEEKLY_SQL = f"""
SELECT week_start, skill, posting_count, week_postings,
    posting_count / week_postings AS posting_share,
    (sum(posting_count) OVER (
        PARTITION BY skill ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING
    ))::BIGINT AS four_week_count
FROM (
    SELECT {_POSTED_WEEK} AS week_start, skill, count(*) AS posting_count
    FROM {sql.SKILL_MENTIONS} GROUP BY ALL
) JOIN (
    SELECT {_POSTED_WEEK} AS week_start, count(*) AS week_postings FROM job_postings GROUP BY ALL
) USING (week_start)
"""


def rising_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by growth in posting share between the previous and latest 90-day periods."""
    return skill_trends.rising_skills(silver_postings(spark, data_dir))


RISING_SKILLS_SQL = f"""
WITH aged AS (
    SELECT skills, epoch_us(max(_ingested_at) OVER ()) - epoch_us(posted_at) AS age,
        90 * 86400000000 AS span
    FROM {sql.SILVER}
), compared AS (SELECT skills, age <= span AS recent FROM aged WHERE age > 0 AND age <= 2 * span)
SELECT skill, count(*) FILTER (recent) AS recent_count,
    count(*) FILTER (NOT recent) AS earlier_count,
    ((recent_count + 1) / (SELECT count(*) + 1 FROM compared WHERE recent))
        / ((earlier_count + 1) / (SELECT count(*) + 1 FROM compared WHERE NOT recent)) AS growth,
    row_number() OVER (ORDER BY (recent_count + 1) / (earlier_count + 1) DESC, skill) AS position
FROM (SELECT recent, unnest(skills) AS skill FROM compared) GROUP BY skill
"""


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each skill's posting share for the next four weeks from a 52-week linear trend."""
    return skill_trends.demand_forecast(silver_postings(spark, data_dir))


SKILL_DEMAND_FORECAST_SQL = f"""
WITH dated AS (
    SELECT skills, {sql.utc_date("max(_ingested_at) OVER ()", "week")} AS week_zero,
        ({_POSTED_WEEK} - week_zero) / 7 AS week_no
    FROM {sql.SILVER}
), history AS (SELECT * FROM dated WHERE week_no BETWEEN -52 AND -1),
lines AS (
    SELECT skill, week_zero, count(*) FILTER (list_contains(skills, skill)) AS history_count,
        history_count / count(*) AS mean_share, avg(week_no) AS mean_week,
        CASE WHEN min(week_no) = max(week_no) THEN 0
             ELSE regr_slope(list_contains(skills, skill)::INT, week_no) END AS slope
    FROM history, (SELECT DISTINCT unnest(skills) AS skill FROM history) GROUP BY skill, week_zero
)
SELECT skill, week_zero + 7 * ahead::INT AS week_start, history_count,
    least(greatest(mean_share + slope * (ahead - mean_week), 0), 1) AS forecast_share
FROM (SELECT *, unnest(range(4)) AS ahead FROM lines)
"""


def top_skills_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most in-demand skills per state, with their location quotients."""
    return skill_trends.top_skills_by_state(silver_postings(spark, data_dir))


TOP_SKILLS_BY_STATE_SQL = f"""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY posting_count DESC, skill) AS position,
    skill, posting_count, posting_count / in_state AS state_share,
    state_share / (sum(posting_count) OVER (PARTITION BY skill)
        / (SELECT count(state) FROM job_postings)) AS location_quotient
FROM (SELECT state, skill, count(*) AS posting_count FROM {sql.SKILL_MENTIONS} GROUP BY ALL)
JOIN (SELECT state, count(*) AS in_state FROM job_postings GROUP BY ALL) USING (state)
QUALIFY position <= 5
"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their counts and lift."""
    return skill_network.skill_pairs(silver_postings(spark, data_dir))


SKILL_PAIRS_SQL = f"""
WITH found AS (
    SELECT job_id, skill, count(*) OVER (PARTITION BY skill) AS demand FROM {sql.SKILL_MENTIONS}
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count, a.demand AS count_a,
    b.demand AS count_b, pair_count * {_TOTAL_POSTINGS} / (count_a * count_b) AS lift
FROM found AS a JOIN found AS b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.demand, b.demand
"""


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five skills with at least 1% support and five postings."""
    return skill_network.skill_bundles(silver_postings(spark, data_dir))


SKILL_BUNDLES_SQL = f"""
WITH RECURSIVE found AS MATERIALIZED (SELECT job_id, skill FROM {sql.SKILL_MENTIONS}),
held AS (
    SELECT job_id, [skill] AS bundle FROM found
    UNION ALL
    SELECT job_id, list_append(bundle, skill) FROM held JOIN found USING (job_id)
    WHERE skill > bundle[-1] AND len(bundle) < 5
    QUALIFY 100 * count(*) OVER (PARTITION BY bundle, skill) >= greatest({_TOTAL_POSTINGS}, 500)
)
SELECT {sql.pipe_delimited("bundle")} AS skills, len(bundle)::INT AS skill_count, count(*) AS posting_count,
    count(*) / {_TOTAL_POSTINGS} AS support
FROM held WHERE len(bundle) > 1 GROUP BY bundle
"""


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's PageRank centrality in the co-occurrence graph."""
    return skill_network.skill_centrality(silver_postings(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify technology stacks by detecting communities of co-occurring skills."""
    return skill_network.skill_communities(silver_postings(spark, data_dir))


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each posting with at least five skills, find up to five with near-identical skill sets."""
    return similarity.similar_postings(silver_postings(spark, data_dir))
