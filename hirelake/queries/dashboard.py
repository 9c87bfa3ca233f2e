"""Queries for the dashboard's KPIs, charts and filters."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.gold import read_gold
from hirelake.plans import dashboard, gold, postings
from hirelake.queries.common import stored_postings, create_gold_warehouse
from hirelake.queries.gold import (
    EXPERIENCE_REQUIREMENTS_SQL,
    LOCATION_SALARY_TREND_SQL,
    SKILL_DEMAND_SQL,
    experience_requirements,
    location_salary_trend,
    skill_demand,
)
from hirelake.sources import dataset


def _build_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.skill_demand(postings.with_skills(stored_postings(spark, data_dir)))


def _build_location_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.location_salary(dataset.job_postings(spark, data_dir))


def kpi_distinct_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI for the number of distinct skills across postings."""
    return dashboard.distinct_skills(_build_skill_demand(spark, data_dir))


KPI_DISTINCT_SKILLS_SQL = (
    f"SELECT count(*) AS distinct_skills FROM ({SKILL_DEMAND_SQL})"
)


def kpi_top_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI for the most in-demand skill."""
    return dashboard.top_skill(_build_skill_demand(spark, data_dir))


KPI_TOP_SKILL_SQL = (
    f"SELECT min(skill) AS top_skill FROM ({SKILL_DEMAND_SQL}) WHERE position = 1"
)


def kpi_cities_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI for the number of cities that have postings with salary data."""
    return dashboard.cities_hiring(_build_location_salary(spark, data_dir))


KPI_CITIES_HIRING_SQL = (
    f"SELECT count(*) AS cities_hiring FROM ({LOCATION_SALARY_TREND_SQL})"
)


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state filter options in ascending order."""
    return dashboard.state_options(_build_location_salary(spark, data_dir)).orderBy(
        "position"
    )


DISTINCT_STATES_SQL = f"""
SELECT state, row_number() OVER (ORDER BY state) AS position
FROM ({LOCATION_SALARY_TREND_SQL}) GROUP BY state ORDER BY position
"""


def skills_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill demand in display order, by descending posting count."""
    return skill_demand(spark, data_dir).orderBy("position")


SKILLS_RANKED_SQL = f"{SKILL_DEMAND_SQL} ORDER BY position"


def experience_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experience ranges in display order, with 'Not Found' last."""
    return experience_requirements(spark, data_dir).orderBy("position")


EXPERIENCE_ORDERED_SQL = f"{EXPERIENCE_REQUIREMENTS_SQL} ORDER BY position"


def locations_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location grid in display order, by descending posting count."""
    return location_salary_trend(spark, data_dir).orderBy("position")


LOCATIONS_RANKED_SQL = f"{LOCATION_SALARY_TREND_SQL} ORDER BY position"


def top_n_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill chart data for each stored top-N selection."""
    choices = dataset.dashboard_choices(spark, data_dir)
    return dashboard.top_skills_per_choice(
        _build_skill_demand(spark, data_dir), choices
    )


TOP_N_SKILLS_SQL = f"""
SELECT choice_id, skill, posting_count, position AS demand_rank,
    row_number() OVER (PARTITION BY choice_id ORDER BY posting_count, skill) AS chart_position
FROM dashboard_choices
JOIN ({SKILL_DEMAND_SQL}) ON position <= least(greatest(coalesce(top_n, 15), 5), 40)
"""


def filter_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the location grid by each stored state selection; an empty one keeps all rows."""
    choices = dataset.dashboard_choices(spark, data_dir)
    return dashboard.locations_per_choice(
        _build_location_salary(spark, data_dir), choices
    )


FILTER_BY_STATE_SQL = f"""
SELECT choice_id, state, city, posting_count, avg_min_salary, avg_max_salary,
    row_number() OVER (PARTITION BY choice_id ORDER BY grid.position) AS position
FROM dashboard_choices JOIN ({LOCATION_SALARY_TREND_SQL}) AS grid
    ON coalesce(list_count(states), 0) = 0 OR list_contains(states, state)
"""


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and build every dashboard panel from them."""
    return dashboard.build_snapshot(
        read_gold(spark, create_gold_warehouse(spark, data_dir).gold)
    )


DASHBOARD_SNAPSHOT_SQL = f"""
WITH skills AS ({SKILL_DEMAND_SQL}), grid AS ({LOCATION_SALARY_TREND_SQL})
SELECT 'locations' AS panel, position, state AS label, city, posting_count AS value,
    avg_min_salary, avg_max_salary
FROM grid
UNION ALL BY NAME (
    SELECT 'kpi' AS panel, 1 AS position, 'distinct_skills' AS label, count(*) AS value FROM skills
    UNION ALL SELECT 'kpi', 2, min(skill), NULL FROM skills WHERE position = 1
    UNION ALL SELECT 'kpi', 3, 'cities_hiring', count(*) FROM grid
    UNION ALL SELECT 'skills', row_number() OVER (ORDER BY posting_count, skill), skill,
        posting_count FROM skills WHERE position <= 15
    UNION ALL SELECT 'experience', position, experience_range, "count"
        FROM ({EXPERIENCE_REQUIREMENTS_SQL})
    UNION ALL SELECT 'states', row_number() OVER (ORDER BY state), state, NULL
        FROM grid GROUP BY state
)
"""
