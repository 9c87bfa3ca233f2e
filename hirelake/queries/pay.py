"""Queries on advertised pay."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import gold, pay, postings, quality
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import silver_postings
from hirelake.sources import dataset

_ANNUAL_SALARY_COLUMNS = ("min_salary_annual", "max_salary_annual", "mid_salary_annual")
_ANNUALIZED_POSTINGS = sql.with_annual_pay("job_postings")
_LOCATED_SALARIED_POSTINGS = sql.located("job_postings")


def pay_period_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw pay period with its annualization multiplier and posting count."""
    return pay.pay_periods(dataset.job_postings(spark, data_dir))


PAY_PERIOD_MULTIPLIER_SQL = f"""
SELECT salary_period, periods_per_year, count(*) AS posting_count FROM {_ANNUALIZED_POSTINGS} GROUP BY ALL
"""


def annual_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize each posting's salary range based on its pay period."""
    annualized_df = postings.with_annual_pay(dataset.job_postings(spark, data_dir))
    return annualized_df.select("job_id", "periods_per_year", *_ANNUAL_SALARY_COLUMNS)


ANNUAL_SALARY_SQL = f"SELECT job_id, periods_per_year, {', '.join(_ANNUAL_SALARY_COLUMNS)} FROM {_ANNUALIZED_POSTINGS}"


def located_salaried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location table's input: postings with a location and a complete salary range."""
    eligible_df = postings.filter_located_and_salaried(
        dataset.job_postings(spark, data_dir)
    )
    return eligible_df.select("job_id", "state", "city", *_ANNUAL_SALARY_COLUMNS)


LOCATED_SALARIED_SQL = f"SELECT job_id, state, city, {', '.join(_ANNUAL_SALARY_COLUMNS)} FROM {_LOCATED_SALARIED_POSTINGS}"


def salary_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per state, why postings are excluded from the location table."""
    return quality.salary_exclusions(dataset.job_postings(spark, data_dir))


SALARY_EXCLUSION_REASONS_SQL = f"""
WITH sides AS (
    SELECT *, (isfinite(min_salary) IS true)::INT + (isfinite(max_salary) IS true)::INT AS stated
    FROM {_ANNUALIZED_POSTINGS}
)
SELECT state,
    CASE WHEN state IS NULL OR city IS NULL THEN 'no_location'
         WHEN stated = 0 THEN 'no_salary'
         WHEN stated = 1 THEN 'one_sided'
         WHEN periods_per_year IS NULL THEN 'unknown_period'
         ELSE 'included' END AS reason,
    count(*) AS posting_count, count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM sides GROUP BY state, reason
"""


def education_experience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting count and mean pay by education and experience range, with all subtotals."""
    return pay.education_experience_cube(silver_postings(spark, data_dir))


EDUCATION_EXPERIENCE_CUBE_SQL = f"""
WITH described AS (
    SELECT coalesce(extracted_education_level, 'Not Found') AS education,
        experience_range AS experience, mid_salary_annual
    FROM {sql.with_annual_pay(sql.SILVER)}
)
SELECT coalesce(education, 'All') AS education_level,
    coalesce(experience, 'All') AS experience_range, count(*) AS posting_count,
    count(mid_salary_annual) AS salaried_count, avg(mid_salary_annual) AS avg_mid_salary
FROM described GROUP BY CUBE (education, experience) HAVING count(*) > 0
"""


def location_salary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salaries per location and month, with the month-over-month change."""
    return pay.location_salary_monthly(dataset.job_postings(spark, data_dir))


LOCATION_SALARY_MONTHLY_SQL = f"""
WITH dated AS (
    SELECT *, {sql.utc_date("posted_at", "month")} AS month_start
    FROM {_LOCATED_SALARIED_POSTINGS} WHERE posted_at IS NOT NULL
), nearby AS (
    SELECT months.*, min_salary_annual, max_salary_annual, mid_salary_annual,
        date_diff('month', dated.month_start, months.month_start) AS age
    FROM (SELECT DISTINCT state, city, month_start FROM dated) AS months
    JOIN dated USING (state, city)
)
SELECT state, city, month_start, count(*) FILTER (age = 0) AS posting_count,
    avg(min_salary_annual) FILTER (age = 0) AS avg_min_salary,
    avg(max_salary_annual) FILTER (age = 0) AS avg_max_salary,
    avg(mid_salary_annual) FILTER (age = 0) / nullif(avg(mid_salary_annual) FILTER (age = 1), 0)
        AS month_ratio,
    avg(mid_salary_annual) AS three_month_mid
FROM nearby WHERE age BETWEEN 0 AND 2 GROUP BY ALL
"""


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles, which are robust to outliers, by city, by state and overall."""
    return pay.salary_percentiles(dataset.job_postings(spark, data_dir))


SALARY_PERCENTILES_SQL = f"""
SELECT CASE WHEN city IS NOT NULL THEN 'city' WHEN state IS NOT NULL THEN 'state' ELSE 'all' END
        AS area_level,
    state, city, count(*) AS posting_count, quantile_cont(mid_salary_annual, 0.25) AS p25,
    quantile_cont(mid_salary_annual, 0.5) AS p50, quantile_cont(mid_salary_annual, 0.75) AS p75
FROM {_LOCATED_SALARIED_POSTINGS} GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers that skew the averages, such as annual pay labeled as hourly."""
    return pay.salary_outliers(dataset.job_postings(spark, data_dir))


SALARY_OUTLIERS_SQL = f"""
WITH compared AS (
    SELECT *, median(mid_salary_annual) OVER same_state AS state_median,
        count(*) OVER same_state >= 5 AS trusted
    FROM {_LOCATED_SALARIED_POSTINGS} WINDOW same_state AS (PARTITION BY state)
)
SELECT job_id, state, city,
    CASE WHEN min_salary_annual <= 0 OR max_salary_annual <= 0 THEN 'not_positive'
         WHEN min_salary_annual > max_salary_annual THEN 'reversed'
         WHEN trusted AND mid_salary_annual > 4 * state_median THEN 'too_high'
         WHEN trusted AND mid_salary_annual < state_median / 4 THEN 'too_low' END AS reason,
    mid_salary_annual, state_median
FROM compared WHERE reason IS NOT NULL
"""


def pay_period_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely pay period for salaries far from their state's median."""
    return pay.pay_period_repairs(dataset.job_postings(spark, data_dir))


PAY_PERIOD_REPAIRS_SQL = f"""
WITH readings AS (
    SELECT job_id, salary_period, outliers.mid_salary_annual, state_median,
        unnest(['YEAR', 'MONTH', 'WEEK', 'DAY', 'HOUR']) AS likely_period,
        outliers.mid_salary_annual / periods_per_year * unnest([1, 12, 52, 260, 2080])
            AS repaired_salary
    FROM ({SALARY_OUTLIERS_SQL}) AS outliers JOIN {sql.with_annual_pay("job_postings")} USING (job_id)
    WHERE reason IN ('too_high', 'too_low') AND state_median > 0
)
SELECT * FROM readings WHERE repaired_salary BETWEEN state_median / 4 AND state_median * 4
QUALIFY 1 = row_number() OVER (
    PARTITION BY job_id ORDER BY abs(ln(repaired_salary / state_median)), likely_period)
"""


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location table rows that are spelling variants of a city with more postings."""
    return quality.location_spellings(
        gold.location_salary(dataset.job_postings(spark, data_dir))
    )


LOCATION_SPELLINGS_SQL = f"""
SELECT state, city, posting_count,
    first(state) OVER spellings AS usual_state, first(city) OVER spellings AS usual_city
FROM {sql.location_salary("job_postings")}
WINDOW spellings AS (
    PARTITION BY {sql.name_key("state")}, {sql.name_key("city")}
    ORDER BY posting_count DESC, state, city)
QUALIFY row_number() OVER spellings > 1
"""


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median pay with and without each skill, within the same experience range."""
    return pay.skill_premium(silver_postings(spark, data_dir))


SKILL_SALARY_PREMIUM_SQL = f"""
WITH paid AS (
    SELECT experience_range, skills, mid_salary_annual AS pay
    FROM {sql.with_annual_pay(sql.SILVER)} WHERE mid_salary_annual > 0
), sides AS (
    SELECT experience_range, skill, pay, list_contains(skills, skill) AS has_it
    FROM paid JOIN (SELECT DISTINCT experience_range, unnest(skills) AS skill FROM paid)
    USING (experience_range)
)
SELECT experience_range, skill, count(*) FILTER (has_it) AS with_count,
    count(*) FILTER (NOT has_it) AS without_count, median(pay) FILTER (has_it) AS median_with,
    median(pay) FILTER (NOT has_it) AS median_without, median_with / median_without AS premium_ratio
FROM sides GROUP BY experience_range, skill
"""
