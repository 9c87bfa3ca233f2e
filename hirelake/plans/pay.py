"""Reports on advertised pay. All medians and percentiles here are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    month,
    struct,
    try_divide,
    when,
    year,
)

from hirelake.functions.dates import month_start
from hirelake.functions.experience import NOT_FOUND
from hirelake.functions.pay import PERIODS_PER_YEAR, money_sum, periods_per_year
from hirelake.operators.quantiles import (
    cumulative_histogram,
    exact_quantiles,
    contains_index,
)
from hirelake.operators.skew import lookup_join
from hirelake.plans.gold import location_totals
from hirelake.plans.postings import (
    explode_skills_with_total,
    filter_located_and_salaried,
    with_annual_pay,
    with_experience_range,
    filter_positive_pay,
)
from hirelake.schemas import EDUCATION_COLUMN

PAY = "mid_salary_annual"


def pay_periods(postings: DataFrame) -> DataFrame:
    """Count postings per raw `salary_period` value, with the `periods_per_year` it maps to."""
    return postings.groupBy(
        "salary_period", periods_per_year("salary_period").alias("periods_per_year")
    ).agg(count("*").alias("posting_count"))


def education_experience_cube(silver: DataFrame) -> DataFrame:
    """Cube posting counts and mean pay by education and experience, labeling subtotals 'All'."""
    dimensions = ["education_level", "experience_range"]
    return (
        with_annual_pay(with_experience_range(silver))
        .withColumn("education_level", coalesce(EDUCATION_COLUMN, lit(NOT_FOUND)))
        .cube(*dimensions)
        .agg(
            count("*").alias("posting_count"),
            count(PAY).alias("salaried_count"),
            avg(PAY).alias("avg_mid_salary"),
        )
        .fillna("All", dimensions)
    )


def location_salary_monthly(postings: DataFrame) -> DataFrame:
    """Compute monthly mean pay per city, its month-over-month ratio and a 3-month rolling mean."""
    with_month = postings.withColumn("month_start", month_start("posted_at"))
    totals = location_totals(
        with_month.filter("posted_at IS NOT NULL"), ["month_start"]
    )
    city_window = Window.partitionBy("state", "city").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def compute_mean_pay(start_offset: int, end_offset: int) -> Column:
        frame = city_window.rangeBetween(start_offset, end_offset)
        midpoint_sum = money_sum("min_salary_annual", "max_salary_annual") / 2
        return F.sum(midpoint_sum).over(frame) / F.sum("posting_count").over(frame)

    return totals.select(
        "state",
        "city",
        "month_start",
        "posting_count",
        (money_sum("min_salary_annual") / col("posting_count")).alias("avg_min_salary"),
        (money_sum("max_salary_annual") / col("posting_count")).alias("avg_max_salary"),
        try_divide(compute_mean_pay(0, 0), compute_mean_pay(-1, -1)).alias(
            "month_ratio"
        ),
        compute_mean_pay(-2, 0).alias("three_month_mid"),
    )


def salary_percentiles(postings: DataFrame) -> DataFrame:
    """Compute pay quartiles per city, per state and overall, each from posting-level rows."""
    pay_by_area = filter_located_and_salaried(postings).selectExpr(
        "stack(3, 'city', state, city, 'state', state, NULL, 'all', NULL, NULL)"
        " AS (area_level, state, city)",
        PAY,
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    result = exact_quantiles(
        pay_by_area, ["area_level", "state", "city"], PAY, quartiles
    )
    return result.withColumnRenamed("count", "posting_count")


def salary_outliers(
    postings: DataFrame, factor: float = 4, min_postings: int = 5
) -> DataFrame:
    """Return postings with non-positive pay, a reversed range, or pay far from the state median.

    The median check flags pay above `median * factor` or below `median / factor`, and applies only
    to states with at least `min_postings` salaried postings.
    """
    outliers = _find_outliers(postings, factor, min_postings)
    return outliers.select("job_id", "state", "city", "reason", PAY, "state_median")


def pay_period_repairs(
    postings: DataFrame, factor: float = 4, min_postings: int = 5
) -> DataFrame:
    """Return the `salary_outliers` that a different pay period would fix, with the best match."""

    def build_candidate(period: str, multiplier: int) -> Column:
        pay = col(PAY) / col("periods_per_year") * multiplier
        deviation = greatest(
            try_divide(pay, "state_median"), try_divide("state_median", pay)
        )
        return struct(
            deviation.alias("off"),
            lit(period.upper()).alias("period"),
            pay.alias("pay"),
        )

    return (
        _find_outliers(postings, factor, min_postings)
        .filter("reason IN ('too_high', 'too_low') AND state_median > 0")
        .withColumn(
            "best",
            least(*(build_candidate(*item) for item in PERIODS_PER_YEAR.items())),
        )
        .filter(col("best.off") <= factor)
        .select(
            "job_id",
            "salary_period",
            PAY,
            "state_median",
            col("best.period").alias("likely_period"),
            col("best.pay").alias("repaired_salary"),
        )
    )


def _find_outliers(postings: DataFrame, factor: float, min_postings: int) -> DataFrame:
    salaried = filter_located_and_salaried(postings)
    medians = exact_quantiles(salaried, ["state"], PAY, {"state_median": 0.5})
    min_salary = col("min_salary_annual")
    max_salary = col("max_salary_annual")
    reference_median = when(col("count") >= min_postings, col("state_median"))
    reason = (
        when(least(min_salary, max_salary) <= 0, "not_positive")
        .when(min_salary > max_salary, "reversed")
        .when(col(PAY) > reference_median * factor, "too_high")
        .when(col(PAY) < reference_median / factor, "too_low")
    )
    return (
        lookup_join(salaried, medians, ["state"], spread_by=["job_id"])
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def _median_indices(count_col: str) -> dict[str, Column]:
    """Return the zero-based lower and upper median indices for the row count in `count_col`."""
    return {
        "lower": expr(f"({count_col} - 1) div 2"),
        "upper": expr(f"{count_col} div 2"),
    }


def _mean_at_indices(lower: Column, upper: Column) -> Column:
    low, high = (
        F.max(when(contains_index(index), col(PAY))) for index in (lower, upper)
    )
    return low / 2 + high / 2


def skill_premium(silver: DataFrame) -> DataFrame:
    """Compare the median pay of postings with and without each skill, per experience range.

    Postings without a skill are never materialized. The k-th one is looked up in the experience
    range's sorted pay values, at index k plus the number of preceding postings with the skill.
    """
    salaried = with_experience_range(filter_positive_pay(silver))
    mentions = explode_skills_with_total(salaried, "experience_range", PAY)
    histogram = cumulative_histogram(mentions, ["experience_range", "skill"], PAY)
    range_histogram = histogram.filter(col("skill").isNull()).drop("skill")
    range_counts = range_histogram.selectExpr(
        "experience_range",
        PAY,
        "running_total AS range_running",
        "group_total AS range_total",
    )

    running_without_count = col("range_running") - col("running_total")
    adjusted_indices = (
        (
            index
            + F.sum((running_without_count <= index).cast("int") * col("frequency"))
        ).alias(name)
        for name, index in _median_indices("without_count").items()
    )
    skill_stats = (
        histogram.filter(col("skill").isNotNull())
        .join(range_counts, ["experience_range", PAY])
        .withColumn("with_count", col("group_total"))
        .withColumn("without_count", col("range_total") - col("group_total"))
        .groupBy("experience_range", "skill", "with_count", "without_count")
        .agg(
            _mean_at_indices(**_median_indices("with_count")).alias("median_with"),
            *adjusted_indices,
        )
    )

    median_without = when(
        col("without_count") > 0, _mean_at_indices(col("lower"), col("upper"))
    )
    # Safe to broadcast: at most five experience ranges times the number of dictionary skills.
    return (
        range_histogram.join(broadcast(skill_stats), "experience_range")
        .filter(
            contains_index(col("lower"))
            | contains_index(col("upper"))
            | contains_index(lit(0))
        )
        .groupBy(
            "experience_range", "skill", "with_count", "without_count", "median_with"
        )
        .agg(median_without.alias("median_without"))
        .withColumn("premium_ratio", try_divide("median_with", "median_without"))
    )
