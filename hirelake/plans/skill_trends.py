"""Skill demand by time, location and category.

Each report scans the postings once. Window functions run on the aggregated counts, so their
partitions are bounded by the number of skills or time periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from hirelake.functions.dates import MICROS_PER_HOUR, micros_between, week_start
from hirelake.functions.skills import skill_category
from hirelake.plans.gold import skill_demand_with_total, total_row_value
from hirelake.schemas import INGESTED_AT
from hirelake.sources.scratch import materialize


def _latest_ingestion_time(silver: DataFrame) -> Column:
    return silver.select(F.max(INGESTED_AT)).scalar()


def weekly_demand(silver: DataFrame) -> DataFrame:
    """Compute each skill's weekly posting count, share of postings and rolling four-week total."""
    dated = silver.filter("posted_at IS NOT NULL").withColumn(
        "week_start", week_start("posted_at")
    )
    window_4w = (
        Window.partitionBy("skill")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return (
        skill_demand_with_total(dated, ["week_start"])
        .withColumn("week_postings", total_row_value("posting_count", ["week_start"]))
        .filter(col("skill").isNotNull())
        .withColumn("posting_share", col("posting_count") / col("week_postings"))
        .withColumn("four_week_count", F.sum("posting_count").over(window_4w))
    )


def rising_skills(silver: DataFrame, days: int = 90) -> DataFrame:
    """Rank skills by growth in smoothed posting share between two consecutive periods of `days`.

    The recent period ends at the table's latest ingestion time.
    """
    period = days * 24 * MICROS_PER_HOUR
    with_age = silver.withColumn(
        "age", micros_between("posted_at", _latest_ingestion_time(silver))
    )
    in_range = with_age.filter(col("age").between(1, 2 * period))
    recent_smoothed = col("recent_count") + 1
    earlier_smoothed = col("earlier_count") + 1
    recent_share = recent_smoothed / (total_row_value("recent_count") + 1)
    earlier_share = earlier_smoothed / (total_row_value("earlier_count") + 1)
    # 25 decimal places are enough to distinguish any two unequal ratios of counts below 10^12.
    exact_ratio = recent_smoothed.cast("decimal(13,0)") / earlier_smoothed.cast(
        "decimal(24,0)"
    )
    position = row_number().over(Window.orderBy(exact_ratio.desc(), "skill"))
    return (
        skill_demand_with_total(
            in_range.withColumn("recent", col("age") <= period), ["recent"]
        )
        .groupBy("skill")
        .agg(
            expr("sum(if(recent, posting_count, 0))").alias("recent_count"),
            expr("sum(if(recent, 0, posting_count))").alias("earlier_count"),
        )
        .withColumn("growth", recent_share / earlier_share)
        .filter(col("skill").isNotNull())
        .withColumn("position", position.cast("bigint"))
    )


def demand_forecast(
    silver: DataFrame, history_weeks: int = 52, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast each skill's posting share by linear regression, from the latest ingestion week.

    Regressing weekly shares weighted by posting count is equivalent to regressing per-posting 0/1
    indicators, so the fit needs only a few sums per skill and no rows for empty weeks.
    """
    base_week = week_start(_latest_ingestion_time(silver))
    week_offset = (datediff(week_start("posted_at"), base_week) / 7).cast("int")
    history = silver.withColumn("week", week_offset).filter(
        col("week").between(-history_weeks, -1)
    )
    sums = (
        skill_demand_with_total(history, ["week"])
        .groupBy("skill")
        .agg(
            F.count("*").alias("weeks"),
            F.sum("posting_count").alias("history_count"),
            expr("sum(posting_count * week)").alias("week_sum"),
            expr("sum(posting_count * week * week)").alias("square_sum"),
        )
    )
    mean_week = total_row_value("week_sum") / total_row_value("history_count")
    sum_sq_deviations = total_row_value("square_sum") - mean_week * total_row_value(
        "week_sum"
    )
    slope = (col("week_sum") - mean_week * col("history_count")) / sum_sq_deviations
    trends = sums.select(
        "skill",
        "history_count",
        mean_week.alias("mean_week"),
        (col("history_count") / total_row_value("history_count")).alias("mean_share"),
        when(total_row_value("weeks") > 1, slope).otherwise(0.0).alias("slope"),
    )
    predicted_share = col("mean_share") + col("slope") * (
        col("week") - col("mean_week")
    )
    return (
        trends.filter(col("skill").isNotNull())
        .withColumn("week", explode(sequence(lit(0), lit(weeks_ahead - 1))))
        .select(
            "skill",
            date_add(base_week, col("week") * 7).alias("week_start"),
            "history_count",
            greatest(least(predicted_share, lit(1.0)), lit(0.0)).alias(
                "forecast_share"
            ),
        )
    )


def top_skills_by_state(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` skills per state with their location quotient (state / overall share)."""
    counts = materialize(
        skill_demand_with_total(silver.filter("state IS NOT NULL"), ["state"])
    )
    overall_shares = (
        counts.groupBy("skill")
        .agg(F.sum("posting_count").alias("everywhere"))
        .select(
            "skill",
            (col("everywhere") / total_row_value("everywhere")).alias("overall_share"),
        )
    )
    rank_window = Window.partitionBy("state").orderBy(desc("posting_count"), "skill")
    state_share = col("posting_count") / total_row_value("posting_count", ["state"])
    top_skills = (
        counts.withColumn("state_share", state_share)
        .filter(col("skill").isNotNull())
        .withColumn("position", row_number().over(rank_window).cast("bigint"))
        .filter(col("position") <= n)
    )
    # Safe to broadcast: there is at most one row per skill in the dictionary.
    return top_skills.join(broadcast(overall_shares), "skill").select(
        "state",
        "position",
        "skill",
        "posting_count",
        "state_share",
        (col("state_share") / col("overall_share")).alias("location_quotient"),
    )


def category_demand(silver: DataFrame) -> DataFrame:
    """Return the posting count, mention count and top skill for each built-in skill category."""
    # Each posting emits one row per skill, plus one null-skill row per distinct category.
    entries = concat(
        arrays_zip("category", "skill"),
        transform(
            array_distinct("category"),
            lambda category: struct(
                category.alias("category"), lit(None).alias("skill")
            ),
        ),
    )
    counts = (
        silver.select(col("skills").alias("skill"))
        .withColumn("category", transform("skill", lambda skill: skill_category(skill)))
        .select(inline(entries))
        .filter(col("category").isNotNull())
        .groupBy("category", "skill")
        .count()
    )
    is_skill = col("skill").isNotNull()
    count = col("count")
    categories = counts.groupBy("category").agg(
        F.sum(when(~is_skill, count)).alias("posting_count"),
        F.sum(when(is_skill, count)).alias("skill_mentions"),
        F.count("skill").alias("skills_seen"),
        min_by("skill", when(is_skill, struct(-count, "skill"))).alias("top_skill"),
    )
    share = col("posting_count") / silver.select(F.count("*")).scalar()
    return categories.select(
        "category",
        "posting_count",
        "skill_mentions",
        "skills_seen",
        share.alias("posting_share"),
        "top_skill",
    )
