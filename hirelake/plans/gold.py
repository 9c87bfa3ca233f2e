"""The three gold aggregates. Each accepts additional grouping columns through `by`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hirelake.functions.pay import money_mean, money_aggregates
from hirelake.plans.postings import (
    explode_skills,
    explode_skills_with_total,
    filter_located_and_salaried,
    with_experience_range,
)

LOCATION_INPUTS = ("state", "city", "min_salary", "max_salary", "salary_period")


class GoldTables(NamedTuple):
    """The gold DataFrames. Field names match the stored table names."""

    skill_demand: DataFrame
    experience_requirements: DataFrame
    location_salary_trend: DataFrame


def skill_demand(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `posting_count` for each `skill` present in the data."""
    mentions = explode_skills(silver, *by)
    return mentions.groupBy(*by, "skill").agg(count("*").alias("posting_count"))


def skill_demand_with_total(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `skill_demand` and a total row (null `skill`) counting all postings, in one pass."""
    mentions = explode_skills_with_total(silver, *by)
    return mentions.groupBy(*by, "skill").agg(count("*").alias("posting_count"))


def total_row_value(column: str, by: Sequence[str] = ()) -> Column:
    """Return `column` from the group's total row in a `skill_demand_with_total` result."""
    return F.max(when(col("skill").isNull(), col(column))).over(Window.partitionBy(*by))


def experience_requirements(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `count` of postings for each `experience_range` present in the data."""
    return with_experience_range(silver).groupBy(*by, "experience_range").count()


def location_totals(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the salaried posting count and exact salary sums per state and city."""
    return (
        filter_located_and_salaried(postings)
        .groupBy(*by, "state", "city")
        .agg(
            count("*").alias("posting_count"),
            *money_aggregates("min_salary_annual"),
            *money_aggregates("max_salary_annual"),
        )
    )


def location_averages(totals: DataFrame) -> DataFrame:
    """Build the gold location table from the output of `location_totals`."""
    return totals.select(
        "state",
        "city",
        "posting_count",
        money_mean("min_salary_annual", "posting_count").alias("avg_min_salary"),
        money_mean("max_salary_annual", "posting_count").alias("avg_max_salary"),
    )


def location_salary(postings: DataFrame) -> DataFrame:
    """Return the salaried posting count and mean annual salary range per state and city."""
    return location_averages(location_totals(postings))


def to_gold(silver: DataFrame) -> GoldTables:
    """Build all three gold aggregates from a silver table without writing them."""
    return GoldTables(
        skill_demand(silver), experience_requirements(silver), location_salary(silver)
    )


def union_gold_tables(gold: GoldTables) -> DataFrame:
    """Union the three gold tables, keyed by `gold_table`, `label` and `city`."""

    def select_counts(table_name: str, label_col: str, count_col: str) -> DataFrame:
        return getattr(gold, table_name).select(
            lit(table_name).alias("gold_table"),
            col(label_col).alias("label"),
            lit("").alias("city"),
            col(count_col).alias("posting_count"),
        )

    locations = gold.location_salary_trend.withColumnRenamed(
        "state", "label"
    ).withColumn("gold_table", lit("location_salary_trend"))
    return (
        select_counts("skill_demand", "skill", "posting_count")
        .union(select_counts("experience_requirements", "experience_range", "count"))
        .unionByName(locations, allowMissingColumns=True)
    )


def compare_gold_tables(before: GoldTables, after: GoldTables) -> DataFrame:
    """Full outer join two gold snapshots, returning `count_before` with the `after` metrics."""
    join_keys = ["gold_table", "label", "city"]
    previous = union_gold_tables(before).select(
        *join_keys, col("posting_count").alias("count_before")
    )
    return previous.join(union_gold_tables(after), join_keys, "full").fillna(
        0, ["count_before", "posting_count"]
    )
