"""Job market reports on employers, remote work and salary disclosure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
    struct,
)

from hirelake.functions.dates import month_start
from hirelake.functions.text import name_key, join_with_pipes
from hirelake.plans.gold import skill_demand
from hirelake.plans.postings import with_annual_pay


def with_employer(postings: DataFrame) -> DataFrame:
    """Add `employer`, the trimmed and lowercased employer name, and drop postings without one."""
    return postings.withColumn("employer", name_key("employer_name")).filter(
        "employer IS NOT NULL"
    )


def employer_profiles(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Summarize each employer's postings, locations, remote share, pay and `top_n` skills."""
    employer_postings = with_employer(with_annual_pay(silver))
    metrics = employer_postings.groupBy("employer").agg(
        count("*").alias("posting_count"),
        count_distinct("state", "city").alias("locations"),
        avg(col("is_remote").cast("int")).alias("remote_share"),
        avg("mid_salary_annual").alias("avg_mid_salary"),
        F.max("posted_at").alias("last_posted_at"),
    )
    # The list is bounded: after aggregation, an employer has at most one row per dictionary skill.
    ranked_skills = sort_array(collect_list(struct(-col("posting_count"), "skill")))
    top_skills = (
        skill_demand(employer_postings, ["employer"])
        .groupBy("employer")
        .agg(
            join_with_pipes(F.slice(ranked_skills, 1, top_n)["skill"]).alias(
                "top_skills"
            )
        )
    )
    return metrics.join(top_skills, "employer", "left").fillna({"top_skills": ""})


def remote_share_monthly(postings: DataFrame) -> DataFrame:
    """Compute remote and salary disclosure shares per posting month and employment type."""
    return (
        with_annual_pay(postings.filter("posted_at IS NOT NULL"))
        .groupBy(month_start("posted_at").alias("month_start"), "employment_type")
        .agg(
            count("*").alias("posting_count"),
            count_if("is_remote").alias("remote_count"),
            count_if(col("is_remote").isNull()).alias("unknown_count"),
            avg(col("is_remote").cast("int")).alias("remote_share"),
            (count("mid_salary_annual") / count("*")).alias("salaried_share"),
        )
    )
