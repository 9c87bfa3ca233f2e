"""Publish reports and model outputs from the silver table, reusing its extracted skills."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from hirelake.functions.skills import SKILLS
from hirelake.jobs.silver import read_silver
from hirelake.models import imputation, pay_effects, roles, suggestions
from hirelake.models.features import EvaluationResult
from hirelake.plans import (
    extraction,
    market,
    openings,
    pay,
    quality,
    similarity,
    sketches,
    skill_network,
    skill_trends,
)
from hirelake.sources.table import Table

# Each report is named after the corresponding predefined query.
REPORTS: dict[
    str, Callable[[DataFrame], DataFrame | EvaluationResult | roles.RoleClusters]
] = {
    "posting_skill_index": extraction.skill_index,
    "extraction_coverage": extraction.coverage,
    "extraction_review_sample": extraction.audit_sample,
    "missed_years_phrases": extraction.missed_years_phrases,
    "entry_level_mismatch": extraction.entry_level_mismatch,
    "field_completeness": quality.field_completeness,
    "salary_exclusion_reasons": quality.salary_exclusions,
    "skill_category_demand": skill_trends.category_demand,
    "skill_demand_weekly": skill_trends.weekly_demand,
    "rising_skills": skill_trends.rising_skills,
    "skill_demand_forecast": skill_trends.demand_forecast,
    "top_skills_by_state": skill_trends.top_skills_by_state,
    "skill_pairs": skill_network.skill_pairs,
    "skill_bundles": skill_network.skill_bundles,
    "skill_centrality": skill_network.skill_centrality,
    "skill_communities": skill_network.skill_communities,
    "similar_postings": similarity.similar_postings,
    "education_experience_cube": pay.education_experience_cube,
    "location_salary_monthly": pay.location_salary_monthly,
    "salary_percentiles": pay.salary_percentiles,
    "salary_outliers": pay.salary_outliers,
    "pay_period_repairs": pay.pay_period_repairs,
    "skill_salary_premium": pay.skill_premium,
    "employer_profiles": market.employer_profiles,
    "remote_share_monthly": market.remote_share_monthly,
    "publisher_overlap": openings.publisher_overlap,
    "cross_posting_groups": openings.cross_posting_groups,
    "skill_demand_by_opening": openings.skill_demand_by_opening,
    "approx_employers_per_skill": sketches.employers_per_skill,
    "approx_salary_quantiles": sketches.salary_quantiles,
    "salary_estimates": imputation.estimate_salaries,
    "remote_flag_model": imputation.predict_remote,
    "experience_range_model": imputation.predict_experience_range,
    "skill_pay_regression": pay_effects.skill_pay_factors,
    "city_pay_index": pay_effects.city_pay_index,
    "role_clusters": roles.cluster_roles,
    "skill_suggestions": suggestions.suggest_skills,
    "skill_suggestion_quality": suggestions.suggestion_quality,
}


def list_skills(silver_df: DataFrame) -> list[str]:
    """Return the built-in skills, followed by user-defined skills found in at least one posting."""
    observed_skills = {
        skill for (skill,) in silver_df.select(explode("skills")).distinct().collect()
    }
    return [*SKILLS.labels, *sorted(observed_skills.difference(SKILLS.labels))]


def publish_report(
    spark: SparkSession, silver_path: str, output_path: str, name: str
) -> list[str]:
    """Overwrite a report's tables and return their names. Models also write metrics or profiles."""
    report = REPORTS[name]
    silver_df = read_silver(spark, silver_path)
    needs_skills = "skills" in inspect.signature(report).parameters
    result = (
        report(silver_df, skills=list_skills(silver_df))
        if needs_skills
        else report(silver_df)
    )
    if isinstance(result, DataFrame):
        tables = {name: result}
    else:
        tables = {f"{name}_{suffix}": df for suffix, df in result._asdict().items()}
    for table_name, df in tables.items():
        Table(spark, f"{output_path}/{table_name}").replace(df)
    return list(tables)
