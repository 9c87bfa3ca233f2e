"""Queries that fit a model to the stored postings. Holdout evaluation metrics are logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hirelake.models import imputation, pay_effects, roles, suggestions, term_discovery
from hirelake.models.features import EvaluationResult
from hirelake.queries.common import materialize_table, silver_postings, stored_postings
from hirelake.sources import dataset

log = logging.getLogger(__name__)


def _log_and_get_predictions(name: str, evaluation: EvaluationResult) -> DataFrame:
    log.info("%s on held-out postings: %s", name, evaluation.quality.first().asDict())
    return evaluation.predictions


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a salary for every posting, including those with no advertised pay."""
    return _log_and_get_predictions(
        "salary", imputation.estimate_salaries(silver_postings(spark, data_dir))
    )


def remote_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict remote probability from posting text to impute missing flags and find suspect ones."""
    return _log_and_get_predictions(
        "remote flag", imputation.predict_remote(stored_postings(spark, data_dir))
    )


def experience_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an experience range for every posting, including those with no extracted years."""
    silver_df = silver_postings(spark, data_dir)
    return _log_and_get_predictions(
        "experience range", imputation.predict_experience_range(silver_df)
    )


def skill_pay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's effect on pay, controlling for other skills and experience."""
    return pay_effects.skill_pay_factors(silver_postings(spark, data_dir))


def city_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a pay index per city, controlling for employer and required experience."""
    return pay_effects.city_pay_index(silver_postings(spark, data_dir))


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into eight roles by their skills and materialize the cluster profiles."""
    clusters = roles.cluster_roles(silver_postings(spark, data_dir))
    materialize_table(clusters.profiles, "role_profiles")
    return clusters.members


def skill_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five skills each employer is most likely to require next, each with a reason."""
    return suggestions.suggest_skills(silver_postings(spark, data_dir))


def skill_suggestion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the suggestion hit rate on each employer's latest skill with a popularity baseline."""
    return suggestions.suggestion_quality(silver_postings(spark, data_dir))


def skill_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms listed alongside known skills in descriptions but matched by neither dictionary."""
    aliases_df = dataset.skill_aliases(spark, data_dir)
    return term_discovery.propose_terms(stored_postings(spark, data_dir), aliases_df)
