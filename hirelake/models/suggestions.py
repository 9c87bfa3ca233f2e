"""Collaborative filtering to suggest the skills an employer is likely to require next.

The model is EASE (Steck, "Embarrassingly Shallow Autoencoders for Sparse Data", 2019): each skill
is regressed on all other skills across employers. It needs only employer counts per skill pair, so
it trains in a single pass and its size depends only on the skill dictionary.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    array_remove,
    array_size,
    arrays_overlap,
    avg,
    col,
    collect_list,
    count,
    element_at,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hirelake.functions.skills import SKILLS
from hirelake.functions.text import collection_literal
from hirelake.operators.itemsets import cooccurrence_matrix, item_indices
from hirelake.plans.market import with_employer
from hirelake.plans.postings import explode_skills
from hirelake.sources.scratch import materialize

# The L2 penalty scales with the employer count, plus a floor to regularize small datasets.
PENALTY_SHARE, PENALTY_FLOOR = 0.1, 10.0


def suggest_skills(
    silver: DataFrame, n: int = 5, skills: Sequence[str] = SKILLS.labels
) -> DataFrame:
    """Suggest up to `n` new skills per employer, each with a rank (`position`) and a `score`.

    `because_of` is the employer's existing skill that contributes most to the score.
    """
    employer_skills = materialize(_collect_employer_skills(silver))
    weights = _compute_ease_weights(
        cooccurrence_matrix(employer_skills, "skills", skills)
    )
    skill_names = collection_literal(list(skills), "array<string>")
    weight_matrix = collection_literal(weights.tolist(), "array<array<double>>")
    item = col("item")
    contributions = transform(
        "known", lambda i: struct(weight_matrix[i][item], i.alias("own"))
    )
    return (
        _with_top_suggestions(employer_skills, weights, n, skills)
        .select(
            "employer", "known", posexplode_outer("best").alias("place", "suggestion")
        )
        .select("employer", "known", "place", "suggestion.*")
        .filter(col("score") > 0)
        .select(
            "employer",
            (col("place") + 1).alias("position"),
            skill_names[item].alias("skill"),
            "score",
            skill_names[array_max(contributions)["own"]].alias("because_of"),
        )
    )


def suggestion_quality(
    silver: DataFrame, n: int = 5, skills: Sequence[str] = SKILLS.labels
) -> DataFrame:
    """Evaluate the top `n` suggestions by holding out each employer's most recently adopted skill.

    Return one row with the model's `hit_rate` and that of a popularity baseline.
    """
    employer_skills = materialize(
        _collect_employer_skills(silver)
        .filter(array_size("skills") > 1)
        .withColumn("hidden", element_at("skills", -1))
        .withColumn("skills", array_remove("skills", col("hidden")))
    )
    gram = cooccurrence_matrix(employer_skills, "skills", skills)
    popularity = np.tile(gram.diagonal().astype(float), (len(skills), 1))
    is_hit = arrays_overlap("best.item", item_indices(array("hidden"), skills)).cast(
        "int"
    )
    scored = _with_top_suggestions(
        employer_skills, _compute_ease_weights(gram), n, skills
    ).withColumn("hit", is_hit)
    metrics = _with_top_suggestions(scored, popularity, n, skills).agg(
        count("*").alias("employers"),
        avg("hit").alias("hit_rate"),
        avg(is_hit).alias("baseline_hit_rate"),
    )
    return metrics.filter(col("employers") > 0)


def _collect_employer_skills(silver: DataFrame) -> DataFrame:
    """Collect each employer's distinct `skills`, ordered by when they were first posted."""
    # Break ties between skills from the same posting by hash, so that no skill is always last.
    sort_key = struct("since", xxhash64("employer", "skill"), "skill")
    return (
        explode_skills(with_employer(silver), "employer", "posted_at")
        .groupBy("employer", "skill")
        .agg(F.min("posted_at").alias("since"))
        .groupBy("employer")
        .agg(sort_array(collect_list(sort_key))["skill"].alias("skills"))
    )


def _compute_ease_weights(gram: np.ndarray) -> np.ndarray:
    """Compute EASE weights, where entry (i, j) is skill i's contribution to skill j's score."""
    penalty = PENALTY_FLOOR + PENALTY_SHARE * gram.max()
    inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    return np.eye(len(gram)) - inverse / inverse.diagonal()


def _with_top_suggestions(
    df: DataFrame, weights: np.ndarray, n: int, skills: Sequence[str]
) -> DataFrame:
    """Add `known` (existing skill indices) and `best` (the top `n` new skills as (score, item))."""
    weight_matrix = collection_literal(weights.tolist(), "array<array<double>>")

    def score_item(item: Column) -> Column:
        score = aggregate(
            "known", lit(0.0), lambda acc, i: acc + weight_matrix[i][item]
        )
        return struct(score.alias("score"), item.alias("item"))

    candidates = array_except(sequence(lit(0), lit(len(skills) - 1)), "known")
    top_n = F.slice(sort_array(transform(candidates, score_item), asc=False), 1, n)
    return df.withColumn("known", item_indices("skills", skills)).withColumn(
        "best", top_n
    )
