"""Skill co-occurrence analysis.

Spark aggregates postings into counts per skill pair. The resulting graph is bounded by the size of
the skill dictionary, regardless of the number of postings, so it is analysed as one small matrix.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    sort_array,
    try_divide,
    when,
)

from hirelake.functions.skills import SKILLS
from hirelake.functions.text import collection_literal, join_with_pipes
from hirelake.operators.itemsets import (
    cooccurrence,
    cooccurrence_matrix,
    frequent_itemsets,
)
from hirelake.sources.scratch import create_small_df


def skill_pairs(silver: DataFrame, skills: Sequence[str] = SKILLS.labels) -> DataFrame:
    """Compute posting counts and `lift` for each pair of co-occurring skills."""
    names = collection_literal(list(skills), "array<string>")
    diagonal_count = when(col("skill_a") == col("skill_b"), col("pair_count"))
    total_postings = silver.select(count("*")).scalar()
    lift = (
        col("pair_count").cast("double")
        * total_postings
        / expr("double(count_a) * count_b")
    )
    return (
        cooccurrence(silver, "skills", skills)
        .select("item", inline(arrays_zip(names, "together")))
        .toDF("skill_a", "skill_b", "pair_count")
        .filter(col("pair_count") > 0)
        .withColumn(
            "count_a", F.max(diagonal_count).over(Window.partitionBy("skill_a"))
        )
        .withColumn(
            "count_b", F.max(diagonal_count).over(Window.partitionBy("skill_b"))
        )
        .filter("skill_a < skill_b")
        .withColumn("lift", lift)
    )


def skill_bundles(
    silver: DataFrame,
    min_support: float = 0.01,
    min_postings: int = 5,
    max_size: int = 5,
    skills: Sequence[str] = SKILLS.labels,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` skills meeting `min_support` and `min_postings`."""
    total_postings = silver.count()
    min_count = max(
        min_postings, math.ceil(Fraction(str(min_support)) * total_postings)
    )
    return (
        frequent_itemsets(silver, "skills", skills, min_count, max_size)
        .select(
            join_with_pipes(sort_array("items")).alias("skills"),
            array_size("items").alias("skill_count"),
            col("count").alias("posting_count"),
            try_divide("count", lit(total_postings)).alias("support"),
        )
        .filter(col("skill_count") > 1)
    )


def _build_skill_graph(
    silver: DataFrame, skills: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted skill names and their weighted adjacency matrix, excluding isolated nodes."""
    names = sorted(skills)
    weights = cooccurrence_matrix(silver, "skills", names).astype(float)
    np.fill_diagonal(weights, 0)
    has_edges = weights.any(axis=1)
    return (
        np.array(names, dtype=object)[has_edges],
        weights[np.ix_(has_edges, has_edges)],
    )


def skill_centrality(
    silver: DataFrame, damping: float = 0.85, skills: Sequence[str] = SKILLS.labels
) -> DataFrame:
    """Compute each skill's degree (`neighbours`) and exact weighted PageRank."""
    names, weights = _build_skill_graph(silver, skills)
    coefficients = np.eye(len(names)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(names), 1 - damping) / max(len(names), 1)
    )
    return create_small_df(
        silver.sparkSession,
        "skill string, neighbours bigint, centrality double",
        [names, np.count_nonzero(weights, axis=1), scores],
    )


def skill_communities(
    silver: DataFrame, skills: Sequence[str] = SKILLS.labels
) -> DataFrame:
    """Cluster skills by modularity, naming each community after its first skill in sort order."""
    names, weights = _build_skill_graph(silver, skills)
    _, first_indices, community_indices, sizes = np.unique(
        detect_communities(weights),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    return create_small_df(
        silver.sparkSession,
        "skill string, community string, community_size bigint",
        [names, names[first_indices][community_indices], sizes[community_indices]],
    )


def detect_communities(weights: np.ndarray, min_gain: float = 1e-12) -> np.ndarray:
    """Assign a community ID to each node by greedy modularity maximization.

    Each step merges two communities or, failing that, moves a single node. Stops when neither
    gains more than `min_gain`.
    """
    nodes = np.arange(len(weights))
    if not len(nodes):
        return nodes
    normalized = weights / weights.sum()
    modularity_matrix = normalized - np.outer(
        normalized.sum(axis=0), normalized.sum(axis=0)
    )
    np.fill_diagonal(modularity_matrix, 0)

    labels = nodes.copy()
    while True:
        membership = np.eye(len(nodes))[labels]
        affinity = modularity_matrix @ membership
        merge_gains = np.triu(membership.T @ affinity, k=1)
        move_gains = affinity - affinity[nodes, labels][:, None]
        if merge_gains.max() > min_gain:
            merge_target, merge_source = np.unravel_index(
                merge_gains.argmax(), merge_gains.shape
            )
            labels[labels == merge_source] = merge_target
        elif move_gains.max() > min_gain:
            node, move_target = np.unravel_index(move_gains.argmax(), move_gains.shape)
            labels[node] = move_target
        else:
            return labels
