"""Kinds of role: k-means over the postings' skills."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from hirelake.functions.skills import SKILLS
from hirelake.operators.itemsets import with_item_vector
from hirelake.parallel import run_concurrently
from hirelake.plans.gold import skill_demand_with_total, total_row_value
from hirelake.sources.scratch import materialize

SETS_PER_PARTITION = 200_000
MIN_PARTITIONS = 4


class RoleClusters(NamedTuple):
    """Each posting's cluster, and per cluster and skill the share of members that ask for it."""

    members: DataFrame
    profiles: DataFrame


def cluster_roles(
    silver: DataFrame,
    k: int = 8,
    starts: int = 2,
    skills: Sequence[str] = SKILLS.labels,
) -> RoleClusters:
    """Sort the postings that have skills into up to `k` clusters, keeping the best of `starts`."""
    tagged = materialize(silver.select("job_id", "skills")).filter(
        array_size("skills") > 0
    )
    model = _fit_best_kmeans(tagged, k, starts, skills)
    assigned = tagged.withColumn("cluster_id", lit(0))
    if model:
        assigned = model.transform(with_item_vector(tagged, "skills", skills))

    profiles = materialize(
        skill_demand_with_total(assigned, ["cluster_id"])
        .withColumn("cluster_size", total_row_value("posting_count", ["cluster_id"]))
        .filter(col("skill").isNotNull())
        .withColumn("skill_share", col("posting_count") / col("cluster_size"))
    )
    shares = map_from_entries(sort_array(collect_list(struct("skill", "skill_share"))))
    centres = (
        profiles.groupBy("cluster_id")
        .agg(shares.alias("centre"))
        .withColumn(
            "norm", expr("aggregate(map_values(centre), 0D, (sum, c) -> sum + c * c)")
        )
    )
    # Each skill that a posting has turns a term c^2 of the centre's norm into (1 - c)^2.
    distance = expr(
        "aggregate(skills, norm, (sum, skill) -> sum + 1 - 2 * centre[skill])"
    )
    members = assigned.join(broadcast(centres), "cluster_id").select(
        "job_id",
        array_size("skills").alias("skill_count"),
        "cluster_id",
        greatest(distance, lit(0.0)).alias("squared_distance"),
    )
    return RoleClusters(members, profiles)


def _fit_best_kmeans(
    tagged: DataFrame, k: int, starts: int, skills: Sequence[str]
) -> KMeansModel | None:
    distinct = materialize(tagged.groupBy("skills").count())
    sets = distinct.count()
    if sets < 2:
        return None
    # Starting centres are drawn per partition. A layout that follows from the data alone gives
    # the same clusters whatever the order of the input and the size of the cluster.
    partitions = max(MIN_PARTITIONS, math.ceil(sets / SETS_PER_PARTITION))
    arranged = distinct.repartition(partitions, "skills").sortWithinPartitions("skills")
    points = materialize(with_item_vector(arranged, "skills", skills).drop("skills"))
    means = KMeans(
        k=k, weightCol="count", predictionCol="cluster_id", maxIter=50, tol=0.005
    )
    attempts = (
        partial(means.fit, points, {means.seed: seed}) for seed in range(starts)
    )
    fits = run_concurrently(points.sparkSession, *attempts)
    return min(fits, key=lambda model: round(model.summary.trainingCost, 3))
