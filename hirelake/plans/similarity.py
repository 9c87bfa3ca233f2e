"""Similarity search over the skill sets of job postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from hirelake.functions.skills import SKILLS
from hirelake.operators.itemsets import item_indices
from hirelake.operators.keyed import top_n_per_key
from hirelake.operators.set_similarity import NEIGHBOUR_BYTES, nearest_sets
from hirelake.operators.sizing import estimate_task_count
from hirelake.operators.skew import salted_lookup
from hirelake.sources.scratch import materialize


def similar_postings(
    silver: DataFrame,
    k: int = 5,
    threshold: float = 0.7,
    min_skills: int = 5,
    skills: Sequence[str] = SKILLS.labels,
) -> DataFrame:
    """Find up to `k` neighbours per posting with a Jaccard similarity of at least `threshold`.

    Postings with fewer than `min_skills` skills are excluded. The search runs on distinct skill
    sets, so postings with identical skills share one search.
    """
    postings = materialize(
        silver.select("job_id", item_indices("skills", skills).alias("items"))
    )
    postings = postings.filter(array_size("items") >= min_skills)

    # Only k + 1 candidates per skill set are needed; the extra one allows for a self-match.
    candidates = top_n_per_key(postings, ["items"], ["job_id"], k + 1)
    sets = materialize(
        candidates.groupBy("items").agg(collect_list("job_id").alias("ids"))
    )
    self_pairs = sets.select(
        "items", col("items").alias("other"), lit(1.0).alias("similarity")
    )
    neighbour = struct("similarity", "similar_job_id")
    num_partitions = estimate_task_count(
        sets.sparkSession, sets.count() * (k + 1), NEIGHBOUR_BYTES
    )
    neighbours = (
        self_pairs.union(nearest_sets(sets, len(skills), k, threshold))
        .repartition(num_partitions, "other")
        .join(sets.toDF("other", "ids"), "other")
        .repartition(num_partitions, "items")
        .withColumn("similar_job_id", explode("ids"))
        .groupBy("items")
        .agg(
            F.slice(sort_array(collect_list(neighbour), asc=False), 1, k + 1).alias(
                "best"
            )
        )
    )
    non_self_matches = F.filter("best", lambda x: x["similar_job_id"] != col("job_id"))
    return (
        salted_lookup(postings, neighbours, ["items"], spread_by=["job_id"])
        .select("job_id", inline(F.slice(non_self_matches, 1, k)))
        .select("job_id", "similar_job_id", "similarity")
    )
