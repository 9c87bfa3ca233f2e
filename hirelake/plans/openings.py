"""Entity resolution for job openings, which are often posted under several job IDs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from hirelake.functions.text import name_key
from hirelake.operators.components import connected_components
from hirelake.operators.keyed import fingerprint
from hirelake.operators.skew import lookup_join, with_group_totals
from hirelake.plans.gold import skill_demand
from hirelake.sources.scratch import materialize

PUBLISHERS_PER_BLOCK = 256


def with_opening_key(postings: DataFrame) -> DataFrame:
    """Add the `opening` key: normalized employer, title, state and city; null if any is blank."""
    key_parts = array(*map(name_key, ("employer_name", "job_title", "state", "city")))
    is_complete = forall("opening", Column.isNotNull)
    return postings.withColumn("opening", key_parts).withColumn(
        "opening", when(is_complete, col("opening"))
    )


def assign_opening_ids(postings: DataFrame) -> DataFrame:
    """Map each `job_id` to a `group_id`, the smallest ID in its connected component.

    Postings are connected by a shared apply link or opening key. To avoid generating all matching
    pairs, each posting is mapped to the smallest ID with its link and the smallest ID with its
    opening key. An edge exists only where those two IDs differ.
    """
    # Fall back to a value unique to the posting, so the first match key is set even without a link.
    link_hash = when(col("apply_link") != "", fingerprint(["apply_link"]))
    match_keys = array(
        coalesce(link_hash, fingerprint(["job_id", "job_id"])),
        when(col("opening").isNotNull(), fingerprint(["opening"])),
    )
    posting_keys = materialize(
        with_opening_key(postings).select("job_id", inline(array_compact(match_keys)))
    )
    edges = materialize(
        with_group_totals(
            posting_keys, ["high", "low"], ["job_id"], {"anchor": (F.min, "job_id")}
        )
        .groupBy("job_id")
        .agg(F.min("anchor").alias("node"), F.max("anchor").alias("other"))
    )
    components = connected_components(edges.select("node", "other"))
    return lookup_join(
        edges, components, ["node"], spread_by=["job_id"], how="left"
    ).select("job_id", coalesce("root", "node").alias("group_id"))


def cross_posting_groups(postings: DataFrame) -> DataFrame:
    """Return `assign_opening_ids` with each group's posting count as `group_size`."""
    size_agg = {"group_size": (F.sum, lit(1))}
    groups = with_group_totals(
        assign_opening_ids(postings), ["group_id"], ["job_id"], size_agg
    )
    return groups.select("job_id", "group_id", "group_size")


def skill_demand_by_opening(silver: DataFrame) -> DataFrame:
    """Count postings and openings per skill, with the `inflation` ratio caused by reposting."""
    grouped = silver.select("job_id", "skills").join(
        assign_opening_ids(silver), "job_id"
    )
    return (
        skill_demand(grouped, ["group_id"])
        .groupBy("skill")
        .agg(
            F.sum("posting_count").alias("posting_count"),
            count("*").alias("opening_count"),
        )
        .withColumn("inflation", col("posting_count") / col("opening_count"))
    )


def publisher_overlap(
    postings: DataFrame, per_tile: int = PUBLISHERS_PER_BLOCK
) -> DataFrame:
    """Count shared openings for each pair of publishers with at least one in common.

    To avoid comparing postings pairwise, each opening is reduced to its set of publishers, and
    identical sets are aggregated before being exploded into pairs. Publishers are hashed into
    blocks of about `per_tile`, which bounds set size even when every publisher lists an opening.
    """
    num_publishers = postings.select(approx_count_distinct("publisher")).first()[0]
    block_id = pmod(
        xxhash64("publisher"), lit(max(1, math.ceil(num_publishers / per_tile)))
    )
    publisher_sets = materialize(
        with_opening_key(postings)
        .filter("opening IS NOT NULL AND publisher IS NOT NULL")
        .groupBy("opening", block_id)
        .agg(sort_array(collect_set("publisher")).alias("boards"))
        .select("opening", "boards")
    )
    pair_counts = (
        publisher_sets.toDF("opening", "boards_a")
        .join(publisher_sets.toDF("opening", "boards_b"), "opening")
        .groupBy("boards_a", "boards_b")
        .count()
        .withColumn("publisher_a", explode("boards_a"))
        .withColumn("publisher_b", explode("boards_b"))
        .filter("publisher_a < publisher_b")
        .groupBy("publisher_a", "publisher_b")
        .agg(F.sum("count").alias("shared_openings"))
    )
    opening_counts = (
        publisher_sets.select(explode("boards").alias("board")).groupBy("board").count()
    )
    union_size = col("openings_a") + col("openings_b") - col("shared_openings")
    return (
        pair_counts.join(
            opening_counts.toDF("publisher_b", "openings_b"), "publisher_b"
        )
        .join(opening_counts.toDF("publisher_a", "openings_a"), "publisher_a")
        .select(
            "publisher_a", "publisher_b", "shared_openings", "openings_a", "openings_b"
        )
        .withColumn("jaccard", col("shared_openings") / union_size)
    )
