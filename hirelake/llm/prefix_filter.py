"""Prefix filtering for weighted set similarity joins, with no false negatives.

Each set is a `node`. Nodes with the same `star` are already connected and are never paired.

With shingles ordered rarest first, the overlap of two sets is at most the smaller suffix weight
from their first shared shingle onward. For similar sets, that shingle is in both prefixes, so only
prefixes are joined. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Edited copies of one text can pass the prefix filter even when they are below the threshold, so each
set is also hashed into a bitmask. Each differing bit implies a shingle missing from one of the sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    expr,
    first,
    least,
    lit,
    when,
    xxhash64,
)

from hirelake.operators.skew import salted_join, with_group_totals
from hirelake.sources.scratch import stored

# `weight` is at least 1, and `total` is the sum of the node's weights.
ENTRIES_SCHEMA = "node bigint, star bigint, total double, shingle bigint, weight double"

_MASK_WORDS = 32


def find_candidate_pairs(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the (`node`, `other`) pairs whose weighted Jaccard meets `threshold`."""
    # Minimum overlap of two similar sets, as a fraction of their combined weight.
    min_overlap_ratio = threshold / (1 + threshold)
    most_frequent_first = Window.partitionBy("node").orderBy(desc("holders"), "passage")
    prefixes = stored(
        _group_shared_shingles(shingles)
        .withColumn("rest", F.sum("weight").over(most_frequent_first))
        .filter(col("rest") >= threshold * col("total"))
        .join(_build_bitmasks(shingles), "node")
        .select("passage", "node", "star", "total", "rest", "mask")
    )
    index_prefixes = prefixes.filter(
        col("rest") >= 2 * min_overlap_ratio * col("total")
    ).toDF("passage", "other", "other_star", "other_total", "other_rest", "other_mask")

    # Join on per-star bounds first, so a node is never joined to every member of its own star.
    star_bounds = index_prefixes.groupBy("passage", "other_star").agg(
        F.min("other_total").alias("other_total"),
        F.max("other_rest").alias("other_rest"),
        when(count("*") == 1, first("other_mask")).alias("other_mask"),
    )
    candidate_stars = stored(
        salted_join(prefixes, star_bounds, ["passage"], ["node"])
        .filter(
            (col("star") != col("other_star")) & _can_reach_overlap(min_overlap_ratio)
        )
        .select(*prefixes.columns, "other_star")
    )
    candidate_pairs = salted_join(
        candidate_stars, index_prefixes, ["passage", "other_star"], ["node"]
    )
    return (
        candidate_pairs.filter(_can_reach_overlap(min_overlap_ratio))
        .select("node", "other")
        .distinct()
    )


def _group_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Sum each node's `weight` per `passage`, a group of shingles shared by the same set of nodes.

    Only shingles that occur in more than one star are included.
    """
    aggregations = {
        "holders": (F.sum, lit(1)),
        "passage": (bit_xor, xxhash64("node")),
        "lowest": (F.min, "star"),
        "highest": (F.max, "star"),
    }
    return (
        with_group_totals(shingles, ["shingle"], ["node"], aggregations)
        .filter("lowest < highest")
        .groupBy("node", "star", "total", "passage", "holders")
        .agg(F.sum("weight").alias("weight"))
    )


def _build_bitmasks(shingles: DataFrame) -> DataFrame:
    """Build each node's `mask` by XORing one bit per shingle."""
    bits = shingles.selectExpr(
        "node",
        f"pmod(shingle >> 6, {_MASK_WORDS}) AS word",
        "1L << int(shingle & 63) AS bit",
    )
    mask_words = (expr(f"bit_xor(if(word = {i}, bit, 0L))") for i in range(_MASK_WORDS))
    return bits.groupBy("node").agg(array(*mask_words).alias("mask"))


def _can_reach_overlap(min_overlap_ratio: float) -> Column:
    """Check that `other_total <= total` and the suffix and bitmask bounds allow enough overlap."""
    combined_weight = col("total") + col("other_total")
    hamming_distance_sql = " + ".join(
        f"bit_count(mask[{i}] ^ other_mask[{i}])" for i in range(_MASK_WORDS)
    )
    return (
        (col("other_total") <= col("total"))
        & (least("rest", "other_rest") >= min_overlap_ratio * combined_weight)
        & (
            combined_weight - expr(f"coalesce({hamming_distance_sql}, 0)")
            >= 2 * min_overlap_ratio * combined_weight
        )
    )
