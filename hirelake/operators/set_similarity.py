"""Top-k Jaccard similarity search: a fast approximate pass followed by an exact pass.

The sets are sorted repeatedly, each time by a different MinHash sequence. Similar sets are likely
to sort close together, so comparing each with the next few finds most neighbours. This gives each
set a minimum similarity that any further neighbour must reach.

The exact pass uses prefix filtering: two sets can only reach that bound if they share one of their
rarest items, and a higher bound means a shorter prefix. A join on these items compares candidates
as bitmasks. It emits only pairs that meet the bound, but its runtime is quadratic in the number of
sets that share a prefix item.

Both passes multiply the number of rows, so each shuffle's task count is derived from a row count.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005), and
Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
"""

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
)

from hirelake.functions.text import collection_literal
from hirelake.operators.ordering import with_lead_values
from hirelake.operators.sizing import rows_per_task, estimate_task_count
from hirelake.sources.scratch import stored, materialize_and_clean_up

NUM_SORT_ORDERS = 24
NEIGHBOUR_WINDOW_SIZE = 27
NUM_MINHASHES = 96

# Number of MinHash values per sort key, and the number of bits each is truncated to.
_KEY_HASHES = 12
_HASH_BITS = 5

# Approximate sort memory for a pair of IDs, and for a pair of sets with their items.
_PAIR_BYTES = 64
NEIGHBOUR_BYTES = 512


def nearest_sets(
    sets: DataFrame,
    universe: int,
    k: int,
    threshold: float,
    orders: int = NUM_SORT_ORDERS,
) -> DataFrame:
    """Return each set's `k` most similar `other` sets with `similarity` of at least `threshold`.

    `sets` has one row per distinct `items` array of integers in [0, `universe`). The result is
    exact: `orders` affects only the runtime and how ties between neighbours are broken.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    words = range(math.ceil(universe / 64))
    sets = sets.filter(array_size("items") > 0)
    sets = stored(
        sets.select(
            monotonically_increasing_id().alias("id"), "items", *_bitmask_columns(words)
        )
    )
    spark, num_sets = sets.sparkSession, sets.count()

    def find_approximate_pairs() -> DataFrame:
        # Budget for a quarter of each row's possible pairs, as most fall below the threshold.
        row_bytes = (
            _estimate_bitmask_row_bytes(words)
            + 2 * (k + NEIGHBOUR_WINDOW_SIZE) * _PAIR_BYTES // 4
        )
        tasks = estimate_task_count(spark, num_sets * orders, row_bytes)
        return _top_k_pairs(
            _sorted_pairs(sets, words, k, threshold, orders, tasks), k, tasks
        )

    approx_pairs = materialize_and_clean_up(spark, find_approximate_pairs)

    # Any two distinct Jaccard similarities differ by more than this.
    epsilon = 0.5 / universe**2
    bounds = approx_pairs.groupBy("id").agg(
        when(count("*") == k, F.min("similarity") + epsilon).alias("needed")
    )
    queries = sets.join(bounds, "id", "left").fillna({"needed": threshold})
    exact_pairs = stored(
        _prefix_filter_pairs(
            queries, sets, words, threshold, _rank_items_by_rarity(sets, universe)
        )
    )
    return (
        _top_k_pairs(
            approx_pairs.unionByName(exact_pairs),
            k,
            estimate_task_count(spark, num_sets * k + exact_pairs.count(), _PAIR_BYTES),
        )
        .join(sets, "id")
        .repartition(
            estimate_task_count(spark, num_sets * k, NEIGHBOUR_BYTES), "other_id"
        )
        .join(sets.selectExpr("id AS other_id", "items AS other"), "other_id")
        .select("items", "other", "similarity")
    )


def _bitmask_columns(words: range) -> list[Column]:
    """Encode `items` as a bitmask, with one column per 64-bit word."""
    set_bit_sql = "(bits, item) -> bits | shiftleft(1L, item % 64)"
    return [
        expr(
            f"aggregate(filter(items, item -> item div 64 = {n}), 0L, {set_bit_sql}) AS bits{n}"
        )
        for n in words
    ]


def _estimate_bitmask_row_bytes(words: range) -> int:
    """Estimate the sort memory for one bitmask with its ID and keys."""
    return 112 + 8 * len(words)


def _jaccard_similarity(words: range, left_prefix: str, right_prefix: str) -> Column:
    """Compute the Jaccard similarity of two bitmasks, given their column name prefixes."""
    intersection_size, union_size = (
        " + ".join(
            f"bit_count({left_prefix}bits{n} {operator} {right_prefix}bits{n})"
            for n in words
        )
        for operator in "&|"
    )
    return expr(f"({intersection_size}) / ({union_size})").alias("similarity")


def _top_k_pairs(pairs: DataFrame, k: int, tasks: int) -> DataFrame:
    """Return each set's top `k` pairs. Duplicates share a rank, so deduplication can run last."""
    rank = dense_rank().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "other_id")
    )
    return (
        pairs.filter("id != other_id")
        .repartition(tasks, "id")
        .withColumn("place", rank)
        .filter(col("place") <= k)
        .drop("place")
        .distinct()
    )


def _sorted_pairs(
    sets: DataFrame, words: range, k: int, threshold: float, orders: int, tasks: int
) -> DataFrame:
    """Return pairs that meet `threshold` within `k + NEIGHBOUR_WINDOW_SIZE` rows in any sort."""
    sort_keys = _build_sort_keys(sets.repartition(tasks, "id"), words, orders)
    return (
        with_lead_values(
            sort_keys,
            ["sorting", "key", "tie"],
            "own",
            k + NEIGHBOUR_WINDOW_SIZE,
            tasks,
        )
        .selectExpr("own", "explode_outer(following) AS other")
        .select(
            "own.id",
            col("other.id").alias("other_id"),
            _jaccard_similarity(words, "own.", "other."),
        )
        .filter(col("similarity") >= threshold)
        .selectExpr(
            "stack(2, id, other_id, other_id, id) AS (id, other_id)", "similarity"
        )
    )


def _build_sort_keys(sets: DataFrame, words: range, orders: int) -> DataFrame:
    """Build a `key` per set and sort order (`sorting`), with the set's ID and bitmask in `own`."""
    mask_cols = ", ".join(f"bits{n}" for n in words)
    minhash_sql = f"array_min(transform(items, item -> xxhash64(seed, item))) & {2**_HASH_BITS - 1}"
    hash_indices = [
        random.Random(n).sample(range(NUM_MINHASHES), _KEY_HASHES)
        for n in range(orders)
    ]
    key_sql = " | ".join(
        f"shiftleft(hashes[draw[{n}]], {n * _HASH_BITS})" for n in range(_KEY_HASHES)
    )
    return (
        sets.selectExpr(
            f"struct(id, {mask_cols}) AS own",
            "xxhash64(items) AS content",
            f"transform(sequence(1, {NUM_MINHASHES}), seed -> {minhash_sql}) AS hashes",
        )
        .select(
            "*",
            posexplode(collection_literal(hash_indices, "array<array<int>>")).alias(
                "sorting", "draw"
            ),
        )
        .selectExpr(
            "sorting", f"{key_sql} AS key", "hash(content, sorting) AS tie", "own"
        )
    )


def _rank_items_by_rarity(sets: DataFrame, universe: int) -> Column:
    """Return an array of each item's rank, rarest lowest. Collects one count per item."""
    counts = dict(
        sets.select(explode("items").alias("item")).groupBy("item").count().collect()
    )
    rarest_first = sorted(range(universe), key=lambda item: counts.get(item, 0))
    return collection_literal(
        sorted(range(universe), key=rarest_first.__getitem__), "array<int>"
    )


def _prefix_filter_pairs(
    queries: DataFrame,
    sets: DataFrame,
    words: range,
    threshold: float,
    rarity_ranks: Column,
) -> DataFrame:
    """Return all pairs that meet their query set's `needed` similarity. May contain duplicates."""

    def explode_prefix(min_similarity: Column) -> Column:
        # The tolerance prevents floating-point error from shortening the prefix.
        min_overlap = ceil(array_size("items") * min_similarity - 1e-9).cast("int")
        ranks = sort_array(transform("items", lambda item: rarity_ranks[item]))
        return explode(F.slice(ranks, 1, array_size("items") - min_overlap + 1)).alias(
            "rank"
        )

    columns = ["id", *(f"bits{n}" for n in words)]
    other_cols = (col(name).alias(f"other_{name}") for name in columns)
    query_prefixes = queries.select(*columns, "needed", explode_prefix(col("needed")))
    return (
        _grid_join(
            query_prefixes,
            sets.select(*other_cols, explode_prefix(lit(threshold))),
            _estimate_bitmask_row_bytes(words),
        )
        .select("id", "other_id", "needed", _jaccard_similarity(words, "", "other_"))
        .filter("similarity >= needed")
        .drop("needed")
    )


def _grid_join(left: DataFrame, right: DataFrame, row_bytes: int) -> DataFrame:
    """Join on `rank`, salting both sides to distribute each rank's pairs across all tasks.

    Each record is replicated along one row or column of a square salt grid, not to every task. The
    grid is sized so any cell fits in a task, assuming `left` has no more rows per rank than `right`.
    """
    spark = left.sparkSession
    rank_counts = [row["count"] for row in right.groupBy("rank").count().collect()]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_splits = max(rank_counts, default=0) / rows_per_task(2 * row_bytes)
    grid_size = math.ceil(max(math.sqrt(shuffle_partitions), min_splits))
    tasks = max(
        shuffle_partitions,
        estimate_task_count(spark, sum(rank_counts) * grid_size, 2 * row_bytes),
    )

    def salt_and_replicate(
        df: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        # Set the task count explicitly, since Spark would size the stage by its small input.
        return (
            df.withColumn(salt_col, pmod(F.hash(key), lit(grid_size)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(grid_size - 1))))
            .repartition(tasks, "rank", "salt", "other_salt")
        )

    return salt_and_replicate(left, "id", "salt", "other_salt").join(
        salt_and_replicate(right, "other_id", "other_salt", "salt").hint("merge"),
        ["rank", "salt", "other_salt"],
    )
