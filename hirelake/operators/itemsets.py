"""Co-occurrence counts and frequent itemset mining over a fixed vocabulary."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode_outer,
    expr,
    lit,
    posexplode,
    sort_array,
    transform,
)

from hirelake.functions.text import collection_literal, map_lookup
from hirelake.operators.skew import fits_broadcast
from hirelake.sources.scratch import materialize

# A dense matrix over this many items takes 128 MB.
MAX_MATRIX_ITEMS = 4096


def with_item_vector(
    df: DataFrame, items_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Add `features`, a sparse binary vector with one entry per vocabulary item."""
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, items_col, "features", binary=True
    )
    return encoder.transform(df)


def cooccurrence(df: DataFrame, items_col: str, vocabulary: Sequence[str]) -> DataFrame:
    """Return each `item` with `together`, an array of co-occurrence counts in vocabulary order.

    Rows are summed as vectors before the shuffle, which avoids exploding item pairs into rows.
    """
    return (
        with_item_vector(df.select(items_col), items_col, vocabulary)
        .select(explode_outer(items_col).alias("item"), "features")
        .filter(map_lookup("item", dict.fromkeys(vocabulary, True), "boolean"))
        .groupBy("item")
        .agg(Summarizer.numNonZeros(col("features")).alias("together"))
        .withColumn("together", vector_to_array("together").cast("array<bigint>"))
    )


def cooccurrence_matrix(
    df: DataFrame, items_col: str, vocabulary: Sequence[str]
) -> np.ndarray:
    """Collect `cooccurrence` into a symmetric matrix with item counts on the diagonal."""
    if len(vocabulary) > MAX_MATRIX_ITEMS:
        raise ValueError(f"a dense matrix takes at most {MAX_MATRIX_ITEMS} items")
    counts = dict(cooccurrence(df, items_col, vocabulary).collect())
    zeros = [0] * len(vocabulary)
    return np.array([counts.get(item, zeros) for item in vocabulary], dtype=np.int64)


def item_indices(items: Column | str, vocabulary: Sequence[str]) -> Column:
    """Map items to sorted, zero-based vocabulary indices, dropping out-of-vocabulary items."""
    index_by_item = {item: i for i, item in enumerate(vocabulary)}
    indices = transform(items, lambda item: map_lookup(item, index_by_item, "int"))
    return sort_array(array_compact(indices))


def frequent_itemsets(
    df: DataFrame,
    items_col: str,
    vocabulary: Sequence[str],
    min_count: int,
    max_size: int,
) -> DataFrame:
    """Return itemsets of up to `max_size` items found in at least `min_count` rows, with counts.

    FP-growth has no itemset size limit, so a few rows containing every item would make it enumerate
    all subsets of the vocabulary. This level-wise (Apriori-style) search extends only frequent
    itemsets instead. Each itemset is encoded as an integer with one digit per item.
    """
    base = len(vocabulary)
    if base**max_size >= 2**63:
        raise ValueError(
            f"sets of {max_size} out of {base} items do not fit into 64 bits"
        )
    baskets = materialize(
        df.groupBy(item_indices(items_col, vocabulary).alias("basket")).count()
    )
    prefixes = baskets.select("count", lit(0).cast("bigint").alias("code"), "basket")
    names = collection_literal(list(vocabulary), "array<string>")
    levels = []
    for size in range(1, max_size + 1):
        candidates = prefixes.select(
            "*", posexplode("basket").alias("place", "item")
        ).select(
            "count",
            (col("code") * base + col("item")).alias("code"),
            F.slice("basket", col("place") + 2, base).alias("basket"),
        )
        support_counts = candidates.groupBy("code").agg(F.sum("count").alias("count"))
        frequent = materialize(support_counts.filter(col("count") >= min_count))
        digits = (
            expr(f"code div {base**power} % {base}") for power in reversed(range(size))
        )
        levels.append(
            frequent.select(array(*(names[d] for d in digits)).alias("items"), "count")
        )
        if size < max_size:
            codes = frequent.select("code")
            codes = broadcast(codes) if fits_broadcast(codes) else codes
            prefixes = candidates.join(codes, "code", "left_semi")
    return reduce(DataFrame.union, levels)
