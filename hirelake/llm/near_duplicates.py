"""Near-duplicate document clustering using DartMinHash LSH banding and exact verification.

Buckets are never capped, expanded into all pairs or collected into a single task:

1. Collapse exact duplicates into one node.
2. Compare each bucket member with the bucket's most central member. In a large group of near
   duplicates, this links almost all of them with one comparison each.
3. For members not yet known to be connected, apply an exact prefix filter on their rarest
   shingles to find the candidate pairs that can reach the threshold.
4. Compute clusters as the connected components of the edges verified by exact similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    md5,
    struct,
    unhex,
)

from hirelake.llm import prefix_filter
from hirelake.llm.batches import (
    explode_indices,
    to_list_array,
    releasing_memory,
    slice_batches,
)
from hirelake.llm.corpus import (
    broadcast_if_small,
    with_row_id,
    null_to_empty,
    select_texts,
)
from hirelake.llm.dart_minhash import (
    compute_band_hashes,
    build_shingle_sets,
    compute_signature,
    similarity,
)
from hirelake.operators.components import connected_components
from hirelake.operators.skew import salted_lookup, with_group_totals
from hirelake.sources.scratch import stored, materialize_and_clean_up


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the weighted Jaccard similarity of their shingles reaches `threshold`.

    With the default banding, a pair with similarity 0.8 shares a bucket with 99.99% probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 5

    @property
    def floor(self) -> float:
        """The threshold minus a tolerance for floating-point error in sums of weights."""
        return self.threshold - 1e-9


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each input row's `doc_id`, cluster ID (`class_id`) and cluster row count (`class_size`).

    The cluster ID is its lowest `doc_id`, and is null only if all its IDs are null. Text is
    lowercased and split into words on whitespace. Texts with fewer than five words match only texts
    with the same words, so null, empty and blank texts form one cluster. Repeated rows count as
    ordinary duplicates. The threshold is inclusive, and texts are never truncated. Other columns
    are ignored, and empty input produces empty output.
    """
    doc_digests, members = _cluster_documents(docs, config)
    aggregations = {"class_id": (F.min, "first_id"), "class_size": (F.sum, "copies")}
    cluster_lookup = stored(
        with_group_totals(members, ["root"], ["node"], aggregations).select(
            "digest", *aggregations
        )
    )
    return salted_lookup(doc_digests, cluster_lookup, ["digest"], ["doc_id"]).select(
        "doc_id", *aggregations
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns, choosing the lowest `doc_id` (nulls last).

    Ties are broken by text digest, then arbitrarily among rows with the same ID and text.
    """
    doc_digests, members = _cluster_documents(docs, config)
    first_member = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "first"
    )
    representatives = (
        members.groupBy("root")
        .agg(first_member)
        .select(_dedup_key("first.first_id", "first.digest"), "root")
    )
    key_counts = (
        doc_digests.groupBy(_dedup_key("doc_id", "digest"))
        .count()
        .join(representatives, "key", "left")
    )
    duplicate_keys = stored(
        key_counts.filter("root IS NULL OR count > 1").select("key", "root")
    )

    keyed_docs = docs.select(
        _dedup_key(docs["doc_id"], _text_digest(docs["text"])), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    # The anti join also drops representatives whose key is repeated, so restore one row for each.
    repeated_keys = duplicate_keys.filter("root IS NOT NULL")
    if not repeated_keys.isEmpty():
        repeated_rows = keyed_docs.join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _text_digest(text: Column | str) -> Column:
    return unhex(md5(null_to_empty(text)))


def _dedup_key(doc_id: Column | str, digest: Column | str) -> Column:
    doc_id, digest = (
        col(column) if isinstance(column, str) else column
        for column in (doc_id, digest)
    )
    return struct(doc_id.alias("doc_id"), digest.alias("digest")).alias("key")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `digest`, and each distinct text's `node`, `root`, `first_id` and `copies`."""
    spark = docs.sparkSession
    sketches = stored(_compute_sketches(docs, config))
    distinct_sketches = sketches.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )

    def assign_clusters() -> DataFrame:
        nodes = with_row_id(distinct_sketches, "node")
        roots = connected_components(
            materialize_and_clean_up(
                spark, lambda: _find_similarity_edges(docs, nodes, config)
            )
        )
        return (
            nodes.drop("buckets")
            .join(roots, "node", "left")
            .withColumn("root", _coalesce_with_node("root"))
        )

    return sketches.select("doc_id", "digest"), materialize_and_clean_up(
        spark, assign_clusters
    )


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough (`node`, `other`) edges to connect every similar pair that shares a bucket."""
    buckets = _find_shared_buckets(nodes)
    node_texts = stored(_get_node_texts(docs, nodes.join(buckets, "node", "left_semi")))
    star_edges = buckets.selectExpr("node", "centre", "centre.node AS other").filter(
        "node != other"
    )
    star_edges = stored(_verify_pairs(star_edges.distinct(), node_texts, config))

    # Assign each node to a star, identified by the most central node it is linked to.
    stars = star_edges.groupBy("node").agg(F.max("centre")["node"].alias("star"))
    stars = stored(
        node_texts.select("node")
        .join(stars, "node", "left")
        .select("node", _coalesce_with_node("star"))
    )
    unresolved_texts = node_texts.join(_find_unresolved_nodes(buckets, stars), "node")
    shingles = stored(_explode_shingles(unresolved_texts, config.shingle_words))
    cross_star_edges = _verify_pairs(
        prefix_filter.find_candidate_pairs(shingles, config.floor), node_texts, config
    )
    return star_edges.select("node", "other").union(cross_star_edges)


def _coalesce_with_node(col_name: str) -> Column:
    return coalesce(col_name, "node").alias(col_name)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_words = config.shingle_words
    num_bands = config.bands
    signature_size = config.bands * config.band_size

    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signatures = [
                compute_signature(shingles, signature_size)
                for shingles in build_shingle_sets(batch["text"], shingle_words)
            ]
            band_hashes = compute_band_hashes(np.stack(signatures), num_bands).ravel()
            buckets = to_list_array(band_hashes, [num_bands] * len(batch))
            yield batch.drop_columns("text").append_column("buckets", buckets)

    texts = select_texts(docs).withColumn("digest", _text_digest("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `centre` for buckets with multiple members.

    `centre` is the member with the most bucket collisions across all bands. Among edited copies,
    this is the original or the copy closest to it.
    """
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    with_sizes = with_group_totals(
        memberships, ["bucket"], ["node"], {"size": (F.sum, lit(1))}
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    shared_buckets = stored(
        with_sizes.filter("size > 1").select(
            "bucket", "node", centrality.alias("reach")
        )
    )
    aggregations = {"centre": (F.max, struct("reach", "node"))}
    return stored(
        with_group_totals(shared_buckets, ["bucket"], ["node"], aggregations).drop(
            "reach"
        )
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one `text` per `node`. Only these texts are shuffled for comparison."""
    node_keys = stored(nodes.select("node", _dedup_key("first_id", "digest")))
    keyed_texts = select_texts(docs).select(
        _dedup_key("doc_id", _text_digest("text")), "text"
    )
    return (
        keyed_texts.join(broadcast_if_small(node_keys), "key")
        .select("node", "text")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose exact similarity meets the threshold. The `other` join key may be skewed."""
    shingle_words = config.shingle_words
    min_similarity = config.floor

    @releasing_memory
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = (
                build_shingle_sets(batch[col_name], shingle_words)
                for col_name in ("text", "other_text")
            )
            is_similar = [
                score >= min_similarity for score in map(similarity, *shingle_sets)
            ]
            yield batch.drop_columns(["text", "other_text"]).filter(
                pa.array(is_similar)
            )

    pairs = stored(pairs)
    with_other_text = salted_lookup(
        pairs, node_texts.toDF("other", "other_text"), ["other"], ["node"]
    )
    text_pairs = with_other_text.join(node_texts, "node").select(
        *pairs.columns, "text", "other_text"
    )
    return text_pairs.mapInArrow(verify_batches, pairs.schema)


def _find_unresolved_nodes(buckets: DataFrame, stars: DataFrame) -> DataFrame:
    """Return `node` and `star` for members of buckets that span several stars, ignoring `centre`."""
    members = buckets.filter("node != centre.node").join(stars, "node").drop("centre")
    aggregations = {"lowest": (F.min, "star"), "highest": (F.max, "star")}
    unresolved = with_group_totals(members, ["bucket"], ["node"], aggregations).filter(
        "lowest < highest"
    )
    return unresolved.select("node", "star").distinct()


def _explode_shingles(node_texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode texts into one row per node and shingle, as input for the prefix filter."""

    @releasing_memory
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            row_indices, _ = explode_indices(
                np.array([len(shingles.elements) for shingles in shingle_sets])
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_indices),
                    "star": batch["star"].take(row_indices),
                    "total": np.array(
                        [shingles.weights.sum() for shingles in shingle_sets]
                    )[row_indices],
                    "shingle": np.concatenate(
                        [shingles.elements for shingles in shingle_sets]
                    ).view(np.int64),
                    "weight": np.concatenate(
                        [shingles.weights for shingles in shingle_sets]
                    ),
                }
            )

    return node_texts.mapInArrow(explode_batches, prefix_filter.ENTRIES_SCHEMA)
