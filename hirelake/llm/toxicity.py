"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Feature relevance is computed over all training examples, which are then partitioned into shards of
bounded size. Each shard runs FTRL-proximal in its own task, and Spark averages each weight over the
shards that contain its feature. Tasks emit only nonzero weights, so the model is small enough to
broadcast, and scoring is a single pass over the texts with no shuffle.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, pmod, xxhash64

from hirelake.llm.batches import release_memory, releasing_memory, slice_batches
from hirelake.llm.corpus import null_to_empty, select_texts
from hirelake.llm.ftrl import Ftrl, SparseRow, sigmoid
from hirelake.llm.hashing import combine_hashes, hash_strings, split_words
from hirelake.sources.scratch import create_small_df, stored, temporary_scratch

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 200_000
SHARD_CHARS = 8_000_000

# Inflected forms of a word share a prefix, so prefixes of these lengths also count as unigrams.
STEM_LENGTHS = range(3, 9)

# Word offsets for a bigram, a trigram and two skip-grams.
NGRAM_OFFSETS = ((0, 1), (0, 1, 2), (0, 2), (0, 3))

# Most multi-word n-grams occur once. Scale them down so a nonzero weight requires more evidence.
NGRAM_WEIGHT = 0.25

# Unigrams and longer n-grams hash into separate index ranges, followed by the bias term.
_HASH_BUCKETS = 1 << 21
_BIAS_INDEX = 2 * _HASH_BUCKETS
N_FEATURES = _BIAS_INDEX + 1

# Smoothing pseudocount added to each n-gram in both classes, which discounts rare n-grams.
_PRIOR_DOC_COUNT = 10
# Per-example overhead added to the text length when sizing shards.
_ROW_OVERHEAD_CHARS = 100
_WEIGHTS_SCHEMA = "feature bigint, weight double"
# Per-task counts are split into this many blocks, which are summed independently.
_COUNT_BLOCKS = 256
_COUNTS_SCHEMA = "block bigint, counts binary"


def featurize(texts: pa.Array) -> Iterator[SparseRow]:
    """Yield each text's hashed n-gram features, weighted by 1 + ln(count), plus the bias term.

    Values are not length-normalized, so a long non-toxic text cannot dilute an insult.
    """
    raw_words, row_indices = split_words(texts)
    encoded = raw_words.dictionary_encode()
    cleaned = pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pM\pN]+", " ")
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
    vocabulary = parts.flatten()
    id_lists = pa.ListArray.from_arrays(parts.offsets, np.arange(len(vocabulary)))
    id_lists = id_lists.take(encoded.indices)
    word_ids = id_lists.flatten().to_numpy()
    row_indices = row_indices[pc.list_parent_indices(id_lists).to_numpy()]

    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    hashes = hash_strings(vocabulary)
    stems = [
        (~hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, n)), n)
        for n in STEM_LENGTHS
    ]
    for doc_words in np.split(
        word_ids, np.searchsorted(row_indices, np.arange(1, len(texts)))
    ):
        doc_words = doc_words[word_lengths[doc_words] > 0]
        unigrams = [
            hashes[doc_words],
            *(stem[doc_words[word_lengths[doc_words] >= n]] for stem, n in stems),
        ]
        ngrams = [_hash_ngrams(unigrams[0], offsets) for offsets in NGRAM_OFFSETS]
        indices = np.concatenate(
            [
                _to_feature_indices(unigrams),
                _to_feature_indices(ngrams) + _HASH_BUCKETS,
                np.int32([_BIAS_INDEX]),
            ]
        )
        features, counts = np.unique(indices, return_counts=True)
        values = 1 + np.log(counts, dtype=np.float32)
        values[np.searchsorted(features, _HASH_BUCKETS) :] *= NGRAM_WEIGHT
        values[-1] = 1
        yield SparseRow(features, values)


def _hash_ngrams(word_hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    count = max(len(word_hashes) - offsets[-1], 0)
    ngram_hashes = word_hashes[:count] + np.uint64(offsets[-1])
    for offset in offsets[1:]:
        ngram_hashes = combine_hashes(
            ngram_hashes, word_hashes[offset : offset + count]
        )
    return ngram_hashes


def _to_feature_indices(hashes: list[np.ndarray]) -> np.ndarray:
    return (np.concatenate(hashes) & np.uint64(_HASH_BUCKETS - 1)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier that stores only its nonzero `weights`, at most `N_FEATURES`."""

    weights: SparseRow

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null and empty texts use only the bias."""
        weights_broadcast = spark.sparkContext.broadcast(tuple(self.weights))

        @arrow_udf("double")
        @releasing_memory
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(N_FEATURES, np.float32)
            np.put(dense_weights, *weights_broadcast.value)
            for column in columns:
                batches = slice_batches([pa.record_batch({"text": column})])
                rows = (row for batch in batches for row in featurize(batch["text"]))
                margins = [
                    dense_weights.take(features) @ values for features, values in rows
                ]
                yield pa.array(sigmoid(np.array(margins, np.float64)))

        return toxicity(null_to_empty(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet to a new directory."""
        create_small_df(spark, _WEIGHTS_SCHEMA, self.weights).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        return cls.from_table(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path))

    @classmethod
    def from_table(cls, weights: DataFrame) -> "ToxicityModel":
        """Build a model from a DataFrame with one `(feature, weight)` row per feature."""
        table = weights.toArrow().sort_by("feature")
        return cls(SparseRow(table["feature"].to_numpy(), table["weight"].to_numpy()))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    shard_chars: int = SHARD_CHARS,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from up to `max_examples` IDs, sampled by ID hash.

    Rows with a null ID or a label other than 0 or 1 are skipped. An ID with conflicting labels is
    treated as toxic, and examples are deduplicated on text and label. With no training examples,
    every text scores 0.5.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with temporary_scratch(docs.sparkSession):
        examples = (
            select_texts(docs).join(broadcast(sampled_labels), "doc_id").drop("doc_id")
        )
        return _train_and_average_shards(
            stored(examples.distinct()), learner, shard_chars
        )


def _train_and_average_shards(
    examples: DataFrame, learner: Ftrl, shard_chars: int
) -> ToxicityModel:
    """Train one model per shard and return their weighted average.

    For each feature, a shard is weighted by its share of that feature's document frequency.
    """
    total_chars = examples.select(F.sum(length("text") + _ROW_OVERHEAD_CHARS)).first()[
        0
    ]
    n_shards = math.ceil((total_chars or 1) / shard_chars)
    doc_freqs = _compute_document_frequencies(examples)
    stats_broadcast = examples.sparkSession.sparkContext.broadcast(
        (
            _compute_feature_relevance(doc_freqs, n_shards),
            doc_freqs.sum(axis=0, dtype=np.int32),
        )
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        relevance, global_doc_freqs = stats_broadcast.value
        shard = shard.sort_by([("text", "ascending"), ("toxic", "ascending")])
        rows = []
        shard_doc_freqs = np.zeros(N_FEATURES, np.int32)
        for batch in slice_batches(shard.to_batches()):
            for features, values in featurize(batch["text"]):
                scaled = values * relevance.take(features)
                relevant_indices = np.flatnonzero(scaled > 0)
                rows.append(
                    SparseRow(features[relevant_indices], scaled[relevant_indices])
                )
                shard_doc_freqs[rows[-1].features] += 1
        features, weights = learner.fit(rows, shard["toxic"].to_pylist(), N_FEATURES)
        weights = (
            weights
            * relevance[features]
            * (shard_doc_freqs[features] / global_doc_freqs[features])
        )
        del rows, shard_doc_freqs
        release_memory()
        return pa.table({"feature": features, "weight": weights})

    try:
        return ToxicityModel.from_table(
            examples.withColumn("shard", pmod(F.hash("text"), lit(n_shards)))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_shard, _WEIGHTS_SCHEMA)
            .groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
        )
    finally:
        stats_broadcast.destroy()


def _compute_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Return the document frequency per label and feature, as a fixed-size array."""

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_FEATURES), np.int32)
        for batch in slice_batches(batches):
            for row, label in zip(featurize(batch["text"]), batch["toxic"].to_pylist()):
                counts[label][row.features] += 1
        blocks = [
            _compress_counts(block)
            for block in np.array_split(counts.ravel(), _COUNT_BLOCKS)
        ]
        yield pa.record_batch({"block": range(_COUNT_BLOCKS), "counts": blocks})

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            _decompress_counts(partial.as_py()) for partial in partials["counts"]
        )
        return pa.table(
            {"block": partials["block"][:1], "counts": [_compress_counts(total)]}
        )

    totals = (
        examples.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    counts = np.zeros((2, N_FEATURES), np.int32)
    blocks = np.array_split(counts.ravel(), _COUNT_BLOCKS)
    for block_idx, total in totals.collect():
        blocks[block_idx][:] = _decompress_counts(total)
    return counts


def _compress_counts(counts: np.ndarray) -> bytes:
    return zlib.compress(counts, 1)


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), np.int32)


def _compute_feature_relevance(doc_freqs: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute feature scaling factors from the clipped toxic to non-toxic log-count ratio.

    Scaling during training keeps common words out of the model, so few labels are needed to find
    the discriminative ones. See Wang and Manning, "Baselines and Bigrams" (2012).
    """
    class_sizes = doc_freqs[:, [_BIAS_INDEX]].astype(np.float32)
    smoothed = (
        doc_freqs.astype(np.float32) * (class_sizes.sum() / class_sizes.clip(1))
        + _PRIOR_DOC_COUNT
    )
    log_non_toxic, log_toxic = np.log(smoothed, out=smoothed)
    # The learner's step size grows with the scale, so cap it at the range one shard could produce.
    max_log_ratio = math.log1p(class_sizes.sum() / n_shards / _PRIOR_DOC_COUNT)
    relevance = (log_toxic - log_non_toxic).clip(0, max_log_ratio) / 2
    relevance[_BIAS_INDEX] = 1
    return relevance


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including duplicates.

    `predicted` is 1 when `score >= threshold`. Null and empty texts get the low, bias-only score,
    and long texts are never truncated. The score depends only on the text, so identical texts tie.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep only the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)
