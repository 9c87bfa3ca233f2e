"""Pack tokenized documents into as few fixed-length training sequences as possible.

Spark computes a histogram of chunk lengths, which has at most `capacity` rows regardless of corpus
size, and `bin_patterns` solves it as a single bin-packing problem. Each chunk is then assigned a
slot by its rank among chunks of the same length, so no space is wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.llm.batches import (
    broadcast_vocabulary,
    get_cached_encoder,
    explode_indices,
    release_memory,
    releasing_memory,
    slice_batches,
)
from hirelake.llm.bin_patterns import BinPattern, plan_bins
from hirelake.llm.corpus import with_row_id, select_texts
from hirelake.llm.word_encoder import WordEncoder
from hirelake.sources.scratch import create_small_df

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
TOKEN_ID_BYTES = 4

_SLICE_BYTES = 4 << 20
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "fixed")
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, copies bigint, "
    "first_sequence bigint, first_offset bigint, fixed boolean"
)


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split into chunks if longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids` (little-endian
    uint32). Null or empty text yields only the EOS token, and duplicate rows each produce their own
    chunks. The tokenizer defaults to `TOKENIZER_FILE` in the `TOKENIZER_DIR` directory. Texts are
    never truncated. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocab_broadcast = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, TOKENIZER_FILE
    )
    eos_bytes = eos_token_id.to_bytes(TOKEN_ID_BYTES, "little")
    bytes_per_chunk = capacity * TOKEN_ID_BYTES

    def split_into_chunks(doc_ids: pa.Array, encoded: list[bytes]) -> pa.RecordBatch:
        lengths = np.array([len(ids) // TOKEN_ID_BYTES for ids in encoded])
        row_indices, chunk_indices = explode_indices(-(-lengths // capacity))
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.minimum(
                    lengths[row_indices] - chunk_indices * capacity, capacity
                ),
                "ids": [
                    ids[start : start + bytes_per_chunk]
                    for ids in encoded
                    for start in range(0, len(ids), bytes_per_chunk)
                ],
            }
        )

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_cached_encoder(vocab_broadcast, WordEncoder)
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoded = (
                ids.tobytes() + eos_bytes for ids in encoder.encode(batch["text"])
            )
            for sub_batch in slice_batches([batch]):
                yield split_into_chunks(
                    sub_batch["doc_id"], list(islice(encoded, len(sub_batch)))
                )
            release_memory()

    texts = select_texts(docs)
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` by its `length`, contiguously from 0.

    `fixed` indicates whether the sequence was determined by dominance rather than best fit. Other
    columns pass through unless they have one of these three names. Every row, including duplicates,
    is placed exactly once, and rows of equal length are interchangeable. A length that is null or
    not between 1 and `capacity` raises an error. Empty input produces no sequences.
    """
    payload = struct(chunks.drop(*_PLACEMENT_COLUMNS)["*"]).alias("piece")
    indexed_chunks = with_row_id(
        chunks.select(col("length").cast("long"), payload), "row"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    patterns = plan_bins(
        dict(indexed_chunks.groupBy(valid_length).count().collect()), capacity
    )
    slots = broadcast(_build_slots(chunks.sparkSession, patterns))
    return (
        _with_rank(indexed_chunks)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
            "fixed",
        )
    )


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Assemble each sequence's `n_tokens`, `ids` and `pieces` (chunk metadata for attention masks)."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def _with_rank(chunks: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, using salting because lengths can be skewed."""
    num_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks.withColumn("salt", pmod(xxhash64("row"), lit(num_salts)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt").count().withColumn("before", rank_offset)
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    return (
        salted.withColumn("place", local_rank)
        .join(salt_offsets, ["length", "salt"])
        .selectExpr("length", "piece", "before + place AS rank")
    )


def _build_slots(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Map each length's rank ranges to bin patterns. The capacity bounds the number of rows."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for length_counts, num_bins, is_fixed in patterns:
        offset = 0
        for length, copies in length_counts:
            first_rank = assigned_counts[length]
            assigned_counts[length] += num_bins * copies
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    copies,
                    sequence_id,
                    offset,
                    is_fixed,
                )
            )
            offset += length * copies
        sequence_id += num_bins
    return create_small_df(
        spark,
        _SLOTS_SCHEMA,
        list(zip(*slots)) or [[] for _ in _SLOTS_SCHEMA.split(",")],
    )
