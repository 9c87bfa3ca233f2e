"""Arrow and NumPy helpers for processing batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 18
MAX_VOCABULARY_BYTES = 64 << 20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `target_bytes` of `text`, to bound memory."""
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        slice_ids = (
            np.cumsum(row_bytes)
            * max(round(row_bytes.sum() / target_bytes), 1)
            // (row_bytes.sum() + 1)
        )
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that idle workers do not hold executor memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to call `release_memory` after its last batch."""

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        release_memory()

    return wrapper


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each child's parent index and zero-based position, given child counts per parent."""
    parents = np.repeat(np.arange(len(counts)), counts)
    return parents, np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]


def to_list_array(values: pa.Array | np.ndarray, counts: Sequence[int]) -> pa.ListArray:
    """Group consecutive values into lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the tokenizer file at `path`, defaulting to `default_name` in `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return spark.sparkContext.broadcast({"file": file.read_bytes()})


def get_cached_encoder(
    vocabulary: Broadcast, build_encoder: Callable[[bytes], Any]
) -> Any:
    """Return the encoder for a broadcast vocabulary, cached per worker across a stage's tasks."""
    cache = vocabulary.value
    if "encoder" not in cache:
        cache["encoder"] = build_encoder(cache["file"])
    return cache["encoder"]
