"""Count tokens per document field or section, tokenizing the full text only once.

Tokens can cross section boundaries, so encoding sections separately would not produce the tokens a
model sees. Instead, token character spans are joined to section spans within the task that encodes
the text. This needs no shuffle, and section and unattributed counts sum to the document total.

Sections are an array of `name` and `length` (in code points), contiguous from the start of the
text. A section with a null name is a gap, such as a separator. Any trailing text is also a gap.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
)

from hirelake.llm.batches import (
    broadcast_vocabulary,
    get_cached_encoder,
    explode_indices,
    to_list_array,
    slice_batches,
)
from hirelake.llm.corpus import null_to_empty

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
)

# Sort keys for tokens that overlap several sections. The section with the lowest key is chosen.
BOUNDARY_RULES = {
    "majority": lambda section, overlap: -overlap,
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
}

_SECTION_FIELDS = ("start", "end", "n_tokens", "n_crossing")
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_unattributed bigint, sections array<struct<name: string, "
    "start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"
)


def make_section(name: Column, text: Column) -> Column:
    """Build a section struct from `name` and the length of `text`."""
    return struct(name.cast("string").alias("name"), length(text).alias("length"))


def split_lead_and_paragraphs(text: Column | str) -> Column:
    """Split text into a `lead` sentence and a `paragraph` per remaining line, newline included."""
    text = null_to_empty(text)
    lead = regexp_extract(text, r"(?s)^.*?(?:[.!?]\s+|\n|\z)", 0)
    lines = regexp_extract_all(substr(text, length(lead) + 1), lit(r"[^\n]++\n?|\n"), 0)
    paragraphs = transform(lines, lambda line: make_section(lit("paragraph"), line))
    return concat(array(make_section(lit("lead"), lead)), paragraphs)


def concat_fields(*names: str, separator: str = "\n\n") -> tuple[Column, Column]:
    """Concatenate the named columns with `separator` and return `(sections, text)`."""
    values = [null_to_empty(col(name).cast("string")) for name in names]
    gap = make_section(lit(None), lit(separator))
    parts = [
        part
        for n, value in zip(names, values)
        for part in (gap, make_section(lit(n), value))
    ]
    return array(*parts[1:]), concat_ws(separator, *values)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    text: Column | str = "text",
    rule: str = "majority",
    ranks_path: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_unattributed` and the `sections` counts for each input row.

    `rule` assigns a token that overlaps several sections to the `first`, the `last`, or the one
    with the `majority` of its characters (ties go to the earlier section). A section's `n_crossing`
    is how many of its `n_tokens` cross its boundaries. Tokens entirely in gaps are unattributed.

    Null and empty texts have no tokens. Null `sections` is treated as an empty array, a null or
    negative length as 0, and sections are clipped to the end of the text. Special token strings are
    encoded as ordinary text. `ranks_path` is a byte-level BPE rank file and defaults to
    `RANKS_FILE` in `TOKENIZER_DIR`. Long texts are never truncated. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}")
    ranks_broadcast = broadcast_vocabulary(docs.sparkSession, ranks_path, RANKS_FILE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_cached_encoder(ranks_broadcast, _SpanEncoder)
        for batch in slice_batches(batches):
            yield _count_batch(batch, encoder, rule)

    input_df = docs.select(
        "doc_id",
        null_to_empty(text).alias("text"),
        coalesce(sections, array()).alias("sections"),
    )
    return input_df.mapInArrow(
        count_partition, f"doc_id {input_df.dtypes[0][1]}, {_COUNTS_SCHEMA}"
    )


class _SpanEncoder:
    """Derives token offsets from token lengths, as byte-level tokens partition the UTF-8 bytes."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.ranks = ranks
        self.encoding = self._encoding(SPLIT_PATTERN)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive spaces, so pre-tokenize here.
            fallback_encoding = self._encoding(r"(?s).+")
            pieces = regex.findall(SPLIT_PATTERN, text)
            return np.array(
                [
                    token
                    for piece in pieces
                    for token in fallback_encoding.encode_ordinary(piece)
                ]
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, widened to whole characters."""
        byte_lengths = self.sizes[self._ids(text)]
        byte_ends = np.cumsum(byte_lengths)
        cumulative_chars = np.cumsum(
            (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80, dtype=np.int32
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )


def _count_batch(
    batch: pa.RecordBatch, encoder: _SpanEncoder, rule: str
) -> pa.RecordBatch:
    names, lengths = batch["sections"].flatten().flatten()
    named_mask = names.is_valid().to_numpy(zero_copy_only=False)
    lengths = lengths.fill_null(0).to_numpy().clip(0)
    row_offsets = np.cumsum(pc.list_value_length(batch["sections"]).to_numpy())[:-1]

    totals, section_stats = [], []
    for text, section_lengths, is_named in zip(
        batch["text"].to_pylist(),
        np.split(lengths, row_offsets),
        np.split(named_mask, row_offsets),
    ):
        bounds = np.minimum(np.append(0, np.cumsum(section_lengths)), len(text))
        section_spans = bounds[:-1][is_named], bounds[1:][is_named]
        token_spans = encoder.spans(text)
        totals.append(len(token_spans[0]))
        section_stats.append(
            np.stack(
                [
                    *section_spans,
                    *_assign_tokens_to_sections(*token_spans, *section_spans, rule),
                ]
            )
        )

    section_structs = pa.StructArray.from_arrays(
        [names.drop_null(), *np.hstack(section_stats)], ["name", *_SECTION_FIELDS]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": totals,
            "n_unattributed": [
                total - stats[2].sum() for total, stats in zip(totals, section_stats)
            ],
            "sections": to_list_array(
                section_structs, [stats.shape[1] for stats in section_stats]
            ),
        }
    )


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted spans and return total and boundary-crossing tokens per section."""
    n_contained = np.searchsorted(token_ends, section_ends, "right") - np.searchsorted(
        token_starts, section_starts
    )

    # A token's assignment is only ambiguous if a section boundary falls strictly inside it.
    bounds = np.union1d(section_starts, section_ends)
    first_token = np.searchsorted(token_ends, bounds, "right")
    bound_idx, offset = explode_indices(
        (np.searchsorted(token_starts, bounds) - first_token).clip(0)
    )
    crossing_tokens = np.unique(first_token[bound_idx] + offset)
    starts = token_starts[crossing_tokens]
    ends = token_ends[crossing_tokens]

    first_section = np.searchsorted(section_ends, starts, "right")
    token_idx, offset = explode_indices(
        (np.searchsorted(section_starts, ends) - first_section).clip(0)
    )
    section_idx = first_section[token_idx] + offset
    overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )
    token_idx = token_idx[overlap > 0]
    section_idx = section_idx[overlap > 0]
    overlap = overlap[overlap > 0]

    order = np.lexsort(
        (section_idx, BOUNDARY_RULES[rule](section_idx, overlap), token_idx)
    )
    assigned_sections = section_idx[order][
        np.unique(token_idx[order], return_index=True)[1]
    ]
    n_crossing = np.bincount(assigned_sections, minlength=len(section_starts))
    return n_contained.clip(0) + n_crossing, n_crossing
