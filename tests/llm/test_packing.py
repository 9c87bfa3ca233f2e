"""Test packing against exhaustive search and naive best fit, and check token IDs round-trip."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelake.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from hirelake.llm.packing import (
    TOKENIZER_FILE,
    pack_chunks,
    build_sequences,
    tokenize_and_chunk,
)
from hirelake.llm.word_encoder import WordEncoder
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_row_counts,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, rows


def generate_length_histograms(count, capacity=30):
    rng = random.Random(1)
    for _ in range(count):
        min_length = rng.choice([1, 5, 8])
        lengths = [
            rng.randint(min_length, rng.choice([15, capacity])) for _ in range(10)
        ]
        yield np.bincount(lengths, minlength=capacity + 1)


def expand_histogram(counts):
    return tuple(np.repeat(np.arange(len(counts)), counts)[::-1].tolist())


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    candidate_bins = [*rooms, capacity]
    next_states = (
        [free_space - lengths[0], *rooms[:index], *rooms[index + 1 :]]
        for index, free_space in enumerate(candidate_bins)
        if free_space >= lengths[0]
    )
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
    )


def get_bin_loads(patterns):
    return sorted(
        sum(n * k for n, k in p.contents) for p in patterns for _ in range(p.bins)
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    pattern_sizes = set()
    for counts in generate_length_histograms(400):
        fixed_patterns, remaining_counts = reduce_by_dominance(counts)
        remaining_bins = fewest_bins(expand_histogram(remaining_counts), 30)
        assert len(get_bin_loads(fixed_patterns)) + remaining_bins == fewest_bins(
            expand_histogram(counts), 30
        )
        assert max(get_bin_loads(fixed_patterns), default=0) <= 30
        pattern_sizes.update(
            sum(count for _, count in pattern.contents) for pattern in fixed_patterns
        )
    assert pattern_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_naive_best_fit():
    for counts in generate_length_histograms(200):
        bin_loads = []
        for length in expand_histogram(counts * 7):
            best_load = max(
                (load for load in bin_loads if load + length <= 30), default=0
            )
            if best_load:
                bin_loads.remove(best_load)
            bin_loads.append(best_load + length)
        assert get_bin_loads(best_fit_decreasing(counts * 7)) == sorted(bin_loads)


def test_bin_plan_is_compact_and_covers_all_chunks_at_scale():
    rng = random.Random(2)
    histogram = {
        length: rng.randrange(1, 10**10) // length for length in range(1, 1025)
    }
    patterns = plan_bins(histogram, 1024)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.bins for length, count in pattern.contents}
        )
    assert packed_counts == histogram and len(patterns) < 4 * 1024


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_token_ids(cluster, file):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    records = [
        *EDGE_CASE_DOCS,
        *((n, generate_text(n, n)) for n in range(80)),
        (80, " a" * 255),
        (81, " a" * 256),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in records:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, start // 256, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )

    packed_df = pack_chunks(
        tokenize_and_chunk(documents(cluster, records), 256, tokenizer_path=path), 256
    )
    sequences = rows(build_sequences(packed_df), "n_tokens", "ids", "pieces")
    actual = Counter()
    for n_tokens, ids, chunks in sequences:
        ids = np.frombuffer(ids, "<u4").tolist()
        assert n_tokens == len(ids) <= 256
        for offset, length, doc_id, chunk_index in map(dict.values, chunks):
            actual[doc_id, chunk_index, tuple(ids[offset : offset + length])] += 1
    assert actual == expected
    assert len(sequences) <= sum(row[0] for row in sequences) / 256 + 3


def test_word_level_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("hirelake.llm.word_encoder.REMEMBERED_WORDS", 5000)
    with open(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", "rb") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(3)
    fragments = [
        *"  \n\x1c\xa0aJİßΣé\u030c\u0958'sS.,!?#~1漢",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]
    texts += [f"A{chr(code)}." for code in range(0x20000) if chr(code).islower()]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.by_word
    batches = (
        encoder.encode(pa.array(text_batch)) for text_batch in batched(texts, 3000)
    )
    assert [ids.tolist() for batch in batches for ids in batch] == [
        e.ids for e in expected
    ]


def test_packs_many_duplicate_rows_without_gaps(cluster):
    chunks_df = create_df(
        cluster, "doc_id int, length int", [(None, 3)] * 500 + [(1, 4), (2, 10)] * 20
    )
    chunks_df = with_clashing_columns(chunks_df)
    packed_df = pack_chunks(chunks_df, 10)
    spans_by_sequence = defaultdict(list)
    assert to_row_counts(packed_df, "doc_id", "length", "row") == to_row_counts(
        chunks_df, "doc_id", "length", "row"
    )
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        spans_by_sequence[sequence_id].append((offset, length))
    for spans in spans_by_sequence.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert starts == [offset for offset, _ in spans] and end <= 10


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(pack_chunks(tokenize_and_chunk(documents(spark, [])))) == []
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            pack_chunks(create_df(spark, "length int", [(length,)]), 10)
