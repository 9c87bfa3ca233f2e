"""Test DartMinHash against exact similarity, and clustering against an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from hirelake.llm import corpus, prefix_filter
from hirelake.llm.dart_minhash import build_shingle_sets, compute_signature, similarity
from hirelake.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    to_row_counts,
    documents,
    generate_text,
)
from tests.support import create_df, rows


def weighted(text):
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard(left, right):
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


PAIRS = [
    (
        generate_text(1, 300),
        apply_random_edits(generate_text(1, 300), 8, random.Random(1)),
    ),
    (generate_text(2, 7), generate_text(2, 8)),
    (f"{generate_text(3, 20)} " * 9, f"{generate_text(3, 20)} " * 2),
    (generate_text(4, 9000), f"{generate_text(4, 6000)} {generate_text(5, 500)}"),
    ("Two words", "two  WORDS"),
    (generate_text(6, 50), ""),
]


@pytest.mark.parametrize("pair", PAIRS, ids=range(len(PAIRS)))
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    exact = jaccard(*map(weighted, pair))
    left, right = build_shingle_sets(pa.array(pair), 5)
    assert similarity(left, right) == pytest.approx(exact)
    assert (
        compute_signature(left, 4000) == compute_signature(right, 4000)
    ).mean() == pytest.approx(exact, abs=0.03)


def test_clusters_match_all_pairs_comparison(cluster, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(7)
    texts = [generate_text("chain", 150)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    # Many variants near the similarity threshold, excluding the original text.
    texts += [
        apply_random_edits(generate_text("crowd", 150), rng.randint(1, 5), rng)
        for _ in range(70)
    ]
    # Near-duplicate pairs in hot buckets, caused by a passage that many unrelated texts share.
    overlapping_texts = [
        f"{generate_text('passage', 100)} {generate_text(n, 30)}" for n in range(40)
    ]
    texts += [
        *overlapping_texts,
        *(apply_random_edits(text, 2, rng) for text in overlapping_texts[:20]),
    ]
    texts += [generate_text("edge", n) for n in (84, 104)] + [
        generate_text("below", n) for n in (83, 104)
    ]
    texts += [generate_text("copied", 60)] * 80
    rng.shuffle(texts)

    shingle_sets, cluster_ids = list(map(weighted, texts)), list(range(len(texts)))
    for a, b in combinations(cluster_ids, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    expected = Counter(
        (n, cluster_id, cluster_ids.count(cluster_id))
        for n, cluster_id in enumerate(cluster_ids)
    )
    assert (
        to_row_counts(find_duplicate_clusters(documents(cluster, enumerate(texts))))
        == expected
    )


def test_prefix_filter_finds_all_similar_pairs_with_few_false_positives(spark):
    rng = random.Random(8)
    variants = [
        apply_random_edits(generate_text("crowd", 300), rng.choice([3, *[5] * 9]), rng)
        for _ in range(300)
    ]
    shingle_sets = build_shingle_sets(pa.array(variants), 5)
    entries = [
        (node, max(node, 20), shingle_set.weights.sum(), shingle, weight)
        for node, shingle_set in enumerate(shingle_sets)
        for shingle, weight in zip(shingle_set.elements.view("i8"), shingle_set.weights)
    ]
    candidates = prefix_filter.find_candidate_pairs(
        create_df(spark, prefix_filter.ENTRIES_SCHEMA, entries), 0.8
    )
    candidates = set(map(frozenset, rows(candidates)))
    pairs = [(a, b) for a, b in combinations(range(300), 2) if b > 20]
    expected = {
        frozenset((a, b))
        for a, b in pairs
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    }
    assert (
        expected
        and expected <= candidates
        and len(candidates) < 2 * len(expected) < len(pairs) / 3
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    duplicates = [
        (None, f"{LONG_TEXT} more"),
        (907, generate_text("no id", 30).upper()),
    ]
    docs_df = documents(spark, EDGE_CASE_DOCS + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [EDGE_CASE_DOCS[0], *EDGE_CASE_DOCS[5:], duplicates[1]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert not to_row_counts(find_duplicate_clusters(documents(spark, [])))
