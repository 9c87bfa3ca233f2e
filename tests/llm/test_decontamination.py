"""Test the positional index and contamination rule against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from hirelake.llm import corpus, inverted_index
from hirelake.llm.decontamination import measure_contamination, drop_contaminated
from hirelake.llm.inverted_index import PositionalIndex
from hirelake.operators import skew
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    to_row_counts,
    create_benchmark_df,
    documents,
    generate_text,
)
from tests.support import create_df, rows

# Synthetic benchmark questions.
QUESTION = generate_text("question", 20)
EXACT = generate_text("exact", 13)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, f"{generate_text('intro', 3)} {QUESTION}"),
    (2, EXACT),
    (2, EXACT),
    (3, "Écoute, 42!"),
    (4, "la " * 15),
    (5, "?!"),
    (6, None),
    (None, "nameless"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCS,
    (1, QUESTION.upper().replace(" ", ", ")),
    (1, "The same id with a clean text"),
    (2, f"{generate_text(2, 247)} {EXACT}"),
    (3, f"{generate_text(3, 248)} {EXACT}"),
    (4, EXACT.rpartition(" ")[0]),
    (5, "ÉCOUTE_42 écoute 42"),
    (6, "la " * 40),
    (7, f"{LONG_TEXT} {QUESTION}"),
    *[(None, f"nameless {EXACT}")] * 2,
]


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_contamination(doc_id, text):
    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        terms = tokenize(item)
        size = min(len(terms), 13)
        ngrams = [terms[i : i + size] for i in range(len(terms) - size + 1) if size]
        for i in range(len(tokens)):
            if tokens[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        tuple(sorted(item_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_contamination_matches_brute_force_search(cluster, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(inverted_index, "FILTER_WORDS", 1)
    index = PositionalIndex.build(documents(cluster, DOCUMENTS))
    report = measure_contamination(index, create_benchmark_df(cluster, BENCHMARK_ITEMS))
    actual = rows(report, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    expected = Counter(compute_expected_contamination(*value) for value in DOCUMENTS)
    assert Counter((*row[:3], tuple(row[3]), row[4]) for row in actual) == expected
    assert {(2, 260, 13, (2,), True), (3, 261, 13, (2,), False)} <= set(expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_respects_slop(spark, tmp_path, slop):
    rng = random.Random(3)
    texts = [rng.choices("aaabbcde", k=40) for _ in range(20)]
    phrases = {tuple(rng.choices("abcdez", k=rng.randint(1, 5))) for _ in range(40)}
    expected = Counter()
    for doc_id, text in enumerate(map("".join, texts)):
        for phrase in phrases:
            for match in re.finditer(f"(?=({'.*?'.join(phrase)}))", text):
                if len(match[1]) <= len(phrase) + slop:
                    expected[phrase, doc_id, *match.span(1)] += 1

    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), f"{tmp_path}/index"
    )
    queries = create_df(
        spark, "terms array<string>", [(list(p),) for p in [*phrases, *phrases, ()]]
    )
    actual = PositionalIndex.open(spark, f"{tmp_path}/index").search(queries, slop)
    actual = rows(actual, "terms", "doc.doc_id", "start", "end")
    assert Counter((tuple(terms), *location) for terms, *location in actual) == expected


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs = documents(spark, DOCUMENTS)
    clean_docs = drop_contaminated(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    assert to_row_counts(clean_docs, "doc_id", "text") == Counter(
        v for v in DOCUMENTS if not compute_expected_contamination(*v)[-1]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, EXACT)]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
