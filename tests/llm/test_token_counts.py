"""Test token attribution against a second tokenizer library and a per-token reference count."""

import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import arrays_zip
from tokenizers import Tokenizer

from hirelake.llm.token_counts import (
    count_tokens,
    concat_fields,
    split_lead_and_paragraphs,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_tokens_are_attributed_to_sections_by_rule(spark, offsets, rule):
    rng, cases, expected = random.Random(1), [], {}
    for doc_id in range(60):
        text = f"{generate_text(doc_id, 8)} internationalization 🚀漢字\n\n{generate_text(-doc_id, 4)}"
        lengths = [rng.choice([0, 1, 2, 3, 7, 20]) for _ in range(rng.randrange(25))]
        names = [rng.choice(["a", "b", None]) for _ in lengths]
        bounds = pairwise(min(end, len(text)) for end in accumulate(lengths, initial=0))
        sections = [[name, *span, 0, 0] for name, span in zip(names, bounds) if name]
        for start, end in offsets(text):
            overlaps = [(min(end, s[2]) - max(start, s[1]), s) for s in sections]
            if overlaps := [pair for pair in overlaps if pair[0] > 0]:
                largest = max(overlaps, key=lambda pair: pair[0])
                overlap, section = {
                    "majority": largest,
                    "first": overlaps[0],
                    "last": overlaps[-1],
                }[rule]
                section[3] += 1
                section[4] += overlap < end - start
        total = len(offsets(text))
        expected[doc_id] = total, total - sum(s[3] for s in sections), sections
        cases.append((doc_id, text, names, lengths))

    docs_df = create_df(
        spark,
        "doc_id bigint, text string, name array<string>, length array<int>",
        cases,
    )
    actual = rows(count_tokens(docs_df, arrays_zip("name", "length"), rule=rule))
    assert {
        i: (n, unattributed, [list(s.values()) for s in ss])
        for i, n, unattributed, ss in actual
    } == expected


def test_section_counts_sum_to_total_for_edge_case_documents(spark, offsets):
    actual = rows(
        count_tokens(
            documents(spark, EDGE_CASE_DOCS), split_lead_and_paragraphs("text")
        )
    )
    totals = Counter(
        (i, n, unattributed, sum(s["n_tokens"] for s in ss))
        for i, n, unattributed, ss in actual
    )
    assert totals == Counter(
        (i, n := len(offsets(text)), 0, n) for i, text in EDGE_CASE_DOCS
    )


def test_space_after_lead_is_counted_with_next_word(spark):
    docs_df = documents(spark, [(1, "Hello there. Good day\nBye")])
    ((sections,),) = rows(
        count_tokens(docs_df, split_lead_and_paragraphs("text")), "sections"
    )
    assert [tuple(section.values()) for section in sections] == [
        ("lead", 0, 13, 3, 0),
        ("paragraph", 13, 22, 3, 1),
        ("paragraph", 22, 25, 2, 0),
    ]


def test_field_separators_are_unattributed(spark):
    docs_df = create_df(
        spark, "doc_id bigint, title string, body string", [(1, "A title", None)]
    )
    ((_, total, unattributed, sections),) = rows(
        count_tokens(docs_df, *concat_fields("title", "body"))
    )
    assert (total, unattributed) == (3, 1)
    assert [(s["name"], s["n_tokens"]) for s in sections] == [("title", 2), ("body", 0)]


def test_encodes_very_long_runs_of_one_character(spark, offsets):
    texts = ["a" + " " * 1_100_000 + "b", "x" * 300_000]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), split_lead_and_paragraphs("text")
    )
    assert rows(counts_df.orderBy("doc_id"), "n_tokens") == [
        (len(offsets(text)),) for text in texts
    ]


def test_count_tokens_handles_empty_input_and_rejects_unknown_rule(spark):
    assert (
        rows(count_tokens(documents(spark, []), split_lead_and_paragraphs("text")))
        == []
    )
    with pytest.raises(ValueError, match="majority"):
        count_tokens(
            documents(spark, []), split_lead_and_paragraphs("text"), rule="any"
        )
