"""Test ledger metrics against reference counts, and policies and ablations against filtering."""

import random
import re
from collections import Counter

import pytest

from hirelake.llm import quality
from tests.llm.support import EDGE_CASE_DOCS, to_row_counts, documents, generate_text
from tests.support import rows

# Deliberately degraded texts, mapped to the standard policy rules that each one fails.
QUALITY_CASES = {
    generate_text(1, 10): [],
    generate_text(2, 9): ["too_few_words"],
    f"{generate_text(3, 5)} {generate_text(4, 40)} {generate_text(3, 5)}": [],
    f"{generate_text(3, 5)} {generate_text(4, 39)} {generate_text(3, 5)}": [
        "repeated_phrases"
    ],
    f"{generate_text(5, 12)}\n" * 3: ["repeated_phrases", "duplicate_lines"],
    f"Yes.\n{generate_text(6, 60)}\nYes.\nYes.": [],
    generate_text(7, 30).replace(" ", " | "): ["many_symbols"],
    generate_text(8, 30).upper(): ["mostly_capitals"],
    " ".join(map(str, range(1000, 1030))): ["few_letters"],
    " ".join("abcdefghijklmnop"): ["short_words"],
    " ".join(generate_text(n, 5).replace(" ", "") for n in range(12)): ["long_words"],
}


def compute_expected_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(documents(spark, enumerate(QUALITY_CASES)))


def test_metrics_match_reference_counts(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "b\n", "é🚀\t", "<#> ", "\n", "\r\n", " "]
    random_docs = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    records = [
        *EDGE_CASE_DOCS,
        *random_docs,
        (200, "the " * 100_000),
        (201, "a line\n" * 50_000),
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    actual = to_row_counts(quality.build_ledger(documents(spark, records)), *columns)
    assert actual == Counter(compute_expected_metrics(*record) for record in records)


def test_policy_reports_failed_rules(ledger):
    actual = sorted(
        rows(quality.apply_policy(ledger), "doc_id", "reasons", "kept", "policy")
    )
    assert [row[1:] for row in actual] == [
        (reasons, not reasons, "standard-1") for reasons in QUALITY_CASES.values()
    ]


def test_ablation_matches_policy_without_rule(ledger):
    ablations = {row.rule: row for row in quality.compute_ablations(ledger).collect()}
    assert set(ablations) == set(quality.STANDARD_POLICY.rules)
    for rule, row in ablations.items():
        assert row.n_failed == sum(
            rule in reasons for reasons in QUALITY_CASES.values()
        )
        assert row.n_regained == sum(
            reasons == [rule] for reasons in QUALITY_CASES.values()
        )
        assert row.words_regained == sum(
            len(t.split()) for t in QUALITY_CASES if QUALITY_CASES[t] == [rule]
        )
    expected_bits = (
        quality.RULE_BITS["duplicate_lines"] | quality.RULE_BITS["repeated_phrases"]
    )
    assert (
        ablations["duplicate_lines"].implied_bits
        == ablations["repeated_phrases"].shared_bits
        == expected_bits
    )


def test_strict_policy_keeps_subset_of_standard_policy(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.STANDARD_POLICY, quality.STRICT_POLICY
    )
    actual = sorted(rows(comparison_df, "kept_before", "kept_after", "n_docs"))
    assert actual == [(False, False, 8), (True, False, 1), (True, True, 2)]


def test_strict_policy_rejects_bullet_lists_and_truncated_lines(spark):
    lines = [generate_text(n, 8) for n in range(10)]
    templates = ["{}", "  • {}", "{}... "]
    docs_df = documents(
        spark,
        enumerate("\n".join(map(template.format, lines)) for template in templates),
    )
    result_df = quality.apply_policy(
        quality.build_ledger(docs_df), quality.STRICT_POLICY
    ).orderBy("doc_id")
    assert rows(result_df, "reasons") == [
        ([],),
        (["bullet_lines"],),
        (["cut_off_lines"],),
    ]


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert (
        rows(quality.apply_policy(ledger_df))
        == rows(quality.compute_ablations(ledger_df))
        == []
    )
