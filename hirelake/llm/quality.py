"""Rule-based document quality filtering, with results stored in a ledger table.

Texts are scanned once. The ledger stores each document's metrics and a bitmask of failed rules,
tens of bytes in total. A policy is a mask over those bits, so evaluating another policy or running
rule ablations reads only the ledger. Computing the metrics needs no shuffle or Python UDFs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hirelake.functions.text import evaluate_once
from hirelake.llm.corpus import select_texts
from hirelake.llm.spans import covered_length, span
from hirelake.sources.scratch import create_scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5

# Failure condition per rule. Position determines the bit in stored ledgers, so add new rules last.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines AND 10 * dup_line_chars > 3 * word_chars",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "under_fifty_words": "n_words < 50",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules a document must pass. Never reuse a version for different rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def extended(self, version: str, *rules: str) -> "Policy":
        """Return a stricter policy with the given rules added."""
        return Policy(version, (*self.rules, *rules))

    def failures(self) -> Column:
        """Return `failed_bits` masked to this policy's rules."""
        return col("failed_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows passing this policy."""
        return self.failures() == 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "duplicate_lines",
    "many_symbols",
    "short_words",
    "long_words",
    "few_letters",
    "mostly_capitals",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", "bullet_lines", "cut_off_lines", "under_fifty_words", "too_many_words"
)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the counts used by the rules (zero for null or empty text).

    Words are delimited by ASCII whitespace, and lines without any words are not counted.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_chars_excluding(char_class: str) -> Column:
        return length(regexp_replace(text, f"{char_class}+", ""))

    metrics = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": size(
            F.filter(
                lines, lambda line: right(rtrim(line), lit(4)).rlike(r"(\.\.\.|…)$")
            )
        ),
    }
    tokenized_docs = select_texts(docs).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    return tokenized_docs.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def evaluate_rules(metrics: DataFrame) -> DataFrame:
    """Add `failed_bits`. Pass an existing ledger to apply updated rules without rescanning texts."""
    bits = (
        when(expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn(
        "failed_bits", reduce(lambda acc, bit: acc + bit, bits).cast("long")
    )


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute metrics, evaluate rules and write the ledger to a new directory (scratch by default).

    Duplicate rows each get a ledger row. Null and empty texts fail for having too few words. A
    value exactly at a rule's threshold passes. Texts are never truncated. Other columns are
    ignored, and empty input produces an empty ledger.
    """
    spark = docs.sparkSession
    path = path or f"{create_scratch_dir(spark, 'ledger')}/rows"
    ledger = evaluate_rules(compute_metrics(docs))
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `kept`, `policy` (the version) and `reasons` (the policy's rules that the row fails)."""
    failed_rules = (when(_fails_rule(name), name) for name in policy.rules)
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.version),
            "reasons": array_compact(array(*failed_rules)).cast("array<string>"),
        }
    )


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Compute each policy rule's impact from document counts per combination of failed rules.

    `n_failed` counts the documents that fail the rule. `n_regained` and `words_regained` count the
    documents and words recovered by removing it. `implied_bits` and `shared_bits` mark the rules
    failed by all and by any of the failing documents, respectively; both are null if none fail.
    """
    failure_counts = ledger.groupBy(policy.failures().alias("failed_bits")).agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = (
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in policy.rules
    )
    failed_bits = col("failed_bits")
    fails_rule = failed_bits.bitwiseAND(col("bit")) != 0
    is_sole_failure = failed_bits == col("bit")
    return (
        failure_counts.select("*", inline(array(*rules)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_sole_failure, col("n_docs")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(when(is_sole_failure, col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            bit_and(when(fails_rule, failed_bits)).alias("implied_bits"),
            bit_or(when(fails_rule, failed_bits)).alias("shared_bits"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by outcome under the old (`kept_before`) and new (`kept_after`) policy."""
    return ledger.groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    ).agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def _fails_rule(rule: str) -> Column:
    return col("failed_bits").bitwiseAND(RULE_BITS[rule]) != 0


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda entry, i: (entry["window"] == get(sorted_ngrams, i - 1)["window"])
            | (entry["window"] == get(sorted_ngrams, i + 1)["window"]),
        )

    def count_covered_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        starts = evaluate_once(sort_array(indexed_ngrams), find_duplicates)["start"]
        word_count = covered_length(
            transform(starts, lambda start: span(start, start + REPEAT_WINDOW))
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), word_count).otherwise(
            0
        )

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), get_ngram)
    return when(
        size(words) > REPEAT_WINDOW, evaluate_once(ngrams, count_covered_words)
    ).otherwise(0)
