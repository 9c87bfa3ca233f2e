"""License detection by matching digests of canonicalized text.

Documents and known license texts are normalized the same way, based on the SPDX matching
guidelines, then hash-joined on SHA-256. A match must cover an entire document, paragraph or line,
so a sentence that only mentions or negates a license does not match, nor does a license with one
word changed. No text is shuffled and no Python runs on the executors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hirelake.llm.corpus import document_key, null_to_empty
from hirelake.llm.license_texts import iter_license_texts
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import create_small_df, stored

# Maps spellings that are equivalent in license text to their canonical form.
SPELLING_REPLACEMENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "whilst": "while",
}

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_SYMBOL_PATTERN = r"(?:\(c\)|©)"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?:copyright[ \t:]*+(?:{_COPYRIGHT_SYMBOL_PATTERN}|\d{{4}}|[\[<{{])|©|\(c\)[ \t]*+\d{{4}}).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved\.?)?"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)](?=[ \t])"


def canonicalize_lines(text: Column | str) -> Column:
    """Lowercase the text, normalize its spelling and keep only letters, digits and line breaks.

    Copyright lines and leading list markers are also removed.
    """
    noise_pattern = (
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
    )
    cleaned = regexp_replace(lower(null_to_empty(text)), noise_pattern, "")
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        SPELLING_REPLACEMENTS.items(),
        cleaned,
    )
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def compute_digest(canonical_text: Column) -> Column:
    """Return the SHA-256 digest of canonicalized text, ignoring line breaks."""
    return sha2(replace(canonical_text, lit("\n")), 256)


def build_catalog(license_texts: DataFrame) -> DataFrame:
    """Return distinct (`license`, `digest`) pairs from `license` and `text`, skipping blank texts."""
    canonical_texts = license_texts.select(
        "license", canonicalize_lines("text").alias("canonical")
    )
    non_blank = canonical_texts.filter(col("canonical").rlike(r"[^\n]"))
    return non_blank.select(
        "license", compute_digest(col("canonical")).alias("digest")
    ).distinct()


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalog from the built-in texts in `license_texts`."""
    return build_catalog(
        create_small_df(
            spark, "license string, text string", list(zip(*iter_license_texts()))
        )
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, sorted `licenses` and the supporting `matches` for each input row.

    Each match holds the `license`, the `scope` (document, paragraph or line) and the `digest`. A
    digest listed under several licenses in `catalog` matches all of them. Null and empty texts
    match nothing, and duplicate rows each get the same result. Texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    catalog = build_default_catalog(docs.sparkSession) if catalog is None else catalog
    matches_by_doc = (
        lookup_join(
            _compute_scope_digests(docs),
            catalog.select("digest", "license"),
            ["digest"],
            ["doc"],
        )
        .groupBy("doc")
        .agg(
            sort_array(collect_set(struct("license", "scope", "digest"))).alias(
                "matches"
            )
        )
    )
    matches = coalesce("matches", array())
    return (
        docs.select(document_key(docs).alias("doc"))
        .join(stored(matches_by_doc), "doc", "left")
        .select(
            "doc.doc_id",
            array_distinct(matches["license"]).alias("licenses"),
            matches.alias("matches"),
        )
    )


def _compute_scope_digests(docs: DataFrame) -> DataFrame:
    """Compute the `digest` of each document, and of its paragraphs and lines if it has several."""
    canonical_text = col("canonical")

    def build_digest_struct(scope: str, text: Column) -> Column:
        return struct(lit(scope).alias("scope"), compute_digest(text).alias("digest"))

    def split_and_hash(scope: str, separator: str) -> Column:
        digests = transform(
            split(canonical_text, separator),
            lambda part: build_digest_struct(scope, part),
        )
        return when(canonical_text.contains(separator), digests).otherwise(array())

    digests = (
        array(build_digest_struct("document", canonical_text)),
        split_and_hash("paragraph", "\n\n"),
        split_and_hash("line", "\n"),
    )
    canonical_docs = docs.select(document_key(docs), canonicalize_lines("text")).toDF(
        "doc", "canonical"
    )
    return canonical_docs.select("doc", inline(concat(*digests)))
