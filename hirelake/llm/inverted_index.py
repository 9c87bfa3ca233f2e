"""A positional inverted index in Parquet, with phrase and proximity search implemented as joins.

The index is partitioned by document: each task writes the postings for the texts it reads. Building
it therefore needs no shuffle, and the posting lists of frequent terms are spread across all files.

A search shifts the posting lists of a phrase's rarest terms by their offsets in the phrase and
intersects them. The remaining terms are checked only at the few resulting candidate positions.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from hirelake.llm.corpus import document_key, with_row_id, null_to_empty
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import create_scratch_dir, stored

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Two rare terms produce few false positives, and a third term's posting list is much longer.
NUM_RAREST_TERMS = 2

# Maximum size, in 64-bit words, of the broadcast bitset of candidate documents.
FILTER_WORDS = 1 << 22


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into index terms, lowercasing only A-Z. Null yields an empty array."""
    return transform(_extract_words(text), lambda word: _normalize_term(word))


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    # `lower` is much faster but also changes non-ASCII letters, so use it only for ASCII words.
    ascii_lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(
        ascii_lowered
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index of postings with `term`, `doc`, 0-based `position` and document length `n_words`."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every word and write the postings to a new directory, by default in scratch space.

        A document without words gets one posting with a null term so that it stays in the index.
        """
        path = path or f"{create_scratch_dir(docs.sparkSession, 'index')}/postings"
        tokenized = docs.select(
            document_key(docs).alias("doc"), _extract_words("text").alias("words")
        )
        with_counts = tokenized.select("doc.*", size("words").alias("n_words"), "words")
        postings = with_counts.select(
            "*", posexplode_outer("words").alias("position", "word")
        )
        postings = postings.withColumn("term", _normalize_term(col("word"))).drop(
            "words", "word"
        )
        postings.write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        doc = struct("doc_id", "text_hash").alias("doc")
        return cls(spark.read.parquet(path).select("term", doc, "position", "n_words"))

    def documents(self) -> DataFrame:
        """Return `doc` and `n_words` for every indexed row."""
        return self.postings.filter("position = 0 OR position IS NULL").select(
            "doc", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each `terms` array in `phrases`, as `terms`, `doc`, `start`, `end`.

        Terms must appear in order, with at most `slop` intervening words in total. Each start
        position is returned once, with its earliest end (exclusive). Empty phrases never match,
        and duplicate phrases or documents count once.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = with_row_id(
            phrases.select("terms").filter(size("terms") > 0).distinct(), "phrase"
        )
        candidates = stored(self._intersect(stored(self._rarest_terms(phrases)), slop))
        matches = stored(
            self._confirm(lookup_join(candidates, phrases, ["phrase"], ["doc"]), slop)
        )
        return lookup_join(matches, phrases, ["phrase"], ["doc"]).select(
            "terms", "doc", "start", "end"
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return lookup_join(
            self.postings,
            terms.select("term").distinct(),
            ["term"],
            ["doc", "position"],
        )

    def _postings_in(self, docs: DataFrame) -> DataFrame:
        """Filter postings to `docs` with a bitset. Hash collisions may cause false positives."""
        doc_hash = "xxhash64(doc.doc_id, doc.text_hash)"
        word_idx = f"pmod({doc_hash} >> 6, {FILTER_WORDS})"
        bit_mask = f"(1L << int({doc_hash} & 63))"
        bitset = docs.groupBy(expr(f"{word_idx} AS word")).agg(
            expr(f"bit_or({bit_mask}) AS bits")
        )
        is_set = expr(f"word = {word_idx} AND bits & {bit_mask} != 0")
        return self.postings.join(broadcast(bitset), is_set, "left_semi")

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Select each phrase's rarest terms and assign each a `bit`.

        Phrases with a term missing from the index are dropped.
        """
        terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        frequencies = self._lists_of(terms).groupBy("term").count()
        phrase_window = Window.partitionBy("phrase")
        ranked = lookup_join(terms, frequencies, ["term"], ["phrase"]).withColumns(
            {
                "rank": row_number().over(phrase_window.orderBy("count", "offset")),
                "occurring": count("*").over(phrase_window),
            }
        )
        return ranked.filter(
            f"occurring = length AND rank <= {NUM_RAREST_TERMS}"
        ).selectExpr(
            "phrase",
            "term",
            "offset",
            "shiftleft(1, rank - 1) AS bit",
            f"shiftleft(1, least(length, {NUM_RAREST_TERMS})) - 1 AS all_bits",
        )

    def _intersect(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting the shifted posting lists of the rarest terms."""
        start = col("position") - col("offset") - col("shift")
        # Even with too many phrases to broadcast, only the rare terms' postings are shuffled.
        postings = lookup_join(
            self._lists_of(rarest_terms), rarest_terms, ["term"], ["doc", "position"]
        )
        return (
            _explode_slop_offsets(postings, slop)
            .groupBy("phrase", "all_bits", "doc", start.alias("start"))
            .agg(bit_or("bit").alias("bits"))
            .filter("bits = all_bits AND start >= 0")
            .select("phrase", "doc", "start")
        )

    def _confirm(self, candidates: DataFrame, slop: int) -> DataFrame:
        """Keep candidates where every term has a posting at an expected position."""
        terms = candidates.withColumn("length", size("terms")).select(
            "phrase",
            "doc",
            "start",
            "length",
            posexplode("terms").alias("offset", "term"),
        )
        expected = _explode_slop_offsets(terms, slop).filter("offset > 0 OR shift = 0")
        expected = expected.withColumn("position", expr("start + offset + shift"))
        return (
            expected.join(self._postings_in(candidates), ["doc", "position", "term"])
            .groupBy("phrase", "doc", "start", "length")
            .agg(
                _find_match_end(collect_set(struct("offset", "position"))).alias("last")
            )
            .filter("last.offset = length - 1")
            .selectExpr("phrase", "doc", "start", "last.position + 1 AS end")
        )


def _explode_slop_offsets(rows: DataFrame, slop: int) -> DataFrame:
    """Explode each row by `shift`, the number of extra words (0 to `slop`) before its term."""
    return rows.withColumn(
        "shift", explode(lit(list(range(slop + 1)))) if slop else lit(0)
    )


def _find_match_end(postings: Column) -> Column:
    """Greedily match consecutive offsets to increasing positions and return the last match."""

    def extend_match(acc: Column, posting: Column) -> Column:
        is_next = posting["offset"] == acc["offset"] + 1
        return when(
            is_next & (posting["position"] > acc["position"]), posting
        ).otherwise(acc)

    initial = struct(lit(-1).alias("offset"), lit(-1).alias("position"))
    return aggregate(sort_array(postings), initial, extend_match)
