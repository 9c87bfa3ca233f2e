"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from hirelake.llm.corpus import exclude_documents
from hirelake.llm.inverted_index import PositionalIndex, extract_terms
from hirelake.llm.spans import covered_length
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import stored, materialize_and_clean_up

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct `window`-word n-grams as `terms`. Shorter items yield one."""
    items = benchmark.select("item_id", extract_terms("text").alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        items.select("*", explode(starts).alias("start"))
        .select("item_id", F.slice("words", "start", window).alias("terms"))
        .filter(size("terms") > 0)
        .distinct()
    )


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find all benchmark window matches as `doc`, `item_id` and word offsets `start` and `end`.

    A match may contain up to `slop` inserted words.
    """
    windows = stored(build_benchmark_windows(benchmark, window))
    matches = index.search(windows, slop)
    return lookup_join(matches, windows, ["terms"], ["doc"]).select(
        "doc", "item_id", "start", "end"
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure benchmark overlap for each indexed row.

    Returns `doc`, `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated`.

    A word is a hit if it falls within any window match. A document is contaminated if it has at
    least one hit and hits make up at least `min_hit_percent` of its words. Null and empty texts
    have no words and are clean, and duplicate rows get the same result. Items without words never
    match. Items with a null ID contribute hits but are omitted from `item_ids`, and items sharing
    an ID count as one. Text is never truncated, other columns are ignored, and either input may be
    empty.
    """
    hits = (
        find_benchmark_matches(index, benchmark, window, slop)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
        )
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        index.documents()
        .join(stored(hits), "doc", "left")
        .select(
            "doc",
            "doc.doc_id",
            n_words.cast("long"),
            coalesce(covered_length(col("spans")), lit(0)).alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Forwards `options` to `measure_contamination`."""

    def find_contaminated_keys() -> DataFrame:
        report = measure_contamination(
            PositionalIndex.build(docs), benchmark, **options
        )
        return report.filter("contaminated").select("doc")

    return exclude_documents(
        docs, materialize_and_clean_up(docs.sparkSession, find_contaminated_keys)
    )
