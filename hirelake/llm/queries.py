"""Table-level queries for each operator, written as functions of `(spark, data_dir)`.

Where a result can be expressed in SQL, a DuckDB reference query is defined alongside it, and the
tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from hirelake.llm import chat, packing, quality, token_counts
from hirelake.llm.corpus import read
from hirelake.llm.decontamination import measure_contamination
from hirelake.llm.html_extraction import extract_text
from hirelake.llm.inverted_index import PositionalIndex
from hirelake.llm.licenses import scan_licenses
from hirelake.llm.near_duplicates import find_duplicate_clusters
from hirelake.llm.secret_scan import BASE_DETECTORS, scan_secrets
from hirelake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts for each lead sentence and paragraph, along with the document total."""
    docs = read(spark, data_dir, "documents")
    doc_counts = token_counts.count_tokens(
        docs, token_counts.split_lead_and_paragraphs("text")
    )
    sections = doc_counts.select("*", posexplode("sections").alias("section", "counts"))
    return sections.selectExpr(
        "doc_id", "section", "counts.*", "n_tokens AS doc_tokens"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token IDs."""
    chunks = packing.tokenize_and_chunk(read(spark, data_dir, "documents"))
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document by full text, header or notice."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        _joined(col("matches"), "license", "scope", "digest").alias("matches"),
    )


BENCHMARK_OVERLAP_SQL = r"""
    WITH worded AS (
        SELECT is_item, id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    ), words AS (
        SELECT is_item, id, len(words) AS n, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM worded
    ), runs AS (
        SELECT is_item, id, n, place, list(word) OVER (
            PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS run
        FROM words
    ), windows AS (
        SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n, 13)
    ), hits AS (
        SELECT id, item_id, unnest(range(place, place + len(windows.run))) AS place
        FROM runs JOIN windows ON runs.run[1] = windows.run[1]
        WHERE NOT is_item AND runs.run[1:len(windows.run)] = windows.run
    ), totals AS (
        SELECT id, count(DISTINCT place) AS n_hit,
            list_sort(list(DISTINCT item_id::VARCHAR)) AS items
        FROM hits GROUP BY id
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        coalesce(20 * n_hit >= len(words), false) AS contaminated
    FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    index = PositionalIndex.build(read(spark, data_dir, "documents"))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(index, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BASE_QUALITY_SQL = r"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
    ), windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM words
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE len(run) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM parts LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failed rules, and whether the standard policy keeps it."""
    ledger = quality.build_ledger(read(spark, data_dir, "documents"))
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy",
        array_join("reasons", ",").alias("reasons"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_text(read(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest ID."""
    return find_duplicate_clusters(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out a third of the labels for evaluation."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base detectors."""
    findings = col("findings")
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_joined(filter_findings(*base_kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _joined(findings, "kind", "start", "end").alias("spans"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a marked-up transcript, with the spans to train on."""
    return chat.build_transcripts(
        chat.format_turns(read(spark, data_dir, "conversations"))
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _joined(structs: Column, *fields: str) -> Column:
    entries = transform(
        structs, lambda entry: concat_ws(":", *(entry[f] for f in fields))
    )
    return array_join(entries, ",")
