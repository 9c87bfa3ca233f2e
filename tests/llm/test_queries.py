"""Test queries on realistic tables against reference SQL, reference Python or held-out labels."""

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.__main__ import main
from hirelake.llm.corpus import SCHEMAS
from tests.llm.support import to_row_counts
from tests.support import create_arrow_table, rows, arrow_to_rows


def table(directory, name, *columns):
    return arrow_to_rows(
        pq.read_table(f"{directory}/{name}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.quality_verdicts, queries.BASE_QUALITY_SQL),
    ],
    ids=["overlap", "quality"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert to_row_counts(query(spark, data_dir), *expected.column_names) == Counter(
        arrow_to_rows(expected)
    )
    assert any(expected.columns[-1].to_pylist())


def test_chunks_match_reference_and_packing_is_near_optimal(spark, data_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for doc_id, text in table(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, chunk_index, chunk_index * 4096, len(chunk), zlib.crc32(chunk))
            )
    actual = rows(queries.packed_pieces(spark, data_dir))
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len({row[5] for row in actual})
        <= math.ceil(sum(row[3] for row in actual) / 4096) + 1
    )


def test_section_counts_sum_to_total_and_license_notices_are_detected(spark, data_dir):
    texts = dict(table(data_dir, "documents", "doc_id", "text"))
    sections_df = queries.section_token_counts(spark, data_dir)
    totals_df = sections_df.groupBy("doc_id", "doc_tokens").sum("n_tokens")
    assert {
        doc_id
        for doc_id, doc_tokens, section_sum in rows(totals_df)
        if doc_tokens == section_sum
    } == set(texts)
    notice_pattern = re.compile(r"^Released under the MIT License\.$", re.MULTILINE)
    actual = rows(queries.document_licenses(spark, data_dir), "doc_id", "licenses")
    expected = {doc_id for doc_id, text in texts.items() if notice_pattern.search(text)}
    assert (
        {doc_id for doc_id, licenses in actual if "MIT" in licenses}
        == expected
        != set()
    )


def test_cli_writes_complete_result(spark, data_dir, tmp_path):
    main(["chat_transcripts", data_dir, f"{tmp_path}/chats.parquet"])
    output_ids = table(tmp_path, "chats", "conv_id")
    input_ids = table(data_dir, "conversations", "conv_id")
    assert sorted(output_ids) == sorted(set(input_ids))


def test_page_texts_match_article_element_blocks(spark, data_dir):
    expected = {}
    for page_id, page in table(data_dir, "pages", "page_id", "html"):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        expected[page_id] = "\n\n".join(filter(None, blocks))
    assert (
        dict(rows(queries.page_texts(spark, data_dir), "page_id", "text")) == expected
    )


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = dict(table(data_dir, "labels", "doc_id", "toxic"))
    scored = sorted(rows(queries.toxicity_scores(spark, data_dir)))
    holdout_ids = {
        row[0] for row in scored if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    assert holdout_ids == {row[0] for row in scored if row[1]}
    confusion = Counter(
        (labels[n], predicted)
        for n, is_holdout, _, predicted in scored
        if is_holdout and n in labels
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )

    flipped_labels = [(n, 1, label ^ (n in holdout_ids)) for n, label in labels.items()]
    pq.write_table(
        create_arrow_table(SCHEMAS["labels"], flipped_labels),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert sorted(rows(queries.toxicity_scores(spark, str(tmp_path)))) == scored


def test_secret_spans_match_full_text_regex_scan(spark, data_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    detectors += [("hex", "[0-9a-f]+", 0, 24)]
    expected = Counter()
    for doc_id, text in table(data_dir, "documents", "doc_id", "text"):
        findings = sorted(
            (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
            for index, (kind, pattern, group, min_length) in enumerate(detectors)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        spans = ",".join(span for *_, span in findings)
        counts = Counter(n for _, n, _ in findings)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected[doc_id, counts[0], counts[1], counts[2], digest, spans] += 1
    assert to_row_counts(queries.secret_spans(spark, data_dir)) == expected
