"""Test the pipeline on a synthetic corpus with one injected case per stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hirelake.llm.corpus import SCHEMAS
from hirelake.sources.scratch import stored
from tests.llm.support import EDGE_CASE_DOCS, to_row_counts, documents, generate_text
from tests.support import create_arrow_table

# The insult, the benchmark question and the password are synthetic.
INSULT = "You utter grobnak, you snerdle!"
QUESTION = generate_text("question", 20)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(200)]
TOXIC_DOCS = [(n, f"{generate_text(n, 60)} {INSULT}") for n in range(200, 260)]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, f"{CLEAN_DOCS[1][1]} and more")]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 60)} {QUESTION}")]
DOCS_WITH_SECRETS = [(500, f"{generate_text(500, 60)} password=made-up-for-this-test")]
DOCUMENTS = (
    CLEAN_DOCS
    + TOXIC_DOCS
    + DUPLICATE_DOCS
    + CONTAMINATED_DOCS
    + DOCS_WITH_SECRETS
    + EDGE_CASE_DOCS
)


def write(directory, records):
    tables = {
        "documents": records,
        "labels": [(n, 1, int(n >= 200)) for n in range(260)],
        "benchmark": [(1, QUESTION)],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], table_rows), directory / f"{name}.parquet"
        )
    return str(directory)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    input_dir = write(tmp_path, DOCUMENTS)
    docs_df = documents(spark, DOCUMENTS)
    removed_by_stage = [
        TOXIC_DOCS,
        [*DUPLICATE_DOCS, EDGE_CASE_DOCS[1], EDGE_CASE_DOCS[2], EDGE_CASE_DOCS[4]],
        CONTAMINATED_DOCS,
        DOCS_WITH_SECRETS,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_by_stage):
        result_df = stored(stage(spark, docs_df, input_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert to_row_counts(docs_df, "doc_id", "text") - to_row_counts(
            result_df, "doc_id", "text"
        ) == Counter(expected)
        docs_df = result_df

    redacted_text = f"{generate_text(500, 60)} password=[REDACTED]"
    assert list(to_row_counts(docs_df.filter("doc_id = 500"), "text", "n_chars")) == [
        (redacted_text, len(redacted_text))
    ]
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    assert to_row_counts(chunks_df.filter("piece = 0"), "doc_id") == to_row_counts(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize(
    "values", [[], CLEAN_DOCS + TOXIC_DOCS], ids=["empty", "filled"]
)
def test_end_to_end_run_packs_only_clean_documents(spark, tmp_path, values):
    chunks_df = corpus_pipeline.run(spark, write(tmp_path, values))
    assert to_row_counts(chunks_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in values[: len(CLEAN_DOCS)]
    )
