"""Tests for the shuffle and write cost of silver merges. All postings are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from hirelake.jobs.silver import MergeReport, merge_into_silver, read_silver
from hirelake.operators import picking
from hirelake.schemas import INGESTED_AT
from hirelake.sources import files
from hirelake.sources.table import Table
from tests.support import make_timestamp, postings, collect_sorted


@pytest.mark.parametrize("streamed", [False, True])
def test_descriptions_are_not_shuffled_when_batch_cannot_be_broadcast(
    cluster, tmp_path, monkeypatch, capsys, streamed
):
    def merge(description, *job_ids, append=False):
        batch = (
            {"job_id": job_id, "job_description": description} for job_id in job_ids
        )
        return merge_into_silver(postings(cluster, *batch), str(tmp_path), append)

    def explain_and_write(df, path, write=files.create_parquet):
        df.explain("formatted")
        write(df, path)

    merge("first", "a", "b", "c", None)
    merge("second", "b", "c", append=streamed)
    monkeypatch.setattr(files, "create_parquet", explain_and_write)
    assert merge("third", "c", "d") == MergeReport(
        1, updated=1, modified=1, untouched=3
    )

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "job_description" in columns for columns in shuffle_inputs
    )
    merged_rows = collect_sorted(
        read_silver(cluster, str(tmp_path)), "job_id", "job_description"
    )
    assert len(merged_rows) == 5
    assert dict(merged_rows) == {
        None: "first",
        "a": "first",
        "b": "second",
        "c": "third",
        "d": "third",
    }


def test_repeated_merge_rewrites_table_only_for_new_ingestion_timestamp(
    cluster, tmp_path
):
    path = str(tmp_path)
    merge_into_silver(postings(cluster, {"job_id": "a"}, {"job_id": "b"}), path)
    version = Table(cluster, path).version()
    expected_report = MergeReport(0, updated=1, untouched=1)

    assert (
        merge_into_silver(postings(cluster, {"job_id": "b"}), path) == expected_report
    )
    assert Table(cluster, path).version() == version
    assert Table(cluster, path).unused_folders() == []

    reingested_df = postings(
        cluster, {"job_id": "b", INGESTED_AT: make_timestamp(days=1)}
    )
    assert merge_into_silver(reingested_df, path) == expected_report
    timestamps = collect_sorted(read_silver(cluster, path), "job_id", INGESTED_AT)
    assert timestamps == [("a", make_timestamp()), ("b", make_timestamp(days=1))]


@pytest.mark.parametrize("broadcast_bytes", [picking.BROADCAST_BYTES, 0])
def test_row_selection_matches_anti_join(
    cluster, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(picking, "BROADCAST_BYTES", broadcast_bytes)
    join_key = nullif(col("id") % 1001, lit(3))
    cluster.range(140_000, numPartitions=2).withColumn("key", join_key).write.parquet(
        f"{tmp_path}/rows"
    )
    source_df = cluster.read.parquet(f"{tmp_path}/rows")
    keys_df = cluster.range(1, 999, 2).toDF("key")

    result_df = picking.picked(
        source_df, lambda df: df.join(keys_df, "key", "left_anti")
    )
    excluded_keys = set(range(1, 999, 2)) - {3}
    expected = [n for n in range(140_000) if n % 1001 not in excluded_keys]
    assert sorted(result_df.toArrow()["id"].to_pylist()) == expected
