"""End-to-end CLI tests, from API response ingestion to the dashboard."""

import json
import shlex
import shutil

import pytest

from hirelake.cli import main
from hirelake.queries.catalog import QUERIES
from hirelake.sources.journal import Journal


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def test_runs_stages_individually_and_end_to_end(run, odd_dir, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}"
    responses_arg = f"--responses {odd_dir}/api_responses.parquet"
    ingest_report = json.loads(run(f"ingest {warehouse_arg} {responses_arg}"))
    outcome_counts = json.loads(
        run(f"check {warehouse_arg} --to {tmp_path}/quarantine")
    )
    assert sum(outcome_counts.values()) == ingest_report["accepted"]
    assert json.loads(run(f"silver {warehouse_arg} --run-time 2026-01-15"))[
        "content_changed"
    ]
    assert len(json.loads(run(f"gold {warehouse_arg}"))["published"]) == 3

    rerun = json.loads(run(f"refresh {warehouse_arg} {responses_arg}"))
    assert (rerun["ingest"], rerun["merge"]["inserted"], rerun["published"]) == (
        ingest_report,
        0,
        [],
    )
    assert json.loads(
        run(f"refresh {warehouse_arg} {responses_arg} --incremental")
    ) == {"published": []}
    backfill_output = run(
        f"backfill {warehouse_arg} --aliases {odd_dir}/skill_aliases.parquet"
    )
    assert json.loads(backfill_output)["updated"] > 0
    assert "cities_hiring" in run(f"dashboard {warehouse_arg} --top-n 5 --state Acme")
    report_output = run(f"report skill_pairs {warehouse_arg} --to {tmp_path}/reports")
    assert json.loads(report_output) == {"published": ["skill_pairs"]}
    reconciliation_sql = "SELECT sum(count) = (SELECT count(*) FROM job_postings) FROM experience_requirements"
    assert "true" in run(f"sql '{reconciliation_sql}' {warehouse_arg}")
    assert (
        "jobs.skill_demand"
        in json.loads(run(f"catalog {warehouse_arg} --database jobs"))["names"]
    )
    assert json.loads(run(f"unused {warehouse_arg}")) == {"unused": []}


def test_feed_validation_and_streaming_commands(spark, run, odd_dir, tmp_path):
    feed_dir = tmp_path / "inbox"
    feed_dir.mkdir()
    shutil.copy(f"{odd_dir}/posting_feed.parquet", feed_dir)
    issue_counts = json.loads(
        run(f"validate --feed {feed_dir} --to {tmp_path}/checked")
    )
    run(f"stream-feed lateness --feed {feed_dir} --to {tmp_path}/hours")
    hourly_df = Journal(spark, f"{tmp_path}/hours").read()
    assert hourly_df.groupBy().sum("keyless").first()[0] == issue_counts["null_job_id"]
    with pytest.raises(SystemExit, match="--warehouse"):
        run(f"stream-feed high-pay --feed {feed_dir} --to {tmp_path}/alerts")


def test_lists_and_runs_queries_by_name(spark, run, odd_dir, tmp_path):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(QUERIES)
    run(f"query skill_demand --data {odd_dir} --output {tmp_path}/result")
    assert "posting_count" in spark.read.parquet(f"{tmp_path}/result").columns
