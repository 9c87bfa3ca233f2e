"""Tests for batch job initial loads, reruns and failure recovery. All test data is synthetic."""

import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from hirelake.jobs import changes
from hirelake.jobs.backfill import backfill_skills
from hirelake.jobs.gold import (
    GOLD_TABLES,
    correct_gold,
    publish_gold,
    read_gold,
    read_gold_table,
    find_stale_tables,
)
from hirelake.jobs.ingest import IngestReport, check_documents, land_responses
from hirelake.jobs.refresh import Warehouse, refresh_stale_gold, refresh
from hirelake.jobs.reports import publish_report
from hirelake.jobs.silver import (
    MergeReport,
    load_silver,
    merge_into_silver,
    read_silver,
)
from hirelake.jobs.validation import validate_records
from hirelake.jobs.views import register_in_catalog
from hirelake.plans.gold import union_gold_tables, to_gold
from hirelake.plans.postings import enrich
from hirelake.schemas import (
    EDUCATION_COLUMN,
    INGESTED_AT,
    JOB_COLUMNS,
    MIN_YEARS_COLUMN,
)
from hirelake.sources.bronze import BronzeLayout, read_bronze
from hirelake.sources.table import Table
from tests.support import (
    aliases,
    make_timestamp,
    make_response_body,
    feed,
    postings,
    responses,
    rows,
    collect_sorted,
)


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse.under(str(tmp_path))


def merge(spark, warehouse, *records):
    return merge_into_silver(enrich(postings(spark, *records)), warehouse.silver)


def make_job(job_id, description, city, annual_salary):
    location = {"state": "TX", "city": city}
    salary = {
        "min_salary": annual_salary,
        "max_salary": annual_salary,
        "salary_period": "YEAR",
    }
    return {"job_id": job_id, "job_description": description, **location, **salary}


def assert_gold_matches_silver(spark, warehouse):
    expected = to_gold(read_silver(spark, warehouse.silver))
    assert collect_sorted(
        union_gold_tables(read_gold(spark, warehouse.gold))
    ) == collect_sorted(union_gold_tables(expected))


def test_ingest_preserves_bodies_and_deduplicates_responses(spark, warehouse):
    records = [{"body": " {\r\n"}, {"status": 429}, {"status": None}, {"status": 600}]
    initial_df = responses(spark, *records)
    assert land_responses(
        initial_df.union(initial_df), warehouse.bronze
    ) == IngestReport(2, 2)
    assert (
        land_responses(
            responses(spark, *records, {"body": ""}), warehouse.bronze
        ).accepted
        == 3
    )
    bronze_rows = collect_sorted(
        read_bronze(spark, warehouse.bronze), "response_id", "body"
    )
    assert bronze_rows == [("r0", " {\r\n"), ("r3", None), ("r4", "")]
    assert Path(warehouse.bronze, "fetch_date=2025-10-06").is_dir()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    def inject_task_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    existing_df = enrich(postings(spark, *[{"job_description": "SQL"}] * 9))
    responses_df = responses(
        spark,
        *({"body": make_response_body({"job_id": f"job-{n}"})} for n in range(6, 12)),
    )
    merge_into_silver(inject_task_failure(existing_df), warehouse.silver)
    assert refresh(inject_task_failure(responses_df), warehouse).merge == MergeReport(
        3, 3, 3, untouched=6
    )
    assert rows(read_gold_table(spark, warehouse.gold, "skill_demand")) == [("SQL", 6)]


def test_corrupt_documents_are_quarantined_unchanged(spark, warehouse, tmp_path):
    bodies = [make_response_body({}), '{"data": ', ""]
    land_responses(
        responses(spark, *({"body": body} for body in bodies)), warehouse.bronze
    )
    outcomes_df = check_documents(spark, warehouse.bronze, f"{tmp_path}/quarantine")
    assert collect_sorted(outcomes_df, "outcome") == [("blank",), ("corrupt",), ("ok",)]
    assert rows(Table(spark, f"{tmp_path}/quarantine").read()) == [
        ("r1", make_timestamp(days=1), '{"data": ')
    ]


def test_loads_silver_from_json_directory(spark, warehouse):
    bodies = {
        "at 09:30.json": make_response_body(
            {"job_id": "a"}, {"job_id": "b"}, {"job_id": None}, indent=2
        ),
        "newer.json": make_response_body(
            {"job_id": "a", "job_description": "SQL, 3+ years, MBA"}, indent=2
        ),
        "cut off.json": make_response_body({"job_id": "c"}, {"job_id": "d"})[:-9],
        "empty.json": "",
    }
    Path(warehouse.bronze).mkdir()
    for mtime, (name, body) in enumerate(bodies.items(), start=1):
        Path(warehouse.bronze, name).write_text(body)
        os.utime(Path(warehouse.bronze, name), (mtime, mtime))

    report = load_silver(
        spark, warehouse.bronze, warehouse.silver, make_timestamp(), BronzeLayout.JSON
    )
    silver_df = read_silver(spark, warehouse.silver)
    assert report == MergeReport(inserted=2) and report.content_changed
    assert silver_df.columns == [
        *JOB_COLUMNS,
        INGESTED_AT,
        "skills",
        MIN_YEARS_COLUMN,
        EDUCATION_COLUMN,
    ]
    assert collect_sorted(
        silver_df, "job_id", "skills", MIN_YEARS_COLUMN, EDUCATION_COLUMN
    ) == [
        ("a", ["SQL"], 3, "Master's Degree"),
        ("b", [], None, None),
    ]


def test_merge_reports_row_counts(spark, warehouse):
    first_batch = [{"job_id": "a", "city": "Austin"}, {"job_id": "b", "city": "Boston"}]
    second_batch = [{"job_id": "b", "city": None}, {"job_id": "", "city": "Chicago"}]
    replayed_batch = [
        {**posting, INGESTED_AT: make_timestamp(days=1)} for posting in second_batch
    ]
    reports = [
        merge(spark, warehouse, *batch)
        for batch in (first_batch, second_batch, replayed_batch, [])
    ]
    assert reports == [
        MergeReport(inserted=2),
        MergeReport(inserted=1, updated=1, modified=1, untouched=1),
        MergeReport(inserted=0, updated=2, modified=0, untouched=1),
        MergeReport(inserted=0, untouched=3),
    ]
    assert [report.content_changed for report in reports] == [True, True, False, False]
    assert collect_sorted(
        read_silver(spark, warehouse.silver), "job_id", "city", INGESTED_AT
    ) == [
        ("", "Chicago", make_timestamp(days=1)),
        ("a", "Austin", make_timestamp()),
        ("b", None, make_timestamp(days=1)),
    ]


def test_gold_is_not_republished_when_only_ingestion_timestamp_changes(
    spark, warehouse
):
    responses_df = responses(
        spark, {"body": make_response_body({"job_id": "a", "job_description": "SQL"})}
    )
    assert refresh(responses_df, warehouse, make_timestamp()).published == list(
        GOLD_TABLES
    )
    files_before = set(Path(warehouse.gold).rglob("*"))
    assert refresh(responses_df, warehouse, make_timestamp(days=1)).published == []
    assert set(Path(warehouse.gold).rglob("*")) == files_before
    assert [df.schema.simpleString() for df in read_gold(spark, warehouse.gold)] == [
        "struct<skill:string,posting_count:bigint>",
        "struct<experience_range:string,count:bigint>",
        "struct<state:string,city:string,posting_count:bigint,"
        "avg_min_salary:double,avg_max_salary:double>",
    ]


def test_stage_failure_skips_downstream_stages(spark, warehouse):
    Path(warehouse.silver).parent.write_text("a file where a folder should be")
    with pytest.raises((Py4JJavaError, PySparkException)):
        refresh(
            responses(spark, {"body": make_response_body({"job_id": "a"})}), warehouse
        )
    assert Path(warehouse.bronze).exists() and not Path(warehouse.gold).exists()


@pytest.mark.parametrize("failing", ["skill_demand", "location_salary_trend"])
def test_next_run_completes_failed_gold_refresh(spark, warehouse, monkeypatch, failing):
    merge(
        spark,
        warehouse,
        make_job("a", "SQL", "Waco", 10.01),
        make_job("b", "dbt", "Austin", 0.01),
    )
    refresh_stale_gold(spark, warehouse)
    batch = [
        make_job("a", "dbt, 2+ years", "Austin", 0.02),
        make_job("c", None, "Austin", 0.02),
    ]
    merge(spark, warehouse, *batch)

    original_commit = Table.commit

    def commit_or_fail(table, *args, **kwargs):
        if table.path.endswith(failing):
            raise ConnectionError
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "commit", commit_or_fail)
        refresh_stale_gold(spark, warehouse, incremental=True)
    assert all(df.count() for df in read_gold(spark, warehouse.gold))

    assert not merge(spark, warehouse, *batch).content_changed
    assert refresh_stale_gold(spark, warehouse, incremental=True) == [failing]
    assert find_stale_tables(spark, warehouse.silver, warehouse.gold) == []
    assert_gold_matches_silver(spark, warehouse)


def test_corrected_salary_outliers_leave_no_residual_error(spark, warehouse):
    table_name = "location_salary_trend"
    for salaries in ({"a": 1e300, "b": 1e20}, {"a": 0.01}, {"b": 0.02}):
        merge(
            spark,
            warehouse,
            *(make_job(job_id, None, "Waco", salaries[job_id]) for job_id in salaries),
        )
        correct_gold(spark, warehouse.silver, warehouse.gold, [table_name])
    assert rows(read_gold_table(spark, warehouse.gold, table_name)) == [
        ("TX", "Waco", 2, 0.02, 0.02)
    ]


def test_gold_from_different_silver_table_is_fully_rebuilt(spark, warehouse, tmp_path):
    other_warehouse = Warehouse.under(f"{tmp_path}/other")
    merge(spark, other_warehouse, make_job("a", "SQL", "Waco", 1))
    publish_gold(spark, other_warehouse.silver, warehouse.gold)
    merge(spark, warehouse, make_job("b", "dbt", "Austin", 2))
    assert refresh_stale_gold(spark, warehouse, incremental=True) == list(GOLD_TABLES)
    assert_gold_matches_silver(spark, warehouse)


@pytest.mark.parametrize("logged_merges", [2, 16])
def test_gold_catches_up_regardless_of_change_log_retention(
    spark, warehouse, monkeypatch, logged_merges
):
    monkeypatch.setattr(changes, "MAX_MERGES", logged_merges)
    merge(spark, warehouse, make_job("a", "SQL", "Waco", 1))
    refresh_stale_gold(spark, warehouse)
    for job_id, description in [("b", "dbt"), ("a", "Hive"), ("b", "SQL, 3+ years")]:
        merge(spark, warehouse, make_job(job_id, description, "Austin", 2))
    refresh_stale_gold(spark, warehouse, incremental=True)
    assert_gold_matches_silver(spark, warehouse)


def test_logged_changes_from_uncommitted_merge_are_ignored(
    spark, warehouse, monkeypatch
):
    merge(spark, warehouse, make_job("a", "SQL", "Waco", 1))
    refresh_stale_gold(spark, warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("hirelake.sources.journal.Journal.commit", lambda *_, **__: 1 / 0)
        merge(spark, warehouse, make_job("b", "dbt", "Austin", 2))
    merge(spark, warehouse, make_job("b", "dbt", "Austin", 2))
    refresh_stale_gold(spark, warehouse, incremental=True)
    assert_gold_matches_silver(spark, warehouse)


def test_repeated_refreshes_keep_storage_bounded(spark, warehouse):
    responses_df = responses(
        spark, {"body": make_response_body({"job_id": "a", "job_description": "SQL"})}
    )
    file_counts = []
    for day in range(4):
        refresh(responses_df, warehouse, make_timestamp(days=day))
        file_counts.append(len(list(Path(warehouse.silver).rglob("*.parquet"))))
    assert file_counts == [1, 2, 2, 2]


def test_new_session_reads_latest_version_through_catalog(spark, warehouse):
    merge(
        spark,
        warehouse,
        make_job("a", "SQL", "Waco", 1),
        make_job("b", "SQL", "Waco", 1),
    )
    refresh_stale_gold(spark, warehouse)
    assert len(register_in_catalog(spark, warehouse, "market")) == 4
    merge(spark, warehouse, make_job("a", "dbt", "Austin", 2))
    refresh_stale_gold(spark, warehouse)
    micro_batch_df = enrich(postings(spark, make_job("b", None, "Boston", 3)))
    merge_into_silver(micro_batch_df, warehouse.silver, append=True)

    reader_session = spark.newSession()
    assert collect_sorted(reader_session.table("market.skill_demand")) == [
        ("SQL", 1),
        ("dbt", 1),
    ]
    silver_df = reader_session.sql("SELECT * FROM market.job_postings")
    assert collect_sorted(silver_df) == collect_sorted(
        read_silver(spark, warehouse.silver)
    )
    assert collect_sorted(silver_df, "job_id", "city") == [
        ("a", "Austin"),
        ("b", "Boston"),
    ]


def test_skill_backfill_is_idempotent_and_preserved_by_later_loads(spark, warehouse):
    jobs = [{"job_id": "a", "job_description": "Zig, SQL, Ada"}, {"job_id": "b"}]
    responses_df = responses(spark, {"body": make_response_body(*jobs)})
    aliases_df = aliases(
        spark, ("Zig", "zig", True), ("Ada", "ada", True), ("SQL", "sql", True)
    )
    refresh(responses_df, warehouse)

    backfilled_df = backfill_skills(aliases_df, warehouse)
    assert rows(backfilled_df) == [("a", ["Ada", "Zig"], ["SQL", "Ada", "Zig"])]
    demand_df = read_gold(spark, warehouse.gold).skill_demand
    assert collect_sorted(demand_df) == [("Ada", 1), ("SQL", 1), ("Zig", 1)]
    publish_report(spark, warehouse.silver, warehouse.gold, "skill_pairs")
    pairs = collect_sorted(Table(spark, f"{warehouse.gold}/skill_pairs").read())
    assert [pair[:2] for pair in pairs] == [
        ("Ada", "SQL"),
        ("Ada", "Zig"),
        ("SQL", "Zig"),
    ]
    assert backfill_skills(aliases_df, warehouse).isEmpty()
    assert not refresh(
        responses_df, warehouse, aliases=aliases_df
    ).merge.content_changed


def test_validation_accepts_or_quarantines_each_record_once(spark, tmp_path):
    feed_df = feed(
        spark,
        {"job_id": None, "job_min_salary": "90k"},
        {"job_id": "", "job_min_salary": " 5 ", "job_is_remote": ""},
        {"job_id": "sound"},
    )
    issue_counts = validate_records(feed_df.union(feed_df), str(tmp_path)).counts
    expected_issues = [
        "null_job_id",
        "bad_min_salary",
        "bad_is_remote",
        "unknown_period",
    ]
    assert issue_counts == dict.fromkeys(expected_issues, 1)
    assert rows(Table(spark, f"{tmp_path}/quarantine").read()) == rows(feed_df)[:1]
    accepted_df = Table(spark, f"{tmp_path}/accepted").read()
    assert collect_sorted(accepted_df, "job_id", "min_salary") == [
        ("", 5),
        ("sound", None),
    ]
