"""Tests for streaming jobs with late data, restarts and replayed batches. All data is synthetic."""

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hirelake.jobs.gold import read_gold
from hirelake.jobs.ingest import land_responses
from hirelake.jobs.refresh import Warehouse, refresh
from hirelake.jobs.silver import read_silver
from hirelake.operators import skew
from hirelake.sources.bronze import BronzeLayout, stream_bronze
from hirelake.sources.journal import Journal
from hirelake.sources.table import Table
from hirelake.streaming import alerts, windows
from hirelake.streaming.feed import stream_feed
from hirelake.streaming.warehouse import (
    maintain_gold,
    maintain_silver,
    refresh_incrementally,
)
from tests.support import (
    make_timestamp,
    make_response_body,
    feed,
    create_df,
    sort_rows,
    responses,
    collect_sorted,
)


class StreamReplayer:
    """Feeds batches to a streaming job one at a time, restarting the query for each."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = f"{base_dir}/inbox"
        self.output = f"{base_dir}/output"

    def deliver(self, records):
        feed(self.spark, *records).write.parquet(self.inbox, mode="append")

    def run(self, job, **options):
        job(
            stream_feed(self.spark, self.inbox), self.output, **options
        ).awaitTermination()

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash between write and commit."""
        for file in Path(self.output, "checkpoint", "commits").glob(f"*{batch_id}*"):
            file.unlink()

    def __call__(self, job, *batches, **options):
        for records in batches:
            self.deliver(records)
            self.run(job, **options)
        self.forget_commit(len(batches) - 1)
        self.run(job, **options)

    def stored(self, *columns):
        return collect_sorted(Journal(self.spark, self.output).read(), *columns)


@pytest.fixture
def replay(spark, tmp_path):
    return StreamReplayer(spark, tmp_path)


def seen(record_id, job_id, hours=0, **fields):
    return {
        "record_id": record_id,
        "job_id": job_id,
        "fetched_at": make_timestamp(hours=hours),
        **fields,
    }


def make_salary_fields(amount, city="Austin"):
    salary_fields = {
        "job_min_salary": amount,
        "job_max_salary": amount,
        "job_salary_period": "YEAR",
    }
    return {"job_state": "TX", "job_city": city, **salary_fields}


def test_hourly_window_includes_late_records_and_ignores_duplicates(replay):
    on_time = seen(1, "a", landed_at=make_timestamp(seconds=3600.5))
    early = seen(2, "a", hours=5, landed_at=make_timestamp(hours=5, seconds=-0.5))
    late = seen(3, None, landed_at=make_timestamp(days=9))
    replay(windows.watch_lateness, [on_time, on_time, early], [on_time, late])
    assert replay.stored() == sort_rows(
        [(make_timestamp(), 2, 1, 1, 9 * 86400), (make_timestamp(hours=5), 1, 0, 0, -1)]
    )


def test_batch_is_recovered_when_commit_fails_after_state_update(replay, monkeypatch):
    def raise_connection_error(*_args, **_kwargs):
        raise ConnectionError

    replay.deliver([seen(1, "a"), seen(2, "b")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "commit", raise_connection_error)
        replay.run(windows.watch_lateness)
    replay.run(windows.watch_lateness)
    assert replay.stored("records") == [(2,)]


def test_posting_is_counted_once_per_sliding_window(replay):
    first_batch = [seen(1, "a", 24, job_state="TX"), seen(2, "b", 24, job_state=None)]
    second_batch = [seen(3, "a", 0, job_state="TX"), seen(4, "b", 47, job_state="TX")]
    replay(windows.count_sliding_demand, first_batch, second_batch)
    expected = [
        (make_timestamp(days=day), "TX", 1 if day == -6 else 2) for day in range(-6, 2)
    ]
    assert replay.stored() == sort_rows(expected)


def test_sliding_counts_survive_restart_with_backward_clock_skew(replay):
    replay(windows.count_sliding_demand, [seen(1, "a", 0, job_state="TX")])
    offsets_dir = Path(replay.output, "checkpoint", "offsets")
    offset_log = (offsets_dir / "0").read_text()
    timestamp_ms = re.search(r'"batchTimestampMs":(\d+)', offset_log)[1]
    (offsets_dir / "0").write_text(
        offset_log.replace(timestamp_ms, str(int(timestamp_ms) + 3_600_000))
    )
    (offsets_dir / ".0.crc").unlink()
    replay.forget_commit(0)
    replay.run(windows.count_sliding_demand)

    replay.deliver([seen(2, "a", 24, job_state="TX")])
    replay.run(windows.count_sliding_demand)
    assert replay.stored() == sort_rows(
        (make_timestamp(days=day), "TX", 1) for day in range(-6, 2)
    )


def test_late_record_merges_two_listing_sessions(replay):
    first_batch = [
        seen(1, "a", 0),
        seen(2, "a", 336),
        seen(3, "a", 505),
        seen(4, "b", 0),
    ]
    replay(
        windows.track_listing_spells, first_batch, [seen(5, "a", 168), first_batch[0]]
    )
    assert replay.stored() == sort_rows(
        [
            ("a", make_timestamp(), make_timestamp(hours=336), 3, False),
            ("a", make_timestamp(hours=505), make_timestamp(hours=505), 1, True),
            ("b", make_timestamp(), make_timestamp(), 1, False),
        ]
    )


def test_new_posting_triggers_one_alert(spark, replay):
    first_batch = [
        seen(1, "a", 9, job_description="SQL"),
        seen(2, "a"),
        seen(3, "old"),
        seen(4, None),
    ]
    second_batch = [seen(5, "a", job_description="dbt"), seen(6, "")]
    existing_df = create_df(spark, "job_id string", [("old",)])
    replay(alerts.announce_new_postings, first_batch, second_batch, stored=existing_df)
    assert replay.stored("job_id", "record_id", "skills") == [
        ("", 6, []),
        ("a", 1, ["SQL"]),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_high_pay_triggers_one_alert_per_posting(
    spark, replay, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    schema = "state string, city string, posting_count bigint, avg_max_salary double"
    locations_df = create_df(
        spark, schema, [("TX", "Austin", 5, 100.0), ("TX", "Waco", 4, 1.0)]
    )
    first_batch = [
        seen(1, "a", **make_salary_fields("100")),
        seen(2, "b", **make_salary_fields("101")),
    ]
    second_batch = [
        seen(3, "a", **make_salary_fields("100.01")),
        seen(4, "b", **make_salary_fields("500")),
    ]
    small_sample_record = seen(5, "c", **make_salary_fields("500", "Waco"))
    replay(
        alerts.alert_on_high_pay,
        first_batch,
        [*second_batch, small_sample_record],
        locations=locations_df,
    )
    assert replay.stored("job_id", "record_id") == [("a", 3), ("b", 2)]


def test_reposts_within_three_days_are_matched_across_batches(replay):
    link = {"job_apply_link": "https://example.com/apply"}
    first_batch = [
        seen(1, "b", 0, **link),
        seen(2, "b", 300, **link),
        seen(3, "c", 145, **link),
    ]
    second_batch = [
        seen(4, "a", 72, **link),
        seen(5, "a", 71, **link),
        seen(6, "d", job_apply_link=""),
    ]
    replay(alerts.find_reposts, first_batch, second_batch)
    assert replay.stored("job_id_a", "job_id_b") == [("a", "b")]


def test_ten_single_record_batches_merge_into_one_span(spark, replay):
    for record_id in range(10):
        record = seen(
            record_id,
            "a",
            record_id % 5 / 10,
            job_apply_link="https://example.com/apply",
        )
        feed(spark, record).coalesce(1).write.parquet(replay.inbox, mode="append")
    alerts.find_reposts(
        stream_feed(spark, replay.inbox, 1), replay.output
    ).awaitTermination()
    spans = Journal(spark, f"{replay.output}/spans")
    assert collect_sorted(spans.read(), "job_id", "first", "last") == [
        ("a", make_timestamp(), make_timestamp(hours=0.4))
    ]
    assert spans.table.read().count() <= 5


def test_gold_retracts_old_values_on_update_and_ignores_stale_versions(spark, replay):
    first_batch = [
        seen(
            1, "a", 5, job_description="SQL, Hive", **make_salary_fields("10", "Waco")
        ),
        seen(2, "b", 5, job_description="SQL", **make_salary_fields("20")),
    ]
    second_batch = [
        seen(3, "a", 6, job_description="dbt", **make_salary_fields("30")),
        seen(4, "b", 4, job_description="Excel"),
    ]
    replay(maintain_gold, first_batch, second_batch)
    gold = read_gold(spark, replay.output)
    assert collect_sorted(gold.skill_demand) == [("SQL", 1), ("dbt", 1)]
    assert collect_sorted(gold.location_salary_trend) == [("TX", "Austin", 2, 25, 25)]


def test_small_batch_writes_few_files_regardless_of_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    original_conf = session.conf.getAll
    replay = StreamReplayer(session, tmp_path)
    for start_id in (0, 100):
        replay.deliver(
            [
                seen(record_id, str(record_id))
                for record_id in range(start_id, start_id + 100)
            ]
        )
        replay.run(maintain_gold, tables=["experience_requirements"])
    assert len(list(Path(replay.output, "postings").glob("data-*/*.parquet"))) == 2
    assert len(list(Path(replay.output, "postings", "changes").rglob("*.parquet"))) == 1
    assert session.conf.getAll == original_conf


def make_city_response(response_id, days, **city_by_job_id):
    jobs = (
        {"job_id": job_id, "job_city": city} for job_id, city in city_by_job_id.items()
    )
    return {
        "response_id": response_id,
        "fetched_at": make_timestamp(days=days),
        "body": make_response_body(*jobs),
    }


def test_restarted_silver_stream_reads_only_new_files(spark, tmp_path):
    warehouse = Warehouse.under(str(tmp_path))
    batches = [
        [make_city_response("r0", 5, a="new"), {"body": "<html>"}],
        [make_city_response("r2", 1, a="x", b="y")],
    ]
    input_row_counts = []
    for batch in batches:
        land_responses(responses(spark, *batch), warehouse.bronze)
        query = maintain_silver(
            stream_bronze(spark, warehouse.bronze), warehouse.silver
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [2, 1]
    silver_df = read_silver(spark, warehouse.silver)
    assert collect_sorted(silver_df, "job_id", "city") == [("a", "new"), ("b", "y")]


def test_late_json_file_is_ingested_regardless_of_age(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for job_id, fetched_at in {
        "a": make_timestamp(),
        "b": make_timestamp(days=-400),
    }.items():
        file = tmp_path / "inbox" / f"{fetched_at:%Y-%m-%d %H:%M}.json"
        file.write_text(make_response_body({"job_id": job_id}, indent=2))
        os.utime(file, (fetched_at.timestamp(),) * 2)
        bronze_df = stream_bronze(
            spark, f"{tmp_path}/inbox", BronzeLayout.JSON, files_per_batch=1
        )
        maintain_silver(bronze_df, f"{tmp_path}/silver").awaitTermination()
    assert collect_sorted(read_silver(spark, f"{tmp_path}/silver"), "job_id") == [
        ("a",),
        ("b",),
    ]


def test_incremental_refresh_continues_from_full_refresh(spark, tmp_path):
    warehouse = Warehouse.under(str(tmp_path))
    refresh(responses(spark, make_city_response("r1", 5, a="new")), warehouse)
    assert not refresh_incrementally(
        responses(spark, make_city_response("r2", 1, a="old")), warehouse
    )
    assert refresh_incrementally(
        responses(spark, make_city_response("r3", 2, b="other")), warehouse
    )
    experience_df = read_gold(spark, warehouse.gold).experience_requirements
    assert collect_sorted(experience_df) == [("Not Found", 2)]
