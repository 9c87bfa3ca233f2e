"""Tumbling, sliding and session windows over fetch time, with support for late data.

A watermark would drop late records. Instead, rows are deduplicated in Spark's state store, and
each batch merges only its new rows into the affected stored aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, window
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    time_bucket_start,
    time_bucket,
)
from hirelake.sources.journal import Journal
from hirelake.streaming.arrivals import deduplicate_stream
from hirelake.streaming.runner import make_merge_handler, start


def watch_lateness(
    feed: DataFrame,
    output_path: str,
    every: str | None = None,
    late_seconds: int = 3600,
) -> StreamingQuery:
    """Track total, null-key and late record counts and the maximum delay per hour of fetch time."""
    hourly_metrics = Journal(feed.sparkSession, output_path, key=["window_start"])
    delay = floor(
        micros_between("fetched_at", "landed_at").cast("decimal(20,0)") / 1_000_000
    )
    records = feed.select(
        "record_id",
        time_bucket_start(time_bucket("fetched_at", hours=1), hours=1).alias(
            "window_start"
        ),
        col("job_id").isNull().alias("is_keyless"),
        delay.cast("bigint").alias("delay"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start").agg(
            count("*").alias("records"),
            F.sum(col("is_keyless").cast("int")).alias("keyless"),
            F.sum((col("delay") > late_seconds).cast("int")).alias("late_records"),
            F.max("delay").alias("max_delay_seconds"),
        )

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("records", "keyless", "late_records")
        )
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return partials.groupBy("window_start").agg(*counts, max_delay)

    return start(
        deduplicate_stream(records),
        make_merge_handler(hourly_metrics, aggregate_batch, merge_aggregates),
        output_path,
        every,
    )


def count_sliding_demand(
    feed: DataFrame, output_path: str, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Count distinct postings per state in sliding windows of `days`, aligned to UTC midnight."""
    windows = Journal(feed.sparkSession, output_path, key=["window_start", "state"])
    windowed_postings = (
        feed.filter("job_id IS NOT NULL AND job_state IS NOT NULL")
        .select(window("fetched_at", f"{days} days", "1 day"), "job_state", "job_id")
        .select(
            time_bucket("window.start", hours=24).alias("day"), "job_state", "job_id"
        )
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(
            time_bucket_start(col("day"), hours=24), "job_state"
        ).count()
        return counts.toDF(*windows.key, "posting_count")

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*windows.key).agg(
            F.sum("posting_count").alias("posting_count")
        )

    return start(
        deduplicate_stream(windowed_postings),
        make_merge_handler(windows, aggregate_batch, merge_aggregates),
        output_path,
        every,
    )


def track_listing_spells(
    feed: DataFrame, output_path: str, every: str | None = None, gap_hours: int = 168
) -> StreamingQuery:
    """Sessionize each posting's records. A gap longer than `gap_hours` ends a session (spell)."""
    sessions = Journal(feed.sparkSession, output_path, key=["job_id"])
    records = feed.filter("job_id IS NOT NULL").select(
        "record_id", "job_id", "fetched_at"
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Events in the same `gap_hours` bucket always belong to one session. Pre-aggregating them
        # leaves one row per posting and bucket, regardless of the number of events.
        partials = batch.groupBy(
            "job_id", time_bucket("fetched_at", gap_hours).alias("slot")
        ).agg(
            F.min("fetched_at").alias("spell_start"),
            F.max("fetched_at").alias("spell_end"),
            count("*").alias("sightings"),
        )
        return partials.drop("slot")

    handler = make_merge_handler(
        sessions, aggregate_batch, lambda partials: _merge_sessions(partials, gap_hours)
    )
    return start(deduplicate_stream(records), handler, output_path, every)


def _merge_sessions(partials: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each posting's partial sessions that overlap or are at most `gap_hours` apart."""
    window_spec = Window.partitionBy("job_id").orderBy("spell_start", "spell_end")
    previous_max_end = F.max("spell_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_max_end, "spell_start") > gap_hours * MICROS_PER_HOUR
    )
    return (
        partials.withColumn("is_break", is_new_session)
        .withColumn("breaks", count_if("is_break").over(window_spec))
        .groupBy("job_id", "breaks")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("sightings").alias("sightings"),
        )
        .withColumn("relisted", col("breaks") > 0)
        .drop("breaks")
    )
