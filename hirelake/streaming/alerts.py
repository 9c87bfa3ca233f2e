"""Deduplicated streaming alerts for new postings, unusually high pay and reposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import MICROS_PER_HOUR, micros_between, time_bucket
from hirelake.operators.keyed import top_n_per_key, filter_new_keys
from hirelake.operators.skew import fits_broadcast, salted_join, salted_lookup
from hirelake.plans.postings import enrich, cast_job_fields, with_annual_pay
from hirelake.sources.journal import Journal
from hirelake.sources.scratch import cached
from hirelake.streaming.runner import start

_SPAN_KEY = ("apply_link", "slot", "job_id")


def _filter_new_rows(df: DataFrame, target: Journal, keys: list[str]) -> DataFrame:
    """Return rows whose keys are not in `target`, making appends idempotent on batch retry."""
    return filter_new_keys(df, target.read(), keys) if target.latest() else df


def announce_new_postings(
    feed: DataFrame, output_path: str, stored: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first delivered record of each posting not in `stored`, enriched with skills."""
    announcements = Journal(feed.sparkSession, output_path)
    columns = ["job_id", "record_id", "landed_at", "job_title", "employer_name"]

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        known_ids = stored.select("job_id")
        if announcements.latest():
            known_ids = known_ids.union(announcements.read().select("job_id"))
        with cached(top_n_per_key(batch, ["job_id"], ["record_id"])) as first_records:
            new_postings = filter_new_keys(first_records, known_ids, ["job_id"])
            announcements.add(enrich(new_postings).select(*columns, "skills"))

    records = feed.filter("job_id IS NOT NULL").select(*columns, "job_description")
    return start(records, process_batch, output_path, every)


def alert_on_high_pay(
    feed: DataFrame,
    output_path: str,
    locations: DataFrame,
    every: str | None = None,
    min_postings: int = 5,
) -> StreamingQuery:
    """Append each posting's first record whose minimum pay exceeds its city's average maximum.

    `locations` is a stored gold location table. Cities with fewer than `min_postings` are ignored.
    """
    alerts = Journal(feed.sparkSession, output_path)
    benchmark = locations.filter(col("posting_count") >= min_postings)
    can_broadcast = fits_broadcast(benchmark)
    join_keys = ["state", "city"]
    columns = ["job_id", "record_id", *join_keys, "min_salary_annual"]

    def join_benchmark(batch: DataFrame) -> DataFrame:
        if can_broadcast:
            return batch.join(broadcast(benchmark), join_keys)
        return salted_lookup(
            batch.distinct(), benchmark, join_keys, spread_by=["record_id"]
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        high_pay = join_benchmark(batch).filter("min_salary_annual > avg_max_salary")
        with cached(
            top_n_per_key(high_pay, ["job_id"], ["record_id"])
        ) as first_records:
            alerts.add(
                _filter_new_rows(first_records, alerts, ["job_id"]).select(
                    *columns, "avg_max_salary"
                )
            )

    records = with_annual_pay(
        cast_job_fields(feed.filter("job_id IS NOT NULL"), "record_id")
    ).select(*columns)
    return start(records, process_batch, output_path, every)


def find_reposts(
    feed: DataFrame, output_path: str, every: str | None = None, hours: int = 72
) -> StreamingQuery:
    """Append each distinct pair of job IDs seen with the same apply link at most `hours` apart.

    To avoid a record-level self-join, events are aggregated into one span per ID, link and time
    bucket of `hours`. Only new or extended spans are joined to the same and adjacent buckets.
    """
    pairs = Journal(feed.sparkSession, output_path)
    spans = Journal(feed.sparkSession, f"{output_path}/spans", _SPAN_KEY)

    def read_nearby_spans(batch_spans: DataFrame) -> DataFrame:
        if spans.latest() is None:
            return batch_spans.filter(lit(False))
        return spans.matching(
            _explode_adjacent_slots(batch_spans), on=["apply_link", "slot"]
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(_aggregate_spans(batch)) as batch_spans, cached(
            read_nearby_spans(batch_spans)
        ) as existing:
            merged = _aggregate_spans(existing.unionByName(batch_spans))
            staged = spans.stage(merged.join(existing, merged.columns, "left_anti"))
            changed = staged.rows.select(merged.columns)
            with cached(
                _find_pairs_within_hours(changed, merged, hours)
            ) as matched_pairs:
                pairs.add(_filter_new_rows(matched_pairs, pairs, matched_pairs.columns))
        # Commit spans last, so a batch that fails before this point finds the same pairs on retry.
        spans.commit(staged, replace=False)

    events = feed.filter("job_id IS NOT NULL AND job_apply_link != ''").select(
        col("job_apply_link").alias("apply_link"),
        time_bucket("fetched_at", hours).alias("slot"),
        "job_id",
        col("fetched_at").alias("first"),
        col("fetched_at").alias("last"),
    )
    return start(events, process_batch, output_path, every)


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SPAN_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _explode_adjacent_slots(spans: DataFrame) -> DataFrame:
    return spans.withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))


def _find_pairs_within_hours(
    changed_spans: DataFrame, candidate_spans: DataFrame, hours: int
) -> DataFrame:
    other_spans = candidate_spans.withColumnsRenamed(
        {"job_id": "other_id", "first": "other_first", "last": "other_last"}
    )
    gap = greatest(
        micros_between("last", "other_first"), micros_between("other_last", "first")
    )
    return (
        salted_join(
            _explode_adjacent_slots(changed_spans),
            other_spans,
            ["apply_link", "slot"],
            spread_by=["job_id"],
        )
        .filter((col("job_id") != col("other_id")) & (gap <= hours * MICROS_PER_HOUR))
        .select(
            "apply_link",
            least("job_id", "other_id").alias("job_id_a"),
            greatest("job_id", "other_id").alias("job_id_b"),
        )
        .distinct()
    )
