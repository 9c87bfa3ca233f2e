"""Queries that replay a stored table through a streaming job and return the job's output.

The input is split into several batches, and the job is stopped and restarted between them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.text import join_with_pipes
from hirelake.jobs.gold import read_gold, read_gold_table
from hirelake.jobs.ingest import land_responses
from hirelake.jobs.silver import read_silver
from hirelake.plans.gold import location_salary, union_gold_tables
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import materialize_table, create_empty_warehouse
from hirelake.queries.gold import RESPONSES_TO_GOLD_SQL
from hirelake.queries.silver import (
    BRONZE_TO_SILVER_SQL,
    DEDUPE_POSTINGS_SQL,
    DROP_NULL_IDS_SQL,
)
from hirelake.schemas import INGESTED_AT
from hirelake.sources import dataset
from hirelake.sources.journal import Journal
from hirelake.sources.scratch import create_scratch_dir
from hirelake.streaming import alerts, windows
from hirelake.streaming.feed import split_into_batches, replay_feed
from hirelake.streaming.warehouse import (
    catch_up_silver,
    maintain_gold,
    refresh_incrementally,
)

NUM_MICRO_BATCHES = 3

_LOCATION_SALARY_FIELDS = (
    "job_state",
    "job_city",
    "job_min_salary",
    "job_max_salary",
    "job_salary_period",
)


def _replay_feed(feed: DataFrame, job: Callable[..., StreamingQuery], **options) -> str:
    """Replay the full feed through a streaming job and return its output path."""
    root = create_scratch_dir(feed.sparkSession, job.__name__)
    output_path = f"{root}/output"
    replay_feed(
        feed,
        lambda stream: job(stream, output_path, **options),
        f"{root}/inbox",
        NUM_MICRO_BATCHES,
    )
    return output_path


def _read_feed(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the posting feed, selecting only the IDs, timestamps and requested job fields."""
    feed = dataset.posting_feed(spark, data_dir)
    return feed.select("record_id", "fetched_at", "landed_at", "job_id", *fields)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver incrementally as bronze files land, with the oldest responses arriving last."""
    responses = dataset.api_responses(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    for batch in reversed(
        split_into_batches(responses, unix_seconds("fetched_at"), NUM_MICRO_BATCHES)
    ):
        land_responses(batch, warehouse.bronze)
        catch_up_silver(spark, warehouse)
    silver = read_silver(spark, warehouse.silver)
    return silver.drop(INGESTED_AT).withColumn("skills", join_with_pipes("skills"))


INCREMENTAL_INGEST_SQL = (
    f"SELECT * EXCLUDE (_ingested_at) FROM ({BRONZE_TO_SILVER_SQL})"
)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold tables after an initial load and one incremental refresh."""
    responses = dataset.api_responses(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    for batch in split_into_batches(responses, unix_seconds("fetched_at"), 2):
        refresh_incrementally(batch, warehouse)
    return union_gold_tables(read_gold(spark, warehouse.gold))


INCREMENTAL_REFRESH_SQL = RESPONSES_TO_GOLD_SQL


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain skill demand from the feed, retracting skills removed from updated postings."""
    table_name = "skill_demand"
    gold_path = _replay_feed(
        _read_feed(spark, data_dir, "job_description"),
        maintain_gold,
        tables=[table_name],
    )
    return read_gold_table(spark, gold_path, table_name)


STREAM_SKILL_DEMAND_SQL = (
    f"SELECT * FROM {sql.skill_demand(f'({DEDUPE_POSTINGS_SQL})')}"
)


def stream_location_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain location salaries as postings are added, relocated, or have pay changed or removed."""
    table_name = "location_salary_trend"
    gold_path = _replay_feed(
        _read_feed(spark, data_dir, *_LOCATION_SALARY_FIELDS),
        maintain_gold,
        tables=[table_name],
    )
    return read_gold_table(spark, gold_path, table_name)


STREAM_LOCATION_SALARY_SQL = (
    f"SELECT * FROM {sql.location_salary(f'({DEDUPE_POSTINGS_SQL})')}"
)


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert on the first arrival of each posting that is not already stored."""
    feed = _read_feed(spark, data_dir, "job_title", "employer_name", "job_description")
    existing_postings = dataset.job_postings(spark, data_dir)
    alert_journal = Journal(
        spark,
        _replay_feed(feed, alerts.announce_new_postings, stored=existing_postings),
    )
    return alert_journal.read().withColumn("skills", join_with_pipes("skills"))


STREAM_NEW_POSTINGS_SQL = f"""
WITH arrivals AS (
    SELECT * FROM posting_feed ANTI JOIN job_postings USING (job_id) WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY record_id) = 1
)
SELECT job_id, record_id, landed_at, job_title, employer_name, {sql.pipe_delimited("skills")} AS skills
FROM {sql.with_extracted_columns("arrivals")}
"""


def stream_salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming posting whose minimum salary exceeds its city's average maximum."""
    locations = materialize_table(
        location_salary(dataset.job_postings(spark, data_dir)), "locations"
    )
    feed = _read_feed(spark, data_dir, *_LOCATION_SALARY_FIELDS)
    return Journal(
        spark, _replay_feed(feed, alerts.alert_on_high_pay, locations=locations)
    ).read()


STREAM_SALARY_ALERTS_SQL = f"""
SELECT job_id, record_id, state, city, min_salary_annual, avg_max_salary
FROM {sql.with_annual_pay(f"({DROP_NULL_IDS_SQL})")}
JOIN {sql.location_salary("job_postings")} USING (state, city)
WHERE posting_count >= 5 AND min_salary_annual > avg_max_salary
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY record_id) = 1
"""


def stream_repost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of job IDs fetched with the same application link within three days of each other."""
    feed = _read_feed(spark, data_dir, "job_apply_link")
    return Journal(spark, _replay_feed(feed, alerts.find_reposts)).read()


STREAM_REPOST_PAIRS_SQL = """
SELECT DISTINCT a.job_apply_link AS apply_link, a.job_id AS job_id_a, b.job_id AS job_id_b
FROM posting_feed AS a JOIN posting_feed AS b USING (job_apply_link)
WHERE a.job_apply_link <> '' AND a.job_id < b.job_id
    AND abs(epoch_us(a.fetched_at) - epoch_us(b.fetched_at)) <= 72 * 3600000000
"""


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed volume and arrival delay in hourly windows of fetch time."""
    feed = _read_feed(spark, data_dir)
    return Journal(spark, _replay_feed(feed, windows.watch_lateness)).read()


STREAM_FEED_LATENESS_SQL = """
WITH records AS (
    SELECT DISTINCT record_id, job_id,
        to_timestamp(floor(epoch_us(fetched_at) / 3600000000) * 3600) AS window_start,
        floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS delay
    FROM posting_feed
)
SELECT window_start, count(*) AS records, count(*) - count(job_id) AS keyless,
    count(*) FILTER (delay > 3600) AS late_records, max(delay) AS max_delay_seconds
FROM records GROUP BY window_start
"""


def stream_sliding_state_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postings per state over a seven-day window that slides daily."""
    feed = _read_feed(spark, data_dir, "job_state")
    return Journal(spark, _replay_feed(feed, windows.count_sliding_demand)).read()


STREAM_SLIDING_STATE_DEMAND_SQL = f"""
SELECT to_timestamp(epoch({sql.utc_date("fetched_at")} - days_back::INT)) AS window_start,
    job_state AS state, count(DISTINCT job_id) AS posting_count
FROM (SELECT *, unnest(range(7)) AS days_back FROM posting_feed)
WHERE job_id IS NOT NULL AND job_state IS NOT NULL GROUP BY ALL
"""


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting's feed records, flagging relistings after a gap of over a week."""
    feed = _read_feed(spark, data_dir)
    return Journal(spark, _replay_feed(feed, windows.track_listing_spells)).read()


STREAM_LISTING_SPELLS_SQL = """
WITH records AS (
    SELECT DISTINCT record_id, job_id, fetched_at FROM posting_feed WHERE job_id IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
        PARTITION BY job_id ORDER BY fetched_at)) > 168 * 3600000000 AS is_break
    FROM records
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY job_id ORDER BY fetched_at) AS breaks
    FROM gaps
)
SELECT job_id, min(fetched_at) AS spell_start, max(fetched_at) AS spell_end,
    count(*) AS sightings, breaks > 0 AS relisted
FROM numbered GROUP BY job_id, breaks
"""
