"""Queries that cast, validate and deduplicate job records and merge them into silver."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.text import join_with_pipes
from hirelake.jobs.ingest import land_responses
from hirelake.jobs.silver import (
    load_postings,
    load_silver,
    merge_into_silver,
    read_silver,
)
from hirelake.jobs.validation import validate_records
from hirelake.operators.keyed import deduplicate_by_key
from hirelake.plans import merges, postings, quality
from hirelake.queries import sql_parts as sql
from hirelake.queries.bronze import FLATTEN_POSTINGS_SQL
from hirelake.queries.common import (
    RUN_TIME,
    materialize_table,
    create_empty_warehouse,
    feed_batch,
    create_bronze_warehouse,
    create_silver_warehouse,
)
from hirelake.schemas import CONTENT_COLUMNS, JOB_COLUMNS
from hirelake.sources import dataset
from hirelake.sources.scratch import create_scratch_dir

_JOB_COLUMNS = ", ".join(JOB_COLUMNS)
_INGESTED_AT_EXPR = f"TIMESTAMPTZ '{RUN_TIME.isoformat()}' AS _ingested_at"


def _read_flattened_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return read_silver(spark, silver_path).withColumn(
        "skills", join_with_pipes("skills")
    )


def _silver_sql(source_relation: str) -> str:
    return f"""
SELECT {_JOB_COLUMNS}, _ingested_at, {sql.pipe_delimited("skills")} AS skills,
    extracted_min_years_experience, extracted_education_level
FROM {sql.with_extracted_columns(source_relation)}
"""


def _upsert_sql(batch_sql: str) -> str:
    return f"""
WITH batch AS ({batch_sql})
SELECT * FROM batch UNION ALL SELECT * FROM job_postings ANTI JOIN batch USING (job_id)
"""


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast feed fields to the silver schema. Unparseable values become null."""
    deduplicated_df = deduplicate_by_key(
        dataset.posting_feed(spark, data_dir), "record_id"
    )
    return postings.cast_job_fields(deduplicated_df, "record_id", "fetched_at")


CAST_FIELDS_SQL = (
    f"SELECT DISTINCT record_id, fetched_at, {sql.TYPED_FIELDS} FROM posting_feed"
)


def posted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's raw epoch string and the `posted_at` timestamp parsed from it."""
    passthrough_columns = ("record_id", "job_posted_at_timestamp")
    typed_df = postings.cast_job_fields(
        dataset.posting_feed(spark, data_dir), *passthrough_columns
    )
    return typed_df.select(*passthrough_columns, "posted_at").distinct()


POSTED_AT_SQL = f"""
SELECT DISTINCT record_id, job_posted_at_timestamp, posted_at
FROM (SELECT record_id, job_posted_at_timestamp, {sql.TYPED_FIELDS} FROM posting_feed)
"""


def drop_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed feed records with a non-null `job_id`. An empty string is a valid key."""
    return postings.accepted_records(dataset.posting_feed(spark, data_dir))


DROP_NULL_IDS_SQL = f"""
SELECT DISTINCT record_id, fetched_at, landed_at, {sql.TYPED_FIELDS}
FROM posting_feed WHERE job_id IS NOT NULL
"""


def posting_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed records with a null key and report values that silver or gold would drop."""
    feed_df = dataset.posting_feed(spark, data_dir)
    return validate_records(feed_df, create_scratch_dir(spark, "validation")).problems


POSTING_VALIDATION_SQL = f"""
WITH records AS (
    SELECT DISTINCT record_id, job_is_remote, job_min_salary, job_max_salary,
        job_posted_at_timestamp, {sql.TYPED_FIELDS}
    FROM posting_feed
)
SELECT record_id, problem, job_id, raw_value, job_id IS NULL AS quarantined
FROM {sql.with_annual_pay("records")}, LATERAL (VALUES
    ('null_job_id', job_id, job_id IS NULL),
    ('bad_is_remote', job_is_remote, job_is_remote IS NOT NULL AND is_remote IS NULL),
    ('bad_min_salary', job_min_salary, job_min_salary IS NOT NULL AND min_salary IS NULL),
    ('bad_max_salary', job_max_salary, job_max_salary IS NOT NULL AND max_salary IS NULL),
    ('bad_posted_at', job_posted_at_timestamp,
        job_posted_at_timestamp IS NOT NULL AND posted_at IS NULL),
    ('unknown_period', salary_period,
        coalesce(min_salary, max_salary) IS NOT NULL AND periods_per_year IS NULL)
) AS checks(problem, raw_value, applies)
WHERE applies
"""


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed record for each posting, without combining fields across records."""
    latest_df = postings.latest_feed_postings(dataset.posting_feed(spark, data_dir))
    return latest_df.select(*JOB_COLUMNS, "record_id", "fetched_at")


DEDUPE_POSTINGS_SQL = f"""
SELECT {sql.TYPED_FIELDS}, record_id, fetched_at FROM posting_feed WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, record_id DESC) = 1
"""


def ingest_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the deduplicated feed batch with `_ingested_at` set to the run time on every row."""
    return postings.with_ingested_at(feed_batch(spark, data_dir), run_time)


INGEST_STAMP_SQL = (
    f"SELECT {_JOB_COLUMNS}, {_INGESTED_AT_EXPR} FROM ({DEDUPE_POSTINGS_SQL})"
)


def silver_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that would be merged into silver."""
    return merges.batch_size(feed_batch(spark, data_dir))


SILVER_COUNT_SQL = "SELECT count(DISTINCT job_id) AS batch_rows FROM posting_feed"


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed batch before the merge: its first 100 postings and total row count."""
    return merges.preview(feed_batch(spark, data_dir)).withColumn(
        "skills", join_with_pipes("skills")
    )


SILVER_PREVIEW_SQL = f"""
WITH first_rows AS ({DEDUPE_POSTINGS_SQL} ORDER BY job_id LIMIT 100)
SELECT row_number() OVER (ORDER BY job_id) AS position, job_id, job_title, employer_name,
    {sql.pipe_delimited("skills")} AS skills, extracted_min_years_experience, extracted_education_level,
    ({SILVER_COUNT_SQL}) AS batch_rows
FROM {sql.with_extracted_columns("first_rows")}
"""


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings and their extracted columns to silver, then read the current table."""
    return _read_flattened_silver(
        spark, create_silver_warehouse(spark, data_dir).silver
    )


SILVER_SCAN_SQL = _silver_sql("job_postings")


def silver_create(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create the silver table by merging the feed batch into an empty warehouse."""
    silver_path = create_empty_warehouse(spark).silver
    load_postings(ingest_stamp(spark, data_dir, run_time), silver_path)
    return _read_flattened_silver(spark, silver_path)


SILVER_CREATE_SQL = _silver_sql(f"({INGEST_STAMP_SQL})")


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load from bronze responses into a new silver table of enriched postings."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    load_silver(spark, warehouse.bronze, warehouse.silver, run_time)
    return _read_flattened_silver(spark, warehouse.silver)


BRONZE_BATCH = f"""
SELECT {_JOB_COLUMNS}, {_INGESTED_AT_EXPR} FROM ({FLATTEN_POSTINGS_SQL}) WHERE job_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY job_id ORDER BY fetched_at DESC, response_id DESC, job_pos DESC)
"""
BRONZE_TO_SILVER_SQL = _silver_sql(f"({BRONZE_BATCH})")


def bronze_to_silver_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge bronze responses into an existing silver table built from the stored postings."""
    warehouse = create_silver_warehouse(spark, data_dir)
    land_responses(dataset.api_responses(spark, data_dir), warehouse.bronze)
    load_silver(spark, warehouse.bronze, warehouse.silver, run_time)
    return _read_flattened_silver(spark, warehouse.silver)


BRONZE_TO_SILVER_MERGE_SQL = _silver_sql(f"({_upsert_sql(BRONZE_BATCH)})")


def silver_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the feed batch into the stored postings, replacing matched rows in full."""
    silver_path = create_empty_warehouse(spark).silver
    merge_into_silver(dataset.job_postings(spark, data_dir), silver_path)
    merge_into_silver(ingest_stamp(spark, data_dir, run_time), silver_path)
    return read_silver(spark, silver_path)


SILVER_UPSERT_SQL = _upsert_sql(INGEST_STAMP_SQL)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows the feed merge inserts, updates and modifies, and flag if gold needs a refresh."""
    return merges.merge_summary(
        dataset.job_postings(spark, data_dir), feed_batch(spark, data_dir)
    )


MERGE_METRICS_SQL = f"""
SELECT count(*) FILTER (stored.job_id IS NULL) AS inserted,
    count(*) FILTER (stored.job_id = batch.job_id) AS updated,
    count(batch.job_id) AS rows_changed,
    count(*) FILTER (stored.job_id = batch.job_id AND (
        {" OR ".join(f"stored.{name} IS DISTINCT FROM batch.{name}" for name in CONTENT_COLUMNS)}
    )) AS modified,
    count(*) FILTER (batch.job_id IS NULL) AS untouched,
    count(*) AS silver_rows,
    rows_changed > 0 AS silver_rows_changed,
    inserted + modified > 0 AS content_changed
FROM job_postings AS stored FULL JOIN ({DEDUPE_POSTINGS_SQL}) AS batch USING (job_id)
"""


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feed merge's audit log of inserts and replaced, filled or cleared values."""
    batch_df = postings.latest_feed_postings(dataset.posting_feed(spark, data_dir))
    return materialize_table(
        merges.change_log(dataset.job_postings(spark, data_dir), batch_df),
        "merge_audit",
    )


_FIELD_CHANGES = " UNION ALL ".join(f"""
SELECT job_id, '{name}',
    CASE WHEN stored.{name} IS NULL THEN 'filled'
         WHEN batch.{name} IS NULL THEN 'cleared' ELSE 'replaced' END,
    record_id, fetched_at < _ingested_at
FROM batch JOIN job_postings AS stored USING (job_id)
WHERE stored.{name} IS DISTINCT FROM batch.{name}""" for name in CONTENT_COLUMNS)
MERGE_CHANGE_LOG_SQL = f"""
WITH batch AS ({DEDUPE_POSTINGS_SQL})
SELECT job_id, 'job_id' AS column_name, 'inserted' AS change_kind, record_id, false AS stale
FROM batch ANTI JOIN job_postings USING (job_id)
UNION ALL {_FIELD_CHANGES}
"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each field in the stored postings, per publisher."""
    return quality.field_completeness(dataset.job_postings(spark, data_dir))


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""
SELECT publisher, '{name}' AS column_name, count(*) AS posting_count,
    count(*) - count({name}) AS null_count,
    count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
    (posting_count - null_count - blank_count) / posting_count AS filled_share
FROM job_postings GROUP BY publisher"""
    for name in CONTENT_COLUMNS
    if name != "publisher"
)
