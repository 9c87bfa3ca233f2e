"""Queries on the logged API responses and the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.ingest import check_documents
from hirelake.plans import documents, postings, quality
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import create_bronze_warehouse
from hirelake.schemas import JOB_FIELDS
from hirelake.sources import dataset
from hirelake.sources.bronze import read_bronze
from hirelake.sources.scratch import create_scratch_dir


def _load_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.successful_responses(dataset.api_responses(spark, data_dir))


def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write successful responses to bronze unchanged and return the stored rows."""
    bronze = read_bronze(spark, create_bronze_warehouse(spark, data_dir).bronze)
    return bronze.select("response_id", "fetched_at", "fetch_date", "body")


BRONZE_LAND_SQL = f"""
SELECT DISTINCT response_id, fetched_at, {sql.utc_date("fetched_at")} AS fetch_date, body
FROM api_responses WHERE status NOT BETWEEN 400 AND 599
"""


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bronze document's parse outcome and job count, and quarantine corrupt ones."""
    bronze_path = create_bronze_warehouse(spark, data_dir).bronze
    return check_documents(spark, bronze_path, create_scratch_dir(spark, "quarantine"))


_DOCUMENTS = f"""(
    SELECT *, coalesce(json_extract(document, '$.data.jobs[*]'), []) AS jobs
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM ({BRONZE_LAND_SQL}))
)"""
_JOB_ELEMENTS = f"""(
    SELECT response_id, fetched_at, unnest(jobs) AS job,
        (generate_subscripts(jobs, 1) - 1)::INT AS job_pos
    FROM {_DOCUMENTS}
)"""
BRONZE_JSON_SCAN_SQL = f"""
SELECT response_id, fetched_at,
    CASE WHEN regexp_full_match(coalesce(body, ''), '{sql.WHITESPACE}*') THEN 'blank'
         WHEN document IS NULL THEN 'corrupt'
         WHEN len(jobs) > 0 THEN 'ok'
         ELSE 'no_jobs' END AS outcome,
    len(jobs)::INT AS job_count
FROM {_DOCUMENTS}
"""


def explode_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses into one row per job, with the raw API fields."""
    return documents.explode_jobs(_load_successful_responses(spark, data_dir))


EXPLODE_JOBS_SQL = f"""
SELECT response_id, job_pos, fetched_at,
    {", ".join(f"job ->> '$.{field.source}' AS {field.source}" for field in JOB_FIELDS)}
FROM {_JOB_ELEMENTS}
"""


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into one typed row per job, with lineage columns."""
    return postings.flatten(_load_successful_responses(spark, data_dir))


FLATTEN_POSTINGS_SQL = f"""
SELECT response_id, job_pos, fetched_at, {sql.TYPED_FIELDS} FROM ({EXPLODE_JOBS_SQL})
"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed job fields and JSON types to detect drift from the declared schema."""
    return documents.schema_drift(_load_successful_responses(spark, data_dir))


BRONZE_SCHEMA_DRIFT_SQL = f"""
SELECT field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(field.type)
         ELSE 'number' END AS json_type,
    count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field.key IN {tuple(field.source for field in JOB_FIELDS)} AS declared
FROM {_JOB_ELEMENTS}, json_each(job) AS field
WHERE json_type(job) = 'OBJECT'
GROUP BY ALL
"""


def ingest_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, unparseable responses, and total and new postings per day."""
    return quality.ingest_health(dataset.api_responses(spark, data_dir))


INGEST_HEALTH_DAILY_SQL = f"""
WITH requests AS (
    SELECT DISTINCT response_id, {sql.utc_date("fetched_at")} AS fetch_date FROM api_responses
), everything AS (
    SELECT *, min(fetch_date) OVER (PARTITION BY job_id) AS first_date
    FROM requests
    LEFT JOIN (SELECT response_id, outcome FROM ({BRONZE_JSON_SCAN_SQL})) USING (response_id)
    LEFT JOIN (SELECT response_id, job_pos, job_id FROM ({EXPLODE_JOBS_SQL})) USING (response_id)
)
SELECT fetch_date, count(DISTINCT response_id) AS responses,
    count(*) FILTER (outcome IS NULL) AS rejected,
    count(*) FILTER (outcome IN ('blank', 'corrupt')) AS unreadable,
    count(*) FILTER (outcome = 'no_jobs') AS without_jobs,
    count(job_pos) AS postings, count(job_pos) - count(job_id) AS keyless,
    count(DISTINCT job_id) AS distinct_postings,
    count(DISTINCT job_id) FILTER (fetch_date = first_date) AS new_postings
FROM everything GROUP BY fetch_date
"""


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive failed requests, when postings may have been missed."""
    return quality.fetch_outages(dataset.api_responses(spark, data_dir))


FETCH_OUTAGES_SQL = """
WITH requests AS (
    SELECT DISTINCT response_id, fetched_at, status,
        coalesce(status BETWEEN 400 AND 599, true) AS failed
    FROM api_responses
), ordered AS (
    SELECT *, row_number() OVER timeline AS place, lead(fetched_at) OVER timeline AS next_at,
        count(*) FILTER (NOT failed) OVER timeline AS successes
    FROM requests WINDOW timeline AS (ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY place) AS first_response_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, last(next_at ORDER BY place) AS recovered_at,
    count(*) AS failures, count(*) FILTER (status = 429) AS rate_limited
FROM ordered WHERE failed GROUP BY successes HAVING count(*) >= 2
"""
