"""Data quality reports on failed requests, invalid values and field completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    inline,
    inline_outer,
    lit,
    min_by,
    posexplode_outer,
    struct,
    trim,
    when,
)

from hirelake.functions.casts import finite_or_null, to_amount, cast_field
from hirelake.functions.dates import utc_date
from hirelake.functions.pay import periods_per_year
from hirelake.functions.text import name_key
from hirelake.operators.ordering import with_adjacent_run, with_run_number
from hirelake.plans.documents import is_failed_request, parse_documents
from hirelake.schemas import JOB_FIELDS, JobField

TOO_MANY_REQUESTS = 429


def ingest_health(responses: DataFrame) -> DataFrame:
    """Aggregate daily request outcomes and posting counts, parsing each response once."""
    # Deduplicate after parsing so that job IDs are shuffled instead of full response bodies.
    parsed = (
        parse_documents(
            responses.withColumn("body", when(~is_failed_request(), col("body")))
        )
        .select(
            "response_id",
            utc_date("fetched_at").alias("fetch_date"),
            when(is_failed_request(), "rejected")
            .otherwise(col("outcome"))
            .alias("outcome"),
            col("jobs.job_id").alias("job_ids"),
        )
        .distinct()
        .select(
            "fetch_date",
            "outcome",
            posexplode_outer("job_ids").alias("job_pos", "job_id"),
        )
    )
    conditions = {
        "responses": "job_pos IS NULL OR job_pos = 0",
        "rejected": "outcome = 'rejected'",
        "unreadable": "outcome IN ('blank', 'corrupt')",
        "without_jobs": "outcome = 'no_jobs'",
        "postings": "job_pos IS NOT NULL",
        "keyless": "job_pos IS NOT NULL AND job_id IS NULL",
    }
    is_new = col("job_id").isNotNull() & (col("fetch_date") == col("first_date"))
    return (
        parsed.groupBy("fetch_date", "job_id")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "first_date", F.min("fetch_date").over(Window.partitionBy("job_id"))
        )
        .groupBy("fetch_date")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            count("job_id").alias("distinct_postings"),
            count_if(is_new).alias("new_postings"),
        )
    )


def fetch_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed requests and their recovery times."""
    order_cols = ["fetched_at", "response_id"]
    requests = responses.select(
        *order_cols, "status", is_failed_request().alias("failed")
    ).distinct()
    runs = (
        with_run_number(requests, [], order_cols, ["failed"])
        .groupBy("run", "failed")
        .agg(
            min_by("response_id", struct(*order_cols)).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_failed_at"),
            count("*").alias("failures"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("rate_limited"),
        )
    )
    return (
        with_adjacent_run(runs, [], 1, recovered_at="started_at")
        .filter(col("failed") & (col("failures") >= min_failures))
        .select(
            "first_response_id",
            "started_at",
            "last_failed_at",
            "recovered_at",
            "failures",
            "rate_limited",
        )
    )


def record_problems(feed: DataFrame) -> DataFrame:
    """Return one row per feed record and `problem`: a null key or an unconvertible value."""

    def flag_problem(name: str, condition: Column, source_col: str) -> Column:
        problem = struct(lit(name).alias("problem"), col(source_col).alias("raw_value"))
        return when(condition, problem)

    def check_cast(field: JobField) -> Column:
        cast_failed = col(field.source).isNotNull() & cast_field(field).isNull()
        return flag_problem(f"bad_{field.name}", cast_failed, field.source)

    missing_key = col("job_id").isNull()
    salary = coalesce(
        to_amount(col("job_min_salary")), to_amount(col("job_max_salary"))
    )
    has_unknown_period = (
        salary.isNotNull() & periods_per_year("job_salary_period").isNull()
    )
    problems = array(
        flag_problem("null_job_id", missing_key, "job_id"),
        *(check_cast(field) for field in JOB_FIELDS if field.type != "string"),
        flag_problem("unknown_period", has_unknown_period, "job_salary_period"),
    )
    return (
        feed.select("record_id", "job_id", inline(array_compact(problems)))
        .select(
            "record_id",
            "problem",
            "job_id",
            "raw_value",
            missing_key.alias("quarantined"),
        )
        .distinct()
    )


def field_completeness(postings: DataFrame) -> DataFrame:
    """Count null and blank values per publisher and field."""

    def profile_field(field: JobField) -> Column:
        is_blank = trim(field.name) == "" if field.type == "string" else lit(False)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("posting_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
            count_if(is_blank).alias("blank_count"),
        )

    profiled_fields = [
        field for field in JOB_FIELDS if field.name not in ("job_id", "publisher")
    ]
    filled_count = col("posting_count") - col("null_count") - col("blank_count")
    return (
        postings.groupBy("publisher")
        .agg(array(*map(profile_field, profiled_fields)).alias("fields"))
        .select("publisher", inline_outer("fields"))
        .withColumn("filled_share", filled_count / col("posting_count"))
    )


def salary_exclusions(postings: DataFrame) -> DataFrame:
    """Count postings per state by `reason` for exclusion from the location table, or `included`."""
    no_min, no_max = (
        finite_or_null(col(name)).isNull() for name in ("min_salary", "max_salary")
    )
    reason = (
        when(col("state").isNull() | col("city").isNull(), "no_location")
        .when(no_min & no_max, "no_salary")
        .when(no_min | no_max, "one_sided")
        .when(periods_per_year("salary_period").isNull(), "unknown_period")
        .otherwise("included")
    )
    state_total = F.sum("posting_count").over(Window.partitionBy("state"))
    return (
        postings.groupBy("state", reason.alias("reason"))
        .agg(count("*").alias("posting_count"))
        .withColumn("state_share", col("posting_count") / state_total)
    )


def location_spellings(locations: DataFrame) -> DataFrame:
    """Find gold locations that differ from the most frequent spelling only in case or padding."""
    location_window = Window.partitionBy(name_key("state"), name_key("city"))
    frequency_window = location_window.orderBy(desc("posting_count"), "state", "city")
    return locations.select(
        "state",
        "city",
        "posting_count",
        first("state").over(frequency_window).alias("usual_state"),
        first("city").over(frequency_window).alias("usual_city"),
    ).filter("state != usual_state OR city != usual_city")
