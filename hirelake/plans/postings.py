"""Transform raw job records into silver rows: cast, deduplicate, timestamp and enrich."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, explode, explode_outer, lit, struct

from hirelake.functions.casts import cast_field
from hirelake.functions.education import EDUCATION_LEVELS, highest_education
from hirelake.functions.experience import experience_range, min_years
from hirelake.functions.lexicon import Lexicon, prepare_search_text
from hirelake.functions.pay import annualize_salary, periods_per_year
from hirelake.functions.skills import SKILLS
from hirelake.operators.keyed import latest_per_key, deduplicate_by_key
from hirelake.plans.documents import explode_jobs
from hirelake.schemas import EDUCATION_COLUMN, INGESTED_AT, JOB_FIELDS, MIN_YEARS_COLUMN

# Sort keys that determine the latest version of a posting in the feed and in bronze documents.
FEED_ORDER = ("fetched_at", "record_id")
DOCUMENT_ORDER = ("fetched_at", "response_id", "job_pos")

# Lineage column that identifies a silver row's bronze source record and sorts chronologically.
ORIGIN = "_origin"
ORIGIN_TYPE = "struct<fetched_at: timestamp, response_id: string, job_pos: int>"


# Large expressions take hundreds of JVM calls to build, so cache them per SparkContext.
@lru_cache(maxsize=1)
def _typed_fields(_context: SparkContext) -> list[Column]:
    return [cast_field(field).alias(field.name) for field in JOB_FIELDS]


@lru_cache(maxsize=1)
def _extraction_columns(_context: SparkContext) -> tuple[Column, dict[str, Column]]:
    """Return expressions for the shared `_prepared` description and the extracted columns."""
    text = col("job_description")
    prepared = col("_prepared")
    return prepare_search_text(text, SKILLS, EDUCATION_LEVELS), {
        "skills": SKILLS.labels_in(text, prepared),
        MIN_YEARS_COLUMN: min_years(text),
        EDUCATION_COLUMN: highest_education(text, prepared=prepared),
    }


def cast_job_fields(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, then the 16 job fields cast and renamed to the silver schema."""
    return records.select(
        *passthrough_cols, *_typed_fields(records.sparkSession.sparkContext)
    )


def accepted_records(feed: DataFrame) -> DataFrame:
    """Return typed feed records with a non-null `job_id`, deduplicated by `record_id`."""
    deduplicated = deduplicate_by_key(
        feed.filter(col("job_id").isNotNull()), "record_id"
    )
    return cast_job_fields(deduplicated, "record_id", "fetched_at", "landed_at")


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten documents into one typed row per job, keeping null keys and duplicates."""
    return cast_job_fields(
        explode_jobs(documents), "response_id", "job_pos", "fetched_at"
    )


def latest_document_postings(documents: DataFrame) -> DataFrame:
    """Return the latest typed posting per `job_id` in the documents, with its `_origin`."""
    latest = latest_per_key(explode_jobs(documents), ["job_id"], DOCUMENT_ORDER)
    return cast_job_fields(latest.withColumn(ORIGIN, struct(*DOCUMENT_ORDER)), ORIGIN)


def latest_feed_postings(feed: DataFrame) -> DataFrame:
    """Return the latest typed feed record per `job_id`, without filling nulls from older ones."""
    return cast_job_fields(
        latest_per_key(feed, ["job_id"], FEED_ORDER), "record_id", "fetched_at"
    )


def with_ingested_at(
    postings: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add `_ingested_at` from `run_time` (default: now). Naive datetimes are treated as UTC."""
    ts = run_time or datetime.now(UTC)
    return postings.withColumn(INGESTED_AT, lit(ts.replace(tzinfo=ts.tzinfo or UTC)))


def with_skills(
    postings: DataFrame,
    text_col: str = "job_description",
    output_col: str = "skills",
    dictionary: Lexicon = SKILLS,
) -> DataFrame:
    """Add an array of the distinct skills mentioned in the text, in `dictionary` order."""
    return postings.withColumn(output_col, dictionary.labels_in(col(text_col)))


def with_min_years(
    postings: DataFrame,
    text_col: str = "job_description",
    output_col: str = MIN_YEARS_COLUMN,
    more_phrases: Iterable[str] = (),
) -> DataFrame:
    """Add the minimum required years of experience extracted from the text."""
    return postings.withColumn(output_col, min_years(col(text_col), more_phrases))


def with_education(
    postings: DataFrame,
    text_col: str = "job_description",
    output_col: str = EDUCATION_COLUMN,
    levels: Lexicon = EDUCATION_LEVELS,
) -> DataFrame:
    """Add the highest education level that the text mentions."""
    return postings.withColumn(output_col, highest_education(col(text_col), levels))


def enrich(postings: DataFrame) -> DataFrame:
    """Add the extracted skills, experience and education columns. Spark prunes unused ones."""
    prepared, extracted = _extraction_columns(postings.sparkSession.sparkContext)
    return (
        postings.withColumn("_prepared", prepared)
        .withColumns(extracted)
        .drop("_prepared")
    )


def with_experience_range(silver: DataFrame) -> DataFrame:
    """Add `experience_range` by binning the extracted years of experience."""
    return silver.withColumn(
        "experience_range", experience_range(col(MIN_YEARS_COLUMN))
    )


def with_annual_pay(postings: DataFrame) -> DataFrame:
    """Add `periods_per_year` and the annualized minimum, maximum and midpoint salary columns."""
    periods = col("periods_per_year")
    midpoint = col("min_salary_annual") / 2 + col("max_salary_annual") / 2
    return (
        postings.withColumn("periods_per_year", periods_per_year("salary_period"))
        .withColumn("min_salary_annual", annualize_salary(col("min_salary"), periods))
        .withColumn("max_salary_annual", annualize_salary(col("max_salary"), periods))
        .withColumn("mid_salary_annual", midpoint)
    )


def filter_positive_pay(postings: DataFrame) -> DataFrame:
    """Add annual pay columns and keep postings with a positive `mid_salary_annual`."""
    return with_annual_pay(postings).filter(col("mid_salary_annual") > 0)


def filter_located_and_salaried(postings: DataFrame) -> DataFrame:
    """Add annual pay columns and keep postings with non-null state, city and annual pay bounds."""
    return with_annual_pay(postings).filter(
        "state IS NOT NULL AND city IS NOT NULL"
        " AND min_salary_annual IS NOT NULL AND max_salary_annual IS NOT NULL"
    )


def explode_skills(silver: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per posting and `skill`, including `passthrough_cols`."""
    # With a plain explode, Spark infers a filter on the array and would run the extraction twice.
    exploded = silver.select(*passthrough_cols, explode_outer("skills").alias("skill"))
    return exploded.filter(col("skill").isNotNull())


def explode_skills_with_total(silver: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `explode_skills` plus one null-`skill` row per posting for computing totals."""
    skills = array_append("skills", lit(None).cast("string"))
    return silver.select(*passthrough_cols, explode(skills).alias("skill"))
