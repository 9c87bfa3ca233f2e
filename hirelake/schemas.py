"""Input schemas as Spark DDL strings, and silver column names."""

from typing import NamedTuple


class JobField(NamedTuple):
    """Mapping from an API posting field to its silver column name and type."""

    source: str
    name: str
    type: str = "string"


JOB_FIELDS = (
    JobField("job_id", "job_id"),
    JobField("job_title", "job_title"),
    JobField("employer_name", "employer_name"),
    JobField("employer_logo", "employer_logo"),
    JobField("job_employment_type", "employment_type"),
    JobField("job_is_remote", "is_remote", "boolean"),
    JobField("job_city", "city"),
    JobField("job_state", "state"),
    JobField("job_country", "country"),
    JobField("job_min_salary", "min_salary", "double"),
    JobField("job_max_salary", "max_salary", "double"),
    JobField("job_salary_period", "salary_period"),
    JobField("job_description", "job_description"),
    JobField("job_posted_at_timestamp", "posted_at", "timestamp"),
    JobField("job_publisher", "publisher"),
    JobField("job_apply_link", "apply_link"),
)
JOB_COLUMNS = tuple(field.name for field in JOB_FIELDS)
CONTENT_COLUMNS = tuple(name for name in JOB_COLUMNS if name != "job_id")

INGESTED_AT = "_ingested_at"
MIN_YEARS_COLUMN = "extracted_min_years_experience"
EDUCATION_COLUMN = "extracted_education_level"

# Raw fields are read as strings and cast later, so quoted and unquoted values parse the same way
# and a malformed value affects only its own column.
RAW_JOB_SCHEMA = ", ".join(f"{field.source} string" for field in JOB_FIELDS)
TYPED_JOB_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in JOB_FIELDS)

API_RESPONSES_SCHEMA = (
    "response_id string, fetched_at timestamp, status int, body string"
)
BRONZE_SCHEMA = "response_id string, fetched_at timestamp, body string, fetch_date date"
POSTING_FEED_SCHEMA = (
    f"record_id bigint, fetched_at timestamp, landed_at timestamp, {RAW_JOB_SCHEMA}"
)
JOB_POSTINGS_SCHEMA = f"{TYPED_JOB_SCHEMA}, {INGESTED_AT} timestamp"
SKILL_ALIASES_SCHEMA = "alias_id bigint, skill string, term string, whole_word boolean"
DASHBOARD_CHOICES_SCHEMA = "choice_id bigint, top_n int, states array<string>"
