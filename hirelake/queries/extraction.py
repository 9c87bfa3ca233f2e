"""Queries that extract skills, experience and education from the stored postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, count

from hirelake.functions.text import join_with_pipes
from hirelake.jobs.backfill import backfill_skills
from hirelake.plans import aliases, extraction, postings
from hirelake.queries import sql_parts as sql
from hirelake.queries.common import (
    materialize_table,
    silver_postings,
    stored_postings,
    create_silver_warehouse,
)
from hirelake.schemas import EDUCATION_COLUMN, MIN_YEARS_COLUMN
from hirelake.sources import dataset


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the canonical skills mentioned in each posting's description."""
    return postings.with_skills(stored_postings(spark, data_dir)).select(
        "job_id",
        join_with_pipes("skills").alias("skills"),
        array_size("skills").alias("skill_count"),
    )


EXTRACT_SKILLS_SQL = f"""
SELECT job_id, {sql.pipe_delimited("silver.skills")} AS skills, len(silver.skills)::INT AS skill_count
FROM {sql.SILVER} AS silver
"""


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting and skill mentioned in its description."""
    return postings.explode_skills(silver_postings(spark, data_dir), "job_id")


EXPLODE_SKILLS_SQL = f"SELECT job_id, skill FROM {sql.SKILL_MENTIONS}"


def experience_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's matches for the six years patterns and the entry-level phrases."""
    return extraction.experience_candidates(stored_postings(spark, data_dir))


EXPERIENCE_CANDIDATES_SQL = f"""
SELECT job_id, range_years, plus_years, minimum_years, at_least_years, experience_years,
    role_years, entry_level
FROM {sql.SILVER}
"""


def entry_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag descriptions containing a phrase that indicates no experience is required."""
    return experience_candidates(spark, data_dir).select("job_id", "entry_level")


ENTRY_LEVEL_SQL = f"SELECT job_id, entry_level FROM {sql.SILVER}"


def extract_min_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each posting's minimum years of experience and the corresponding range."""
    min_years_df = postings.with_min_years(stored_postings(spark, data_dir))
    return postings.with_experience_range(min_years_df).select(
        "job_id", MIN_YEARS_COLUMN, "experience_range"
    )


EXTRACT_MIN_YEARS_SQL = (
    f"SELECT job_id, {MIN_YEARS_COLUMN}, experience_range FROM {sql.SILVER}"
)


def experience_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by minimum years of experience and experience range."""
    grouped_by_years = extract_min_years(spark, data_dir).groupBy(
        MIN_YEARS_COLUMN, "experience_range"
    )
    return grouped_by_years.agg(count("*").alias("posting_count"))


EXPERIENCE_BUCKET_SQL = f"""
SELECT {MIN_YEARS_COLUMN}, experience_range, count(*) AS posting_count FROM {sql.SILVER} GROUP BY ALL
"""


def extract_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the highest education level mentioned in each posting."""
    return postings.with_education(stored_postings(spark, data_dir)).select(
        "job_id", EDUCATION_COLUMN
    )


EXTRACT_EDUCATION_SQL = f"SELECT job_id, {EDUCATION_COLUMN} FROM {sql.SILVER}"


def posting_skill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize an index of postings by skill and category, built from descriptions and titles."""
    return materialize_table(
        extraction.skill_index(silver_postings(spark, data_dir)), "skill_index"
    )


POSTING_SKILL_INDEX_SQL = f"""
WITH found AS (
    SELECT job_id, skill, true AS in_text FROM {sql.SKILL_MENTIONS}
    UNION ALL
    SELECT job_id, unnest(skills), false FROM {sql.with_extracted_columns("job_postings", "job_title")}
)
SELECT job_id, skill, category, bool_or(in_text) AS in_description, bool_or(NOT in_text) AS in_title
FROM found JOIN {sql.CATEGORIES} USING (skill) GROUP BY ALL
"""


def custom_dictionary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the custom dictionary and count distinct matched terms per posting and skill."""
    aliases_df = dataset.skill_aliases(spark, data_dir)
    return aliases.match_alias_skills(stored_postings(spark, data_dir), aliases_df)


_ALIAS_MATCHES = rf"""(
    WITH terms AS (
        SELECT * REPLACE ({sql.name_key("term")} AS term) FROM skill_aliases WHERE skill IS NOT NULL
    ), occurring AS MATERIALIZED (
        SELECT * FROM (SELECT job_id, {sql.lower("job_description")} AS folded FROM job_postings)
        JOIN terms ON contains(folded, term)
    )
    SELECT * FROM occurring
    WHERE whole_word IS false OR regexp_matches(
        ' ' || folded || ' ', '[^\pL\p{{Nd}}_]' || regexp_escape(term) || '[^\pL\p{{Nd}}_]')
)"""
CUSTOM_DICTIONARY_SKILLS_SQL = f"""
SELECT job_id, skill, count(DISTINCT term) AS matched_terms FROM {_ALIAS_MATCHES} GROUP BY ALL
"""


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching postings per custom dictionary entry to find unused or overly broad terms."""
    aliases_df = dataset.skill_aliases(spark, data_dir)
    return aliases.alias_usage(stored_postings(spark, data_dir), aliases_df)


ALIAS_USAGE_SQL = f"""
SELECT listed.*, count(job_id) AS posting_count
FROM skill_aliases AS listed LEFT JOIN {_ALIAS_MATCHES} USING (alias_id) GROUP BY ALL
"""


def dictionary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored skills from the custom dictionary and return the postings with new skills."""
    warehouse = create_silver_warehouse(spark, data_dir)
    updated_df = backfill_skills(dataset.skill_aliases(spark, data_dir), warehouse)
    return updated_df.withColumns(
        {name: join_with_pipes(name) for name in ("added_skills", "skills")}
    )


DICTIONARY_BACKFILL_SQL = f"""
WITH gains AS (
    SELECT job_id, skills AS before, list(skill ORDER BY skill) AS added
    FROM ({CUSTOM_DICTIONARY_SKILLS_SQL}) JOIN {sql.SILVER} USING (job_id)
    WHERE NOT list_contains(skills, skill) GROUP BY ALL
)
SELECT job_id, {sql.pipe_delimited("added")} AS added_skills, {sql.pipe_delimited("before || added")} AS skills
FROM gains
"""


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure extraction coverage per publisher and month to detect wording the rules miss."""
    return extraction.coverage(silver_postings(spark, data_dir))


EXTRACTION_COVERAGE_SQL = f"""
SELECT publisher, {sql.utc_date("_ingested_at", "month")} AS load_month, count(*) AS posting_count,
    count(*) FILTER (job_description <> '') AS with_text,
    count(*) FILTER (len(skills) > 0) AS with_skills,
    count({MIN_YEARS_COLUMN}) AS with_years, count({EDUCATION_COLUMN}) AS with_education,
    count(*) FILTER (job_description <> '' AND len(skills) = 0
        AND {MIN_YEARS_COLUMN} IS NULL AND {EDUCATION_COLUMN} IS NULL) AS with_nothing,
    sum(len(skills)) / count(*) AS avg_skills
FROM {sql.SILVER} GROUP BY ALL
"""


def missed_years_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List years phrases in postings with 'Not Found' experience, as candidates for new rules."""
    return extraction.missed_years_phrases(silver_postings(spark, data_dir))


MISSED_YEARS_PHRASES_SQL = rf"""
SELECT regexp_replace(words, '\d+', 'N', 'g') AS phrase, count(DISTINCT job_id) AS posting_count,
    min(job_id) AS example_job_id
FROM (
    SELECT job_id, unnest(regexp_extract_all(
        {sql.lower("job_description")}, '\w+\+?[ \xA0]+(years?|yrs?)\b( \w+){{0,2}}')) AS words
    FROM {sql.SILVER} WHERE {MIN_YEARS_COLUMN} IS NULL
)
GROUP BY phrase
"""


def entry_level_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per employer, postings labeled entry level that require more than two years."""
    return extraction.entry_level_mismatch(silver_postings(spark, data_dir))


ENTRY_LEVEL_MISMATCH_SQL = f"""
SELECT employer_name, count(*) AS entry_postings, count(*) FILTER ({MIN_YEARS_COLUMN} > 2) AS mismatches,
    mismatches / entry_postings AS mismatch_share, max({MIN_YEARS_COLUMN}) AS max_years
FROM {sql.SILVER} WHERE claims_entry_level AND employer_name IS NOT NULL GROUP BY employer_name
"""


def extraction_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 postings per skill for manual review of false positives."""
    return extraction.audit_sample(silver_postings(spark, data_dir))


EXTRACTION_REVIEW_SAMPLE_SQL = f"""
SELECT skill,
    (row_number() OVER (PARTITION BY skill ORDER BY sha256(skill || '|' || job_id)))::INT
        AS sample_no,
    job_id, job_description, count(*) OVER (PARTITION BY skill) AS population,
    population / least(population, 20) AS weight
FROM {sql.SKILL_MENTIONS} QUALIFY sample_no <= 20
"""
