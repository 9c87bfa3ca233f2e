"""Reports on the results, coverage and quality of the extraction rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    array_union,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    transform,
)

from hirelake.functions.dates import month_start
from hirelake.functions.experience import (
    YEARS_PATTERNS,
    mentions_entry_level,
    is_entry_level,
    years_candidates,
)
from hirelake.functions.skills import skill_category
from hirelake.functions.text import ascii_lower
from hirelake.operators.skew import lookup_join
from hirelake.plans.gold import skill_demand
from hirelake.plans.postings import explode_skills, with_skills
from hirelake.schemas import EDUCATION_COLUMN, INGESTED_AT, MIN_YEARS_COLUMN
from hirelake.sources.scratch import materialize

# Matches "year(s)" or "yr(s)" with the preceding word and up to two following words.
_YEARS_MENTION_PATTERN = (
    r"(?i)(?<!\w)\w++\+?[ \xA0]++(?:years?|yrs?)(?!\w)(?: \w++){0,2}"
)


def experience_candidates(postings: DataFrame) -> DataFrame:
    """Return the value extracted by each years pattern and an entry-level flag per posting."""
    description = col("job_description")
    candidate_cols = (
        col("found")[i].alias(name) for i, name in enumerate(YEARS_PATTERNS)
    )
    return postings.withColumn("found", years_candidates(description)).select(
        "job_id", *candidate_cols, is_entry_level(description).alias("entry_level")
    )


def skill_index(silver: DataFrame) -> DataFrame:
    """Return one row per posting and skill in its description or title, with the skill category."""
    return (
        with_skills(silver, text_col="job_title", output_col="title_skills")
        .withColumn("skill", explode(array_union("skills", "title_skills")))
        .select(
            "job_id",
            "skill",
            skill_category("skill").alias("category"),
            array_contains("skills", col("skill")).alias("in_description"),
            array_contains("title_skills", col("skill")).alias("in_title"),
        )
    )


def coverage(silver: DataFrame) -> DataFrame:
    """Count the postings matched by each extractor, per publisher and ingestion month."""
    extraction_results = silver.select(
        "publisher",
        month_start(INGESTED_AT).alias("load_month"),
        (col("job_description") != "").alias("text"),
        array_size("skills").alias("skills"),
        col(MIN_YEARS_COLUMN).isNotNull().alias("years"),
        col(EDUCATION_COLUMN).isNotNull().alias("education"),
    )
    return extraction_results.groupBy("publisher", "load_month").agg(
        count("*").alias("posting_count"),
        count_if("text").alias("with_text"),
        count_if(col("skills") > 0).alias("with_skills"),
        count_if("years").alias("with_years"),
        count_if("education").alias("with_education"),
        count_if(expr("text AND NOT (skills > 0 OR years OR education)")).alias(
            "with_nothing"
        ),
        avg("skills").alias("avg_skills"),
    )


def missed_years_phrases(silver: DataFrame) -> DataFrame:
    """Count postings per years phrase where no rule matched, normalizing numbers to 'N'."""
    matches = regexp_extract_all("job_description", lit(_YEARS_MENTION_PATTERN), 0)
    phrases = transform(
        matches, lambda match: regexp_replace(ascii_lower(match), r"\d+", "N")
    )
    return (
        silver.filter(col(MIN_YEARS_COLUMN).isNull())
        .select("job_id", explode(array_distinct(phrases)).alias("phrase"))
        .groupBy("phrase")
        .agg(count("*").alias("posting_count"), F.min("job_id").alias("example_job_id"))
    )


def entry_level_mismatch(silver: DataFrame, most_years: float = 2) -> DataFrame:
    """Count each employer's entry-level postings requiring more than `most_years` of experience."""
    return (
        silver.filter(col("employer_name").isNotNull())
        .filter(mentions_entry_level(col("job_description")))
        .groupBy("employer_name")
        .agg(
            count("*").alias("entry_postings"),
            count_if(col(MIN_YEARS_COLUMN) > most_years).alias("mismatches"),
            (count_if(col(MIN_YEARS_COLUMN) > most_years) / count("*")).alias(
                "mismatch_share"
            ),
            F.max(MIN_YEARS_COLUMN).alias("max_years"),
        )
    )


def audit_sample(silver: DataFrame, per_skill: int = 20) -> DataFrame:
    """Return a stratified sample of up to `per_skill` postings per skill, with sampling weights.

    Postings are ranked by a hash of skill and job ID, so the sample is deterministic and stays
    mostly stable as the table grows.
    """
    posting_skills = materialize(silver.select("job_id", "skills"))
    sample_window = Window.partitionBy("skill").orderBy("draw")
    sample = (
        explode_skills(posting_skills, "job_id")
        .withColumn("draw", sha2(concat_ws("|", "skill", "job_id"), 256))
        .withColumn("sample_no", row_number().over(sample_window))
        .filter(col("sample_no") <= per_skill)
        .join(
            skill_demand(posting_skills).withColumnRenamed(
                "posting_count", "population"
            ),
            "skill",
        )
    )
    weight = col("population") / least("population", lit(per_skill))
    descriptions = silver.select("job_id", "job_description")
    return lookup_join(descriptions, sample, ["job_id"], spread_by=["job_id"]).select(
        "skill",
        "sample_no",
        "job_id",
        "job_description",
        "population",
        weight.alias("weight"),
    )
