"""Incremental extraction that skips descriptions already processed under the same rules.

A posting's description rarely changes between fetches, and joining to the previous result is
cheaper than extracting it again.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hirelake.functions.education import EDUCATION_LEVELS
from hirelake.functions.experience import ENTRY_LEVEL_PATTERNS, YEARS_PATTERNS
from hirelake.functions.skills import SKILLS
from hirelake.operators.keyed import fingerprint
from hirelake.plans.aliases import normalize_terms, with_alias_skills
from hirelake.plans.postings import enrich
from hirelake.schemas import EDUCATION_COLUMN, MIN_YEARS_COLUMN

# Fingerprint of the description and rules that produced a row's extracted columns.
EXTRACTED_FROM = "_extracted_from"

_EXTRACTED = ("skills", MIN_YEARS_COLUMN, EDUCATION_COLUMN)


def enrich_incrementally(
    postings: DataFrame, previous: DataFrame | None, aliases: DataFrame | None = None
) -> DataFrame:
    """Apply `enrich` and any skill `aliases`, reusing `previous` results that are still valid.

    Both `postings` and `previous` must have one row per `job_id`.
    """
    fingerprinted = (
        postings.withColumn("_rules", lit(_rules_version(aliases)))
        .withColumn(EXTRACTED_FROM, fingerprint(["job_description", "_rules"]))
        .drop("_rules")
    )
    if previous is None:
        return _extract(fingerprinted, aliases)

    lookup = previous.select(
        "job_id", struct(EXTRACTED_FROM, *_EXTRACTED).alias("_known")
    )
    reusable = when(col("_known")[EXTRACTED_FROM] == col(EXTRACTED_FROM), col("_known"))
    description = col("job_description")
    extraction_input = fingerprinted.join(lookup, "job_id", "left").withColumns(
        {"_text": description, "job_description": when(reusable.isNull(), description)}
    )
    return (
        _extract(extraction_input, aliases)
        .withColumns({name: coalesce(reusable[name], name) for name in _EXTRACTED})
        .withColumn("job_description", col("_text"))
        .select(*fingerprinted.columns, *_EXTRACTED)
    )


def _extract(postings: DataFrame, aliases: DataFrame | None) -> DataFrame:
    return (
        enrich(postings)
        if aliases is None
        else with_alias_skills(enrich(postings), aliases)
    )


def _rules_version(aliases: DataFrame | None) -> str:
    """Return a hash that changes whenever a dictionary, pattern or alias changes."""
    rules = [
        SKILLS.entries,
        EDUCATION_LEVELS.entries,
        YEARS_PATTERNS,
        ENTRY_LEVEL_PATTERNS,
    ]
    if aliases is not None:
        rules.append(
            normalize_terms(aliases).selectExpr("bit_xor(xxhash64(*))").first()[0]
        )
    return hashlib.sha256(repr(rules).encode()).hexdigest()
