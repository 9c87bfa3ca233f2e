"""Split feed records into accepted and quarantine tables, and report data quality problems."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from hirelake.operators.keyed import deduplicate_by_key
from hirelake.parallel import run_concurrently
from hirelake.plans.postings import accepted_records
from hirelake.plans.quality import record_problems
from hirelake.sources.table import Table

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The stored validation problems and their counts by type."""

    problems: DataFrame
    counts: dict[str, int]


def validate_records(feed_df: DataFrame, output_path: str) -> ValidationResult:
    """Write the `accepted` (typed), `quarantine` (raw, null `job_id`) and `problems` tables."""
    accepted, quarantine, problems = (
        Table(feed_df.sparkSession, f"{output_path}/{name}")
        for name in ("accepted", "quarantine", "problems")
    )
    run_concurrently(
        feed_df.sparkSession,
        lambda: accepted.replace(accepted_records(feed_df)),
        lambda: quarantine.replace(
            deduplicate_by_key(feed_df.filter("job_id IS NULL"), "record_id")
        ),
        lambda: problems.replace(record_problems(feed_df)),
    )

    counts = dict(problems.read().groupBy("problem").count().collect())
    log.info("%s: %s", problems.path, counts)
    return ValidationResult(problems.read(), counts)
