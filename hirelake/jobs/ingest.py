"""Ingest job: land fetched responses in bronze and validate the landed documents."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, when

from hirelake.functions.dates import utc_date
from hirelake.plans.documents import (
    successful_responses,
    document_outcomes,
    is_failed_request,
)
from hirelake.sources import files
from hirelake.sources.bronze import BronzeLayout, read_bronze
from hirelake.sources.scratch import materialize
from hirelake.sources.table import Table

log = logging.getLogger(__name__)

# Up to this many dates, writing one file per task and date is cheaper than reshuffling the bodies.
SMALL_BATCH_MAX_DATES = 3


@dataclass(frozen=True)
class IngestReport:
    """Distinct response counts: accepted (including those already in bronze) and failed."""

    accepted: int
    rejected: int


def land_responses(responses_df: DataFrame, bronze_path: str) -> IngestReport:
    """Append successful responses that are not yet in bronze, leaving their bodies unchanged."""
    spark = responses_df.sparkSession
    dated_df = responses_df.withColumn("fetch_date", utc_date("fetched_at"))
    epoch_day = unix_date("fetch_date")
    total, rejected, first_day, last_day = (
        dated_df.select("response_id", "fetch_date", "status")
        .distinct()
        .select(
            count("*"),
            count_if(is_failed_request()),
            F.min(epoch_day),
            F.max(epoch_day),
        )
        .first()
    )

    new_df = successful_responses(dated_df)
    if files.exists(spark, bronze_path):
        # A previously ingested response is in its own date partition, so prune the other dates.
        existing_df = read_bronze(spark, bronze_path).filter(
            epoch_day.between(first_day, last_day)
        )
        new_df = new_df.join(
            existing_df.select("response_id"), "response_id", "left_anti"
        )
    if total and last_day - first_day >= SMALL_BATCH_MAX_DATES:
        # Rebalance to write few files per date while still splitting dates too large for one task.
        new_df = new_df.hint("rebalance", "fetch_date")
    new_df.write.parquet(bronze_path, mode="append", partitionBy="fetch_date")

    report = IngestReport(accepted=total - rejected, rejected=rejected)
    log.info("%s: %s", bronze_path, report)
    return report


def check_documents(
    spark: SparkSession,
    bronze_path: str,
    quarantine_path: str,
    layout: BronzeLayout = BronzeLayout.PARQUET,
) -> DataFrame:
    """Return each bronze document's parse outcome and copy corrupt ones to a quarantine table."""
    is_corrupt = col("outcome") == "corrupt"
    outcomes_df = document_outcomes(read_bronze(spark, bronze_path, layout))
    outcomes_df = materialize(
        outcomes_df.withColumn("body", when(is_corrupt, col("body")))
    )
    corrupt_df = outcomes_df.filter(is_corrupt).select(
        "response_id", "fetched_at", "body"
    )
    Table(spark, quarantine_path).replace(corrupt_df)
    return outcomes_df.select("response_id", "fetched_at", "outcome", "job_count")
