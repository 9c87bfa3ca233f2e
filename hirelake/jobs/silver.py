"""Silver job: maintain one enriched row per posting, upserted on `job_id` and never deleted."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.jobs.changes import ChangeLog
from hirelake.operators.keyed import FINGERPRINT_TYPE, fingerprint
from hirelake.operators.totals import SIGN, signed_difference
from hirelake.plans.gold import LOCATION_INPUTS
from hirelake.plans.postings import (
    ORIGIN,
    ORIGIN_TYPE,
    latest_document_postings,
    with_ingested_at,
)
from hirelake.plans.reuse import EXTRACTED_FROM, enrich_incrementally
from hirelake.schemas import INGESTED_AT, MIN_YEARS_COLUMN
from hirelake.sources.bronze import BronzeLayout, read_bronze
from hirelake.sources.journal import WRITE_SEQUENCE_COLUMN, Journal
from hirelake.sources.names import refresh_views
from hirelake.sources.table import StagedWrite, Version

log = logging.getLogger(__name__)

MERGE_KEY = ("job_id",)

# Row hash that excludes the ingestion timestamp. Merges use it to detect modified rows.
CONTENT_HASH = "_content"
# Internal columns, used only by the jobs and hidden from readers.
_METADATA_COLUMNS = {
    ORIGIN: ORIGIN_TYPE,
    EXTRACTED_FROM: FINGERPRINT_TYPE,
    CONTENT_HASH: FINGERPRINT_TYPE,
}
# The change log stores only the columns needed to count changes and update gold incrementally.
_CHANGE_LOG_COLUMNS = (
    *MERGE_KEY,
    CONTENT_HASH,
    "skills",
    MIN_YEARS_COLUMN,
    *LOCATION_INPUTS,
)


@dataclass(frozen=True)
class MergeReport:
    """Merge row counts. `updated` counts all matched postings, `modified` only those that differ."""

    inserted: int
    updated: int = 0
    modified: int = 0
    untouched: int = 0

    @property
    def rows_changed(self) -> int:
        return self.inserted + self.updated

    @property
    def silver_rows(self) -> int:
        return self.rows_changed + self.untouched

    @property
    def content_changed(self) -> bool:
        """Whether rows were inserted or modified. If not, downstream tables need no refresh."""
        return self.inserted + self.modified > 0


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read the current silver postings without the internal metadata columns."""
    return Journal(spark, silver_path).read().drop(*_METADATA_COLUMNS)


def get_content_id(version: Version) -> str:
    """Return a version's content ID, which is stable when a merge changes only `_ingested_at`."""
    return version.notes["content"]


def merge_into_silver(
    batch_df: DataFrame, silver_path: str, append: bool = False
) -> MergeReport:
    """Upsert a batch with one row per non-null `job_id`, creating the table if it does not exist.

    The batch is computed once and staged in the table's folder. The merged table is then rewritten
    in full so that reads are plain scans. Streaming jobs set `append` to write only the batch.
    A rerun with identical rows and ingestion timestamps skips the rewrite.
    """
    silver = Journal(batch_df.sparkSession, silver_path, MERGE_KEY)
    latest = silver.latest()
    staged = silver.stage(_with_metadata_columns(batch_df))
    if latest:
        matched_df = (
            silver.matching(staged.rows) if append else silver.displaced_by(staged.rows)
        )
        report = _log_changes(silver, latest, matched_df, staged)
    else:
        report = MergeReport(staged.rows.count())
    content_id = (
        get_content_id(latest)
        if latest and not report.content_changed
        else staged.folder
    )
    metadata = {"rows": report.silver_rows, "content": content_id}

    staged_df = staged.rows.drop(WRITE_SEQUENCE_COLUMN)
    if append or not report.untouched:
        silver.commit(staged, replace=not report.untouched, **metadata)
    elif (
        not report.content_changed
        and len(latest.folders) == 1
        and _has_same_rows(matched_df, staged_df)
    ):
        silver.table.discard(staged)
    else:
        merged = silver.stage(staged_df.unionByName(silver.untouched_by(staged_df)))
        silver.table.discard(staged)
        silver.commit(merged, replace=True, **metadata)
    refresh_views(silver.table)
    log.info("%s: %s, content changed: %s", silver_path, report, report.content_changed)
    return report


def _has_same_rows(existing_df: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether the rows are identical, including ingestion timestamps and metadata."""
    row_hash = fingerprint(
        [c for c in (INGESTED_AT, *_METADATA_COLUMNS) if c in batch_df.columns]
    ).alias("row")
    same_schema = existing_df.dtypes == batch_df.dtypes
    return (
        same_schema
        and signed_difference(
            existing_df.select(row_hash), batch_df.select(row_hash)
        ).isEmpty()
    )


def _log_changes(
    silver: Journal, base_version: Version, matched_df: DataFrame, batch: StagedWrite
) -> MergeReport:
    """Write the rows a batch adds and replaces to the change log, and return the merge counts."""
    change_log = ChangeLog(silver.table.spark, silver.table.path)
    columns = [column for column in _CHANGE_LOG_COLUMNS if column in batch.rows.columns]
    before_df = matched_df.select(columns)
    after_df = batch.rows.select(columns)
    staged_changes = change_log.stage(
        signed_difference(before_df, after_df), batch.folder
    )
    signs_df = staged_changes.rows.select(SIGN).union(after_df.select(lit(0)))
    counts = dict(signs_df.groupBy(SIGN).count().collect())
    batch_size, added, retracted = (counts.get(sign, 0) for sign in (0, 1, -1))
    if added:
        change_log.commit(staged_changes, get_content_id(base_version), batch.folder)
    else:
        change_log.table.discard(staged_changes)
    updated = batch_size - added + retracted
    return MergeReport(
        batch_size - updated, updated, retracted, base_version.notes["rows"] - updated
    )


def _with_metadata_columns(batch_df: DataFrame) -> DataFrame:
    public_columns = [
        column for column in batch_df.columns if column not in _METADATA_COLUMNS
    ]
    hashed_df = batch_df.withColumn(
        CONTENT_HASH, fingerprint([c for c in public_columns if c != INGESTED_AT])
    )
    metadata_columns = (
        (col(name) if name in hashed_df.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _METADATA_COLUMNS.items()
    )
    return hashed_df.select(*public_columns, *metadata_columns)


def load_postings(
    postings_df: DataFrame, silver_path: str, aliases: DataFrame | None = None
) -> MergeReport:
    """Enrich typed, timestamped postings, including skills from `aliases`, and merge into silver.

    The batch's IDs are read twice so that only the IDs of unmatched silver rows are shuffled.
    """
    silver = Journal(postings_df.sparkSession, silver_path, MERGE_KEY)
    existing_df = silver.displaced_by(postings_df) if silver.latest() else None
    return merge_into_silver(
        enrich_incrementally(postings_df, existing_df, aliases), silver_path
    )


def load_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_time: datetime | None = None,
    layout: BronzeLayout = BronzeLayout.PARQUET,
    aliases: DataFrame | None = None,
) -> MergeReport:
    """Merge the latest version of every posting in a bronze folder into silver."""
    latest_df = with_ingested_at(
        latest_document_postings(read_bronze(spark, bronze_path, layout)), run_time
    )
    silver = Journal(spark, silver_path)
    # A full bronze load matches most of silver, so filtering silver is not worth a second parse.
    existing_df = silver.read() if silver.latest() else None
    return merge_into_silver(
        enrich_incrementally(latest_df, existing_df, aliases), silver_path
    )
