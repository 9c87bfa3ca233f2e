"""Streaming upserts into silver and gold. Only a newer version replaces a stored posting."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.jobs.gold import GOLD_TABLES, correct_gold, get_input_columns
from hirelake.jobs.ingest import land_responses
from hirelake.jobs.refresh import Warehouse, refresh_stale_gold
from hirelake.jobs.silver import MERGE_KEY, load_silver, merge_into_silver
from hirelake.operators.keyed import filter_new_or_newer, latest_per_key
from hirelake.plans.postings import (
    FEED_ORDER,
    ORIGIN,
    enrich,
    latest_document_postings,
    with_ingested_at,
    cast_job_fields,
)
from hirelake.plans.reuse import enrich_incrementally
from hirelake.schemas import CONTENT_COLUMNS
from hirelake.sources.bronze import stream_bronze
from hirelake.sources.journal import Journal
from hirelake.sources.scratch import cached
from hirelake.streaming.runner import start


@contextmanager
def _compare_with_stored(
    batch: DataFrame, table: Journal, order: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield the new or newer batch rows, and any matching stored rows without content columns."""
    if table.latest() is None:
        yield batch, None
    else:
        with cached(batch), cached(
            table.matching(batch).drop(*CONTENT_COLUMNS)
        ) as existing:
            yield filter_new_or_newer(batch, existing, MERGE_KEY, order), existing


def maintain_silver(
    documents: DataFrame,
    silver_path: str,
    every: str | None = None,
    run_time: datetime | None = None,
    aliases: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert a stream of bronze documents into silver, with the same result as a full load.

    Stale and duplicate postings are filtered out before text enrichment.
    """
    silver = Journal(documents.sparkSession, silver_path, MERGE_KEY)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with _compare_with_stored(
            latest_document_postings(batch), silver, [ORIGIN]
        ) as (updates, existing):
            enriched = enrich_incrementally(
                with_ingested_at(updates, run_time), existing, aliases
            )
            merge_into_silver(enriched, silver_path, append=True)

    return start(documents, process_batch, silver_path, every)


def catch_up_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    aliases: DataFrame | None = None,
) -> None:
    """Merge the bronze files that have landed since the last call into silver, and then stop."""
    documents = stream_bronze(spark, warehouse.bronze)
    maintain_silver(
        documents, warehouse.silver, None, run_time, aliases
    ).awaitTermination()
    if Journal(spark, warehouse.silver).latest() is None:
        # No files have landed yet, so no batch ran to create the table.
        load_silver(
            spark, warehouse.bronze, warehouse.silver, run_time, aliases=aliases
        )


def refresh_incrementally(
    responses: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    aliases: DataFrame | None = None,
) -> list[str]:
    """Refresh the warehouse by parsing only new files and applying their changes to gold.

    Produces the same gold tables as `refresh` at a fraction of the cost. Returns those it replaced.
    """
    land_responses(responses, warehouse.bronze)
    catch_up_silver(responses.sparkSession, warehouse, run_time, aliases)
    return refresh_stale_gold(responses.sparkSession, warehouse, incremental=True)


def maintain_gold(
    feed: DataFrame,
    gold_path: str,
    every: str | None = None,
    tables: Sequence[str] = GOLD_TABLES,
) -> StreamingQuery:
    """Incrementally maintain gold tables from the latest record of each posting in a feed stream.

    A narrow `postings` table tracks each posting's contribution to the aggregates. When a posting
    changes, the gold job retracts its old contribution and adds the new one.
    """
    spark = feed.sparkSession
    postings_path = f"{gold_path}/postings"
    postings = Journal(spark, postings_path, MERGE_KEY)
    input_columns = get_input_columns(tables)
    feed_columns = {
        column if column in CONTENT_COLUMNS else "job_description"
        for column in input_columns
    }

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with _compare_with_stored(
            latest_per_key(batch, MERGE_KEY, FEED_ORDER), postings, FEED_ORDER
        ) as (updates, _):
            df = enrich(updates) if "job_description" in feed_columns else updates
            merge_into_silver(
                df.select(*MERGE_KEY, *FEED_ORDER, *input_columns),
                postings_path,
                append=True,
            )
        correct_gold(spark, postings_path, gold_path, tables)

    records = cast_job_fields(feed, *FEED_ORDER).select(
        *MERGE_KEY, *FEED_ORDER, *sorted(feed_columns)
    )
    return start(records, process_batch, gold_path, every)
