"""CLI with one subcommand per job, so that a scheduler can run each stage as its own task.

Jobs print their report as a single line of JSON.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.jobs.backfill import backfill_skills
from hirelake.jobs.gold import GOLD_TABLES, publish_gold, read_gold
from hirelake.jobs.ingest import check_documents, land_responses
from hirelake.jobs.refresh import Warehouse, refresh_stale_gold, refresh, unused_folders
from hirelake.jobs.reports import REPORTS, publish_report
from hirelake.jobs.silver import load_silver, read_silver
from hirelake.jobs.validation import validate_records
from hirelake.jobs.views import register_in_catalog, register_views
from hirelake.plans.dashboard import DEFAULT_TOP_N, MAX_TOP_N, build_snapshot
from hirelake.queries.catalog import QUERIES
from hirelake.session import build_session
from hirelake.sources.bronze import BronzeLayout, stream_bronze
from hirelake.streaming import alerts, windows
from hirelake.streaming.feed import stream_feed
from hirelake.streaming.warehouse import (
    maintain_gold,
    maintain_silver,
    refresh_incrementally,
)

Arguments = argparse.Namespace

# Limits console output only. With --output, the full result is written.
MAX_DISPLAY_ROWS = 200

FEED_JOBS = {
    "gold": maintain_gold,
    "new-postings": alerts.announce_new_postings,
    "high-pay": alerts.alert_on_high_pay,
    "reposts": alerts.find_reposts,
    "lateness": windows.watch_lateness,
    "sliding-demand": windows.count_sliding_demand,
    "spells": windows.track_listing_spells,
}

OPTIONS = {
    "job": {"choices": FEED_JOBS},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "see the command 'list'"},
    "reports": {
        "choices": REPORTS,
        "nargs": "+",
        "metavar": "NAME",
        "help": ", ".join(REPORTS),
    },
    "statement": {"help": "Spark SQL on job_postings and the gold tables"},
    "--warehouse": {"type": Warehouse.under, "help": "folder of all layers"},
    "--responses": {"help": "Parquet table of fetched responses"},
    "--feed": {"help": "folder of Parquet files with feed records"},
    "--data": {"help": "folder that holds the input tables"},
    "--to": {"help": "folder for the job's tables"},
    "--database": {"help": "database in Spark's catalog"},
    "--documents": {
        "help": "folder with one JSON document per file, to read in place of bronze"
    },
    "--aliases": {"help": "Parquet table with a skill dictionary of your own"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "stamp for loaded rows (default: now)",
    },
    "--incremental": {
        "action": "store_true",
        "help": "process only what is new or changed",
    },
    "--force": {
        "action": "store_true",
        "help": "rebuild gold even if it is up to date",
    },
    "--every": {
        "help": "keep running at an interval like '5 minutes' (default: stop when done)"
    },
    "--files-per-batch": {"type": int},
    "--top-n": {"type": int, "default": DEFAULT_TOP_N},
    "--state": {"action": "append", "help": "show only this state; may be repeated"},
    "--output": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
}


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.API_RESPONSES_SCHEMA).parquet(args.responses)


def _read_aliases(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        spark.read.schema(schemas.SKILL_ALIASES_SCHEMA).parquet(args.aliases)
        if args.aliases
        else None
    )


def _get_bronze_source(args: Arguments) -> tuple[str, BronzeLayout]:
    if args.documents:
        return args.documents, BronzeLayout.JSON
    return args.warehouse.bronze, BronzeLayout.PARQUET


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def run_ingest(spark: SparkSession, args: Arguments) -> dict:
    """Ingest successful API responses into bronze."""
    return asdict(land_responses(_read_responses(spark, args), args.warehouse.bronze))


def run_check(spark: SparkSession, args: Arguments) -> dict:
    """Count bronze documents by outcome and quarantine the corrupt ones."""
    path, layout = _get_bronze_source(args)
    return dict(
        check_documents(spark, path, args.to, layout)
        .groupBy("outcome")
        .count()
        .collect()
    )


def run_silver(spark: SparkSession, args: Arguments) -> dict:
    """Merge all bronze data into silver."""
    path, layout = _get_bronze_source(args)
    aliases_df = _read_aliases(spark, args)
    report = load_silver(
        spark, path, args.warehouse.silver, args.run_time, layout, aliases_df
    )
    return {**asdict(report), "content_changed": report.content_changed}


def run_gold(spark: SparkSession, args: Arguments) -> dict:
    """Refresh stale gold tables from silver."""
    if args.force:
        publish_gold(spark, args.warehouse.silver, args.warehouse.gold)
        return {"published": GOLD_TABLES}
    return {"published": refresh_stale_gold(spark, args.warehouse, args.incremental)}


def run_refresh(spark: SparkSession, args: Arguments) -> dict:
    """Run the ingest, silver and gold jobs in order."""
    inputs = (
        _read_responses(spark, args),
        args.warehouse,
        args.run_time,
        _read_aliases(spark, args),
    )
    if args.incremental:
        return {"published": refresh_incrementally(*inputs)}
    return asdict(refresh(*inputs))


def run_backfill(spark: SparkSession, args: Arguments) -> dict:
    """Backfill existing postings with skills from a custom dictionary."""
    return {
        "updated": backfill_skills(_read_aliases(spark, args), args.warehouse).count()
    }


def run_validate(spark: SparkSession, args: Arguments) -> dict:
    """Split feed records into accepted and quarantined sets, and count validation failures."""
    feed_df = spark.read.schema(schemas.POSTING_FEED_SCHEMA).parquet(args.feed)
    return validate_records(feed_df, args.to).counts


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard panels from gold, or print the top rows of each."""
    snapshot_df = build_snapshot(
        read_gold(spark, args.warehouse.gold), args.top_n, args.state
    )
    if not args.output:
        snapshot_df = snapshot_df.filter(snapshot_df.position <= MAX_TOP_N)
    _write_or_show(
        snapshot_df.orderBy(snapshot_df.panel != "kpi", "panel", "position"), args
    )


def run_report(spark: SparkSession, args: Arguments) -> dict:
    """Build reports or models from silver and publish them as tables."""
    published = [
        publish_report(spark, args.warehouse.silver, args.to, name)
        for name in args.reports
    ]
    return {"published": [table for tables in published for table in tables]}


def run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run ad hoc SQL against silver and gold."""
    register_views(spark, args.warehouse)
    _write_or_show(spark.sql(args.statement), args)


def run_catalog(spark: SparkSession, args: Arguments) -> dict:
    """Register silver and gold in the Spark catalog. Later jobs keep the entries up to date."""
    return {"names": register_in_catalog(spark, args.warehouse, args.database)}


def run_unused(spark: SparkSession, args: Arguments) -> dict:
    """List orphaned directories from previous runs without deleting them."""
    return {"unused": unused_folders(spark, args.warehouse)}


def run_stream_bronze(spark: SparkSession, args: Arguments) -> None:
    """Merge bronze files added since the last run into silver."""
    documents_df = stream_bronze(spark, *_get_bronze_source(args), args.files_per_batch)
    aliases_df = _read_aliases(spark, args)
    maintain_silver(
        documents_df, args.warehouse.silver, args.every, None, aliases_df
    ).awaitTermination()


def run_stream_feed(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on feed files added since its last run."""
    if args.job in ("new-postings", "high-pay") and not args.warehouse:
        raise SystemExit(
            f"{args.job} compares the feed with stored tables, and needs --warehouse"
        )
    inputs = {}
    if args.job == "new-postings":
        inputs["stored"] = read_silver(spark, args.warehouse.silver)
    elif args.job == "high-pay":
        inputs["locations"] = read_gold(
            spark, args.warehouse.gold
        ).location_salary_trend
    feed_df = stream_feed(spark, args.feed, args.files_per_batch)
    FEED_JOBS[args.job](feed_df, args.to, every=args.every, **inputs).awaitTermination()


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(QUERIES[args.name].run(spark, args.data), args)


# Handler and options for each subcommand. Bracketed options are optional.
COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], dict | None], str]] = {
    "ingest": (run_ingest, "--warehouse --responses"),
    "check": (run_check, "--warehouse --to [--documents]"),
    "silver": (run_silver, "--warehouse [--documents] [--aliases] [--run-time]"),
    "gold": (run_gold, "--warehouse [--incremental] [--force]"),
    "refresh": (
        run_refresh,
        "--warehouse --responses [--aliases] [--run-time] [--incremental]",
    ),
    "backfill": (run_backfill, "--warehouse --aliases"),
    "validate": (run_validate, "--feed --to"),
    "dashboard": (run_dashboard, "--warehouse [--top-n] [--state] [--output]"),
    "report": (run_report, "reports --warehouse --to"),
    "sql": (run_sql, "statement --warehouse [--output]"),
    "catalog": (run_catalog, "--warehouse --database"),
    "unused": (run_unused, "--warehouse"),
    "stream-bronze": (
        run_stream_bronze,
        "--warehouse [--documents] [--aliases] [--every] [--files-per-batch]",
    ),
    "stream-feed": (
        run_stream_feed,
        "job --feed --to [--warehouse] [--every] [--files-per-batch]",
    ),
    "query": (run_query, "name --data [--output]"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            flag = option.strip("[]")
            required_kwargs = {"required": True} if option.startswith("--") else {}
            subparser.add_argument(flag, **OPTIONS[flag], **required_kwargs)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    report = args.run(SparkSession.getActiveSession() or build_session(), args)
    if report is not None:
        print(json.dumps(report))
