"""Gold job: publish the three aggregate tables from silver, in full or incrementally.

Each gold table records the silver content ID it was built from. This lets a run determine from
stored state alone which tables are stale and which changes still need to be applied.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.changes import ChangeLog
from hirelake.jobs.silver import get_content_id
from hirelake.operators.totals import SIGN, apply_deltas
from hirelake.parallel import run_concurrently
from hirelake.plans import gold
from hirelake.schemas import MIN_YEARS_COLUMN
from hirelake.sources.journal import Journal
from hirelake.sources.names import refresh_views
from hirelake.sources.table import Table, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldTableSpec:
    """Definition of a gold table: per-key totals over silver and an optional final transform."""

    inputs: tuple[str, ...]
    totals: Callable[[DataFrame, Sequence[str]], DataFrame]
    keys: tuple[str, ...]
    count: str = "posting_count"
    finish: Callable[[DataFrame], DataFrame] | None = None


GOLD_TABLE_SPECS = {
    "skill_demand": GoldTableSpec(("skills",), gold.skill_demand, ("skill",)),
    "experience_requirements": GoldTableSpec(
        (MIN_YEARS_COLUMN,),
        gold.experience_requirements,
        ("experience_range",),
        count="count",
    ),
    "location_salary_trend": GoldTableSpec(
        gold.LOCATION_INPUTS,
        gold.location_totals,
        ("state", "city"),
        finish=gold.location_averages,
    ),
}
GOLD_TABLES = tuple(GOLD_TABLE_SPECS)


def get_input_columns(tables: Iterable[str]) -> list[str]:
    """Return the silver columns required by the given gold tables."""
    return [column for name in tables for column in GOLD_TABLE_SPECS[name].inputs]


def read_gold_table(spark: SparkSession, gold_path: str, name: str) -> DataFrame:
    """Read a published gold table by name."""
    return Table(spark, f"{gold_path}/{name}").read()


def read_gold(spark: SparkSession, gold_path: str) -> gold.GoldTables:
    """Read all three published gold tables."""
    return gold.GoldTables(
        **{name: read_gold_table(spark, gold_path, name) for name in GOLD_TABLES}
    )


def find_stale_tables(
    spark: SparkSession, silver_path: str, gold_path: str
) -> list[str]:
    """List the gold tables that are missing or do not match the current silver content ID."""
    content_id = get_content_id(Table(spark, silver_path).version())
    latest_versions = {
        name: Table(spark, f"{gold_path}/{name}").latest() for name in GOLD_TABLES
    }
    return [
        name
        for name, version in latest_versions.items()
        if version is None or version.notes.get("silver_content") != content_id
    ]


def publish_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    tables: Iterable[str] = GOLD_TABLES,
) -> None:
    """Rebuild the given gold tables, all from the same silver version."""
    silver = Journal(spark, silver_path)
    silver_version = silver.table.version()
    totals = {
        name: GOLD_TABLE_SPECS[name].totals(silver.read(silver_version), [])
        for name in tables
    }
    _write_gold_tables(spark, gold_path, totals, silver_version)


def correct_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    tables: Iterable[str] = GOLD_TABLES,
) -> None:
    """Incrementally update gold from the postings inserted or modified since the last publish.

    The result matches `publish_gold`. A table is fully rebuilt if the change log does not go back
    far enough.
    """
    silver = Journal(spark, silver_path)
    change_log = ChangeLog(spark, silver_path)
    silver_version = silver.table.version()

    def compute_totals(name: str) -> DataFrame:
        spec = GOLD_TABLE_SPECS[name]
        totals_table = _get_totals_table(spark, gold_path, name)
        latest = totals_table.latest()
        changes_df = change_log.between(
            latest and latest.notes["silver_content"], get_content_id(silver_version)
        )
        if changes_df is None:
            return spec.totals(silver.read(silver_version), [])
        deltas_df = spec.totals(changes_df, [SIGN])
        return apply_deltas(totals_table.read(latest), deltas_df, spec.keys, spec.count)

    _write_gold_tables(
        spark,
        gold_path,
        {name: compute_totals(name) for name in tables},
        silver_version,
    )


def _write_gold_tables(
    spark: SparkSession,
    gold_path: str,
    totals: Mapping[str, DataFrame],
    silver_version: Version,
) -> None:
    """Overwrite each gold table from its totals for the given silver version."""
    metadata = {"silver_content": get_content_id(silver_version)}

    def write_table(name: str) -> None:
        totals_table = _get_totals_table(spark, gold_path, name)
        gold_table = Table(spark, f"{gold_path}/{name}")
        totals_table.replace(totals[name], **metadata)
        if finalize := GOLD_TABLE_SPECS[name].finish:
            gold_table.replace(finalize(totals_table.read()), **metadata)
        refresh_views(gold_table)
        log.info(
            "%s/%s: published from silver version %d",
            gold_path,
            name,
            silver_version.number,
        )

    run_concurrently(spark, *(partial(write_table, name) for name in totals))


def _get_totals_table(spark: SparkSession, gold_path: str, name: str) -> Table:
    # Rounded averages cannot be updated incrementally, so exact sums go in a separate table.
    suffix = "_totals" if GOLD_TABLE_SPECS[name].finish else ""
    return Table(spark, f"{gold_path}/{name}{suffix}")
