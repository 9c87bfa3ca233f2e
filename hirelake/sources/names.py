"""Spark catalog views that let any reader query stored tables by name.

Each is a permanent view over the table's current Parquet directories. A marker file in the table
directory records the view name, so any job that later writes the table can refresh the view.
"""

import uuid

from hirelake.schemas import INGESTED_AT
from hirelake.sources import files
from hirelake.sources.journal import WRITE_SEQUENCE_COLUMN
from hirelake.sources.table import Table

_VIEW_RECORD_PREFIX = "name-"


def register_view(table: Table, database: str, view_name: str) -> None:
    """Expose a table as `<database>.<view_name>` and record the view so later writes refresh it."""
    if not (database.isidentifier() and view_name.isidentifier()):
        raise ValueError(f"{database}.{view_name} is not a plain name")
    _create_or_update_view(table, database, view_name)
    marker_path = f"{table.path}/{_VIEW_RECORD_PREFIX}{database}.{view_name}"
    if not files.exists(table.spark, marker_path):
        files.create_text_atomically(
            table.spark, marker_path, "", f"{table.path}/_{uuid.uuid4().hex}"
        )


def refresh_views(table: Table) -> None:
    """Point any views registered for a table at its current version."""
    for marker_name in files.list_matching_names(
        table.spark, f"{table.path}/{_VIEW_RECORD_PREFIX}*"
    ):
        _create_or_update_view(
            table, *marker_name.removeprefix(_VIEW_RECORD_PREFIX).split(".")
        )


def _create_or_update_view(table: Table, database: str, view_name: str) -> None:
    version = table.version()
    field_names = (field["name"] for field in version.schema["fields"])
    columns = ", ".join(
        f"`{c}`" for c in field_names if c == INGESTED_AT or not c.startswith("_")
    )
    source = f"parquet.`{files.qualify_path(table.spark, table.path)}/{{{','.join(version.folders)}}}`"
    if len(version.folders) > 1 and (key := version.notes.get("key")):
        recency_rank = f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {WRITE_SEQUENCE_COLUMN} DESC)"
        source = f"(SELECT *, {recency_rank} AS _age FROM {source}) WHERE _age = 1"
    table.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # Unlike CREATE OR REPLACE, ALTER keeps the view available throughout the update.
    command = (
        "ALTER"
        if table.spark.catalog.tableExists(f"{database}.{view_name}")
        else "CREATE"
    )
    table.spark.sql(
        f"{command} VIEW {database}.{view_name} AS SELECT {columns} FROM {source}"
    )
