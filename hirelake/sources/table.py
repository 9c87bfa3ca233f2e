"""A versioned Parquet table with atomic commits, so readers never see a partial write.

Plain Parquet cannot be overwritten while it is being read. Each write therefore goes to a new
directory, and a small versioned manifest lists the directories that make up the table:

    <path>/data-3f9c.../part-*.parquet
    <path>/version-00000002.json

Only one writer at a time is supported. Replaced data is retained for in-flight readers until the
next overwrite, then deleted by the process that wrote it. Earlier runs' data needs manual cleanup.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.sources import files


@dataclass(frozen=True)
class Version:
    """A table manifest: active `folders`, the ones they `replaced`, and commit metadata (`notes`)."""

    number: int
    folders: list[str]
    replaced: list[str]
    schema: dict
    notes: dict


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    folder: str
    rows: DataFrame


class Table:
    """A versioned Parquet table stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Version | None:
        """Return the current version, or None if the table does not exist."""
        name = files.find_last_matching_name(self.spark, f"{self.path}/version-*.json")
        return name and Version(
            **json.loads(files.read_text(self.spark, f"{self.path}/{name}"))
        )

    def version(self) -> Version:
        """Return the current version, raising FileNotFoundError if the table does not exist."""
        latest_version = self.latest()
        if latest_version is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return latest_version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current version, or a recently resolved `version`, as a plain Parquet scan."""
        version = version or self.version()
        return self._scan(StructType.fromJson(version.schema), *version.folders)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with `rows`."""
        self.commit(self.stage(rows), replace=True, **notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append `rows`, creating the table if it does not exist."""
        self.commit(self.stage(rows), replace=False, **notes)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write `rows` without committing, so they can be inspected before readers see them."""
        folder = f"data-{uuid.uuid4().hex}"
        files.create_parquet(rows, f"{self.path}/{folder}")
        return StagedWrite(folder, self._scan(rows.schema, folder))

    def discard(self, staged: StagedWrite) -> None:
        """Delete a staged write that will not be committed."""
        files.remove_if_owned(self.spark, f"{self.path}/{staged.folder}")

    def commit(self, staged: StagedWrite, replace: bool, **notes) -> None:
        """Commit a staged write, overwriting the table if `replace` is set and appending if not."""
        schema = staged.rows.schema
        previous = self.latest() or Version(0, [], [], schema.jsonValue(), {})
        existing_schema = StructType.fromJson(previous.schema).simpleString()
        if replace:
            folders = [staged.folder]
            replaced = previous.folders
            expired = previous.replaced
        elif schema.simpleString() == existing_schema:
            folders = [*previous.folders, staged.folder]
            replaced = previous.replaced
            expired = []
        else:
            raise ValueError(
                f"{self.path} has the columns {existing_schema}, not {schema.simpleString()}"
            )

        version = Version(
            previous.number + 1, folders, replaced, schema.jsonValue(), notes
        )
        manifest = json.dumps(asdict(version))
        temp_path = f"{self.path}/{staged.folder}/_version.json"
        files.create_text_atomically(
            self.spark,
            f"{self.path}/{_get_version_filename(version.number)}",
            manifest,
            temp_path,
        )
        for name in (*expired, _get_version_filename(version.number - 2)):
            files.remove_if_owned(self.spark, f"{self.path}/{name}")

    def unused_folders(self) -> list[str]:
        """List orphaned directories from earlier runs. Safe to delete while no job is running."""
        version = self.version()
        names = files.list_matching_names(self.spark, f"{self.path}/data-*")
        return [
            f"{self.path}/{n}"
            for n in names
            if n not in version.folders + version.replaced
        ]

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


def _get_version_filename(number: int) -> str:
    return f"version-{number:08d}.json"
