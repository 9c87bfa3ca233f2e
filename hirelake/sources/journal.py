"""A merge-on-read table for streaming jobs that avoids a full rewrite on every micro-batch."""

from collections.abc import Sequence
from dataclasses import replace as changed

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from hirelake.operators.keyed import merge, semi_join_batch
from hirelake.operators.picking import picked
from hirelake.sources.table import StagedWrite, Table, Version

# A regular data column that holds the sequence number of each write.
WRITE_SEQUENCE_COLUMN = "_write"

# Number of appends between compactions, which rewrite the table with only its current rows.
REWRITE_EVERY = 64


class Journal:
    """An append-based table in which the latest batch for each `key` supersedes earlier rows.

    Without a key, all rows are kept. Only writers need to specify the key, which must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.table = Table(spark, path)
        self.key = list(key)

    def latest(self) -> Version | None:
        """Return the current version, or None if the table does not exist."""
        return self.table.latest()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current rows. This is a plain scan if nothing was appended since the last rewrite."""
        version = version or self.table.version()
        key, (base_dir, *delta_dirs) = version.notes["key"], version.folders
        if not key or not delta_dirs:
            return self.table.read(version).drop(WRITE_SEQUENCE_COLUMN)
        base_df, delta_df = (
            self.table.read(changed(version, folders=dirs))
            for dirs in ([base_dir], delta_dirs)
        )
        return merge(
            base_df.drop(WRITE_SEQUENCE_COLUMN), _get_latest_records(delta_df, key), key
        )

    def matching(self, batch: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the current rows that match the batch on the key, or on the key subset `on`."""
        return _get_latest_records(
            semi_join_batch(self.table.read(), batch, on or self.key), self.key
        )

    def displaced_by(self, batch: DataFrame) -> DataFrame:
        """Like `matching`, but for any batch size. Shuffles only keys, at the cost of extra jobs."""
        return self._joined(batch, "left_semi")

    def untouched_by(self, batch: DataFrame) -> DataFrame:
        """Return the current rows whose key is not in the batch. Only keys are shuffled."""
        return self._joined(batch, "left_anti")

    def add(self, rows: DataFrame, **notes) -> None:
        """Append a batch, creating the table if it does not exist."""
        self.commit(self.stage(rows), replace=False, **notes)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Tag rows with the next write sequence number and stage them with `Table.stage`."""
        version = self.latest()
        return self.table.stage(
            rows.withColumn(
                WRITE_SEQUENCE_COLUMN, lit(version.number if version else 0)
            )
        )

    def commit(self, staged: StagedWrite, replace: bool, **notes) -> None:
        """Commit a staged write with `Table.commit`, then compact the table if needed."""
        self.table.commit(staged, replace, **notes, key=self.key)
        if not replace and len(self.table.version().folders) > REWRITE_EVERY:
            self.commit(self.stage(self.read()), replace=True, **notes)

    def _joined(self, batch: DataFrame, how: str) -> DataFrame:
        version = self.table.version()

        def filter_by_batch_keys(rows: DataFrame) -> DataFrame:
            joined = rows.join(batch.select(*self.key), self.key, how)
            return (
                _get_latest_records(joined, self.key)
                if len(version.folders) > 1
                else joined
            )

        return picked(self.table.read(version), filter_by_batch_keys).drop(
            WRITE_SEQUENCE_COLUMN
        )


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    recency_rank = rank().over(
        Window.partitionBy(*key).orderBy(desc(WRITE_SEQUENCE_COLUMN))
    )
    return (
        rows.withColumn("_age", recency_rank)
        .filter(col("_age") == 1)
        .drop(WRITE_SEQUENCE_COLUMN, "_age")
    )
