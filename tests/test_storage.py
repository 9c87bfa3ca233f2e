"""Tests for versioned tables, journals and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from hirelake.sources import files
from hirelake.sources import journal as journal_module
from hirelake.sources.journal import Journal
from hirelake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_dir,
    get_checkpoint_dir,
    stored,
    materialize_and_clean_up,
)
from hirelake.sources.table import Table
from tests.support import create_df, collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "cities"))


@pytest.fixture
def journal(spark, table):
    return Journal(spark, table.path, key=["id"])


def create_cities_df(spark, *rows):
    return create_df(spark, "id int, city string", rows).coalesce(1)


def test_reading_missing_table_raises(table):
    assert table.latest() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_journal_upserts_rows_without_affecting_existing_readers(spark, journal):
    journal.add(create_cities_df(spark, (1, "Austin"), (2, "Boston")))
    snapshot_df = journal.read()
    journal.add(create_cities_df(spark, (2, None), (3, "Chicago")))
    journal.add(create_cities_df(spark, (3, "Denver")))
    assert collect_sorted(journal.read()) == [(1, "Austin"), (2, None), (3, "Denver")]
    assert collect_sorted(snapshot_df) == [(1, "Austin"), (2, "Boston")]
    assert collect_sorted(
        journal.matching(create_cities_df(spark, (3, ""), (4, "")))
    ) == [(3, "Denver")]


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    table.replace(create_cities_df(spark, (1, "Austin")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).withColumn("city", raise_error("lost").cast("string"))
        )
    table.stage(create_cities_df(spark, (1, "Boston")))
    assert collect_sorted(table.read()) == [(1, "Austin")]


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(create_cities_df(spark, (1, "Austin")))
    with pytest.raises(ValueError):
        table.append(
            create_cities_df(spark, (1, "Boston")).withColumnRenamed("city", "town")
        )


def test_journal_is_compacted_periodically(spark, journal, monkeypatch):
    monkeypatch.setattr(journal_module, "REWRITE_EVERY", 3)
    folder_counts = []
    for row in [(1, "Austin"), (2, "Boston"), (2, "Denver"), (4, None), (1, "Waco")]:
        journal.add(create_cities_df(spark, row), note=row[0])
        folder_counts.append(len(journal.latest().folders))
        assert journal.latest().notes["note"] == row[0]
    assert folder_counts == [1, 2, 3, 1, 2]
    assert collect_sorted(journal.read()) == [(1, "Waco"), (2, "Denver"), (4, None)]


def test_replace_retains_only_current_and_previous_versions(spark, table):
    table.replace(create_cities_df(spark, (0, "Austin")))
    for city_id in (1, 2, 3):
        snapshot_df = table.read()
        table.replace(create_cities_df(spark, (city_id, "Austin")))
        assert collect_sorted(snapshot_df) == [(city_id - 1, "Austin")]
    assert len(list(Path(table.path).glob("data-*"))) == 2
    assert len(list(Path(table.path).glob("version-*"))) == 2


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, table, monkeypatch
):
    table.replace(create_cities_df(spark, (0, "Austin")))
    (folder,) = table.version().folders
    monkeypatch.setattr(files, "_created", set())
    for city_id in (1, 2, 3):
        table.replace(create_cities_df(spark, (city_id, "Austin")))
    assert table.unused_folders() == [f"{table.path}/{folder}"]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert materialize(spark.range(5)).count() == 5
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert create_scratch_dir(spark, "trial").startswith(checkpoint_dir)


def test_materialize_and_clean_up_deletes_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_dirs = set(checkpoint_dir.glob("frame-*"))
    result_df = materialize_and_clean_up(
        spark, lambda: stored(stored(spark.range(9)).filter("id < 5"))
    )
    assert result_df.count() == 5
    assert len(set(checkpoint_dir.glob("frame-*")) - existing_dirs) == 1


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
