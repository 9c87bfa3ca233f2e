"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hirelake.session import with_defaults
from hirelake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a small cached DataFrame keeps all its shuffle partitions and writes a file for each.
_COALESCE_CACHES = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Scratch directories created so far in the innermost `temporary_scratch` block.
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hirelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, path)
    _temporary_paths.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits."""
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            files.remove_if_owned(spark, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for reused or iterative results."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use this when Spark badly underestimates its size.

    A checkpoint preserves the size estimate, which could lead Spark to broadcast the DataFrame.
    """
    return materialize_and_clean_up(frame.sparkSession, lambda: frame)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` as Parquet and delete its intermediate scratch data."""
    path = f"{create_scratch_dir(spark, 'frame')}/rows"
    with temporary_scratch(spark):
        frame = compute()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within the block, so Spark plans joins using its actual size.

    Lineage is preserved, so partitions can be recomputed after executor loss.
    """
    with with_defaults(frame.sparkSession, _COALESCE_CACHES):
        frame.persist()
    try:
        frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def create_small_df(
    spark: SparkSession, schema: str, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from small local data (e.g. coefficients), using Arrow to avoid Python workers."""
    struct_type = DataType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(struct_type)), struct_type
    )
