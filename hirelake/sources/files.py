"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession

# Paths created by this process. Only these are ever deleted.
_created: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that every process resolves it the same way."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, path: str, text: str, draft_path: str
) -> None:
    """Create a small file atomically by writing to `draft_path` and renaming it to `path`."""
    fs, temp_path = _resolve_path(spark, draft_path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = _resolve_path(spark, path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
    _created.add(path)


def create_parquet(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet, failing if the path already exists."""
    rows.write.parquet(path, mode="errorifexists")
    _created.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a file or directory only if this process created it."""
    if path in _created:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        _created.remove(path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit, failing if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _created.add(path)
