"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to the ``file:`` scheme."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def get_path_fingerprint(
    spark: SparkSession, path: str
) -> frozenset[tuple[str, int, int]]:
    """Return (name, size, mtime) for a file or each data file in a directory; empty if none."""
    statuses = _glob_statuses(spark, path if is_file(spark, path) else f"{path}/[!_.]*")
    return frozenset(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def delete_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
