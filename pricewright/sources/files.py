"""Utilities for working with small files on any file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession

from pricewright.errors import StateError


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host, matching the decoded path in Spark's file metadata."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_recursive(spark: SparkSession, folder: str, names: str) -> list[str]:
    """Recursively list the files and folders matching the glob `names`. Only matches are fetched from the JVM."""

    def glob(pattern: str):
        file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
        return file_system.globStatus(hadoop_path) or []

    prefix, matches = folder.rstrip("/"), []
    while glob(f"{prefix}/*"):
        matches += [status.getPath().toString() for status in glob(f"{prefix}/{names}")]
        prefix += "/*"
    return matches


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise StateError(
            f"{target} was written by someone else first; run the job again"
        )


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically so that readers never see a partial write. Never overwrite an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        staging_path, hadoop_path
    ):
        raise StateError(f"{path} was written by someone else first; run the job again")


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/pricewright-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete this temporary folder and all of its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
