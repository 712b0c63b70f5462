"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import SettingsError
from pricewright.sources.files import TemporaryFolder
from pricewright.sources.tables import write_folder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch folder", default=None
)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir()).path
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage.

    Its contents are deleted when the application or the enclosing `short_lived_scratch` context exits.
    """
    folder = _block_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Free scratch space allocated within the context on exit, so that long-running jobs do not accumulate it."""
    folder = TemporaryFolder(spark, checkpoint_folder(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and pins partition-dependent values, so executor loss cannot change the
    result. Later passes benefit from column pruning. To keep the table beyond a `short_lived_scratch`
    context, pass a `path` obtained from `scratch_path` before entering it.
    """
    return _written(rows, path or scratch_path(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame as `materialize` does, and free its storage when the context exits."""
    folder = TemporaryFolder(rows.sparkSession, checkpoint_folder(rows.sparkSession))
    try:
        yield _written(rows, f"{folder.path}/table")
    finally:
        folder.discard()


class RollingCheckpoint:
    """A checkpoint for successive DataFrames, such as iteration states. Only the latest is retained."""

    def __init__(self, spark: SparkSession):
        self._parent = scratch_path(spark, "states")
        self._newest: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous checkpoint, and then delete the previous checkpoint."""
        previous_folder, self._newest = self._newest, TemporaryFolder(
            rows.sparkSession, self._parent
        )
        checkpoint_df = _written(rows, f"{self._newest.path}/table")
        if previous_folder:
            previous_folder.discard()
        return checkpoint_df


def _written(rows: DataFrame, path: str) -> DataFrame:
    write_folder(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[cache_key]
