"""Utilities for reading, streaming and writing plain tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.session import CODEGEN_SETTINGS, session_defaults
from pricewright.sources import files

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 << 30
# Files moved into a watched folder keep their modification time and must be read regardless of age.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet` as a file stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", schema)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder, or from a single file."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob pattern.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=BYTES_PER_BATCH, **NO_FILE_AGE_LIMIT)
        .parquet(path)
    )


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write the rows to a folder that must not already exist. CSV output includes a header."""
    with session_defaults(rows.sparkSession, CODEGEN_SETTINGS):
        rows.write.save(
            path,
            format=file_format,
            partitionBy=list(partition_by) or None,
            header=True,
        )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
