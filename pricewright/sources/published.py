"""Publish results at a fixed path for downstream consumers that do not use this library."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.errors import StateError
from pricewright.sources import files
from pricewright.sources.tables import write_folder

# Spark and most other readers skip files whose names begin with an underscore.
SCHEMA_FILE = "_schema.json"


class PublishedTable:
    """A table in the plain folder `<parent>/<name>`, which never exposes a partial result.

    Each new result is written to a sibling staging folder and then renamed into place. The previous result is
    archived under `<parent>/superseded`, because the library never deletes the output of an earlier run.
    """

    def __init__(
        self, spark: SparkSession, parent: str, name: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = f"{parent}/{name}"
        self._parent = parent
        self._name = name
        self._format = file_format

    def replace(self, df: DataFrame) -> None:
        """Replace the published result with the given DataFrame."""
        has_result = files.is_file(self.spark, f"{self.path}/{SCHEMA_FILE}")
        if not has_result and files.exists(self.spark, self.path):
            raise StateError(
                f"{self.path} exists but was not written by this job; choose another output folder"
            )
        unique_name = f"{self._name}-{uuid.uuid4().hex}"
        staging_path = f"{self._parent}/_draft-{unique_name}"
        write_folder(df, staging_path, self._format)
        metadata = {"format": self._format, "schema": df.schema.jsonValue()}
        files.write_text_atomically(
            self.spark, f"{staging_path}/{SCHEMA_FILE}", json.dumps(metadata)
        )
        if has_result:
            files.rename(
                self.spark, self.path, f"{self._parent}/superseded/{unique_name}"
            )
        files.rename(self.spark, staging_path, self.path)

    def read(self) -> DataFrame:
        """Read the published result using the schema it was written with."""
        if not files.is_file(self.spark, f"{self.path}/{SCHEMA_FILE}"):
            raise StateError(f"{self.path} holds no result")
        metadata = json.loads(files.read_text(self.spark, f"{self.path}/{SCHEMA_FILE}"))
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(self.path, metadata["format"], schema, header=True)
