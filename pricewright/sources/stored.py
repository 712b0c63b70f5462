"""Tables with atomic commits, so that an interrupted job never exposes a partial write.

Spark writes each data part to a separate folder. A part becomes visible once a small numbered commit file
references it, so readers see the state either before or after a write. Nothing is overwritten or deleted.
Each folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.errors import StateError
from pricewright.sources import files
from pricewright.sources.tables import union_all, write_folder

# Number of parts in a size tier that triggers compaction into a single part in the next tier.
PARTS_PER_TIER = 8
# Without a merge function to reduce the row count, parts of at least this size do not benefit from compaction.
FINAL_PART_BYTES = 8 << 30


class CommitLog:
    """An append-only log of JSON entries in a folder, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the log is empty. Uses binary search to avoid listing a long log."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def read(self, number: int | None = None) -> dict:
        """Read the entry with the given number, defaulting to the latest."""
        number = self.last_number() if number is None else number
        if not self._has(number):
            raise StateError(
                f"{self.folder} holds no saved state" + (f" {number}" if number else "")
            )
        try:
            return json.loads(files.read_text(self.spark, self._path(number)))
        except ValueError as error:
            raise StateError(f"{self._path(number)} is incomplete") from error

    def append(self, entry: dict, after: int | None = None) -> int:
        """Append an entry and return its number. If `after` is given, fail if that entry is no longer the latest."""
        number = (self.last_number() if after is None else after) + 1
        files.write_text_atomically(self.spark, self._path(number), json.dumps(entry))
        return number

    def _has(self, number: int) -> bool:
        return files.is_file(self.spark, self._path(number))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"


class StoredTable:
    """A versioned table that supports full replacement and incremental appends.

    `merge` combines rows from multiple parts, for example by summing counts or keeping the latest row per key.
    It must preserve the schema and give the same result regardless of how the parts are grouped. Appending a part
    then acts as an upsert whose cost scales with the part rather than the table. Each part is partitioned into
    subfolders by the `partition_by` columns, so filters on them benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self._merge = merge
        self._partition_by = partition_by
        self._log = CommitLog(spark, f"{folder}/_commits")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._log.last_number()

    def read(self, merged: bool = True, version: int | None = None) -> DataFrame:
        """Read the latest or given version. If `merged` is false, return the rows of all parts without merging."""
        entry = self._log.read(version)
        return self._read_parts(entry, entry["parts"], merged)

    def paths(self) -> list[str]:
        """Return the data folders of the current version. All other data folders in the table are superseded."""
        return [f"{self.folder}/{part['name']}" for part in self._log.read()["parts"]]

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit, or an empty dict if there are no commits."""
        version = self.version()
        return self._log.read(version)["notes"] if version else {}

    def replace(self, rows: DataFrame, notes: dict | None = None) -> StoredTable:
        """Replace the table's contents with the given rows."""
        version = self.version()
        self._log.append(
            self._entry(rows, [self._write_part(rows, tier=0)], notes or {}),
            after=version,
        )
        return self

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        last_batch_id = self.notes().get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def add(self, rows: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Append rows that are already merged among themselves. Replayed micro-batches are skipped."""
        if batch_id is not None and self.has_batch(batch_id):
            return self
        version = self.version()
        parts = [
            *(self._log.read(version)["parts"] if version else []),
            self._write_part(rows, tier=0),
        ]
        self._log.append(
            self._compacted(self._entry(rows, parts, {"batch_id": batch_id})),
            after=version,
        )
        return self

    def _compacted(self, entry: dict) -> dict:
        """Compact the latest part's size tier into one part once it is full, to limit the folders opened per read."""
        tier = entry["parts"][-1]["tier"]
        tier_parts = [part for part in entry["parts"] if part["tier"] == tier]
        if tier is None or len(tier_parts) < PARTS_PER_TIER:
            return entry
        compacted_part = self._write_part(
            self._read_parts(entry, tier_parts, merged=True), tier + 1
        )
        return self._compacted(
            entry
            | {
                "parts": [
                    *(part for part in entry["parts"] if part not in tier_parts),
                    compacted_part,
                ]
            }
        )

    def _entry(self, rows: DataFrame, parts: list[dict], notes: dict) -> dict:
        return {"schema": rows.schema.jsonValue(), "parts": parts, "notes": notes}

    def _write_part(self, rows: DataFrame, tier: int) -> dict:
        part_name = f"data-{uuid.uuid4().hex}"
        output_df = (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )
        write_folder(
            output_df, f"{self.folder}/{part_name}", partition_by=self._partition_by
        )
        is_final = (
            self._merge is None
            and files.size_bytes(self.spark, f"{self.folder}/{part_name}")
            >= FINAL_PART_BYTES
        )
        return {"name": part_name, "tier": None if is_final else tier}

    def _read_parts(self, entry: dict, parts: list[dict], merged: bool) -> DataFrame:
        paths = [f"{self.folder}/{part['name']}" for part in parts]
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        df = (
            union_all(map(reader.parquet, paths))
            if self._partition_by
            else reader.parquet(*paths)
        )
        return self._merge(df) if merged and self._merge and len(parts) > 1 else df
