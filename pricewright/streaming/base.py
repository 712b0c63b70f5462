"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.columns import cols
from pricewright.models.model import Model
from pricewright.session import session_defaults
from pricewright.sources.scratch import short_lived_scratch
from pricewright.sources.stored import StoredTable

# Maximum number of tasks across which the duplicates of a single event are distributed.
SALT_BUCKETS = 1024

# State grows with the stream, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that incrementally update a stored table from a stream.

    Each micro-batch is reduced to a partial result and committed under its batch ID, which makes replays
    idempotent. `merge` combines partial results in any order, so rows may arrive arbitrarily late.
    The table and the streaming checkpoint must stay in sync and are stored in the same folder.
    """

    merge: Callable[[DataFrame], DataFrame] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/table", self.merge)

    @abstractmethod
    def contribution(self, batch_df: DataFrame) -> DataFrame:
        """Compute the rows that a micro-batch adds to the table."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Poll at `trigger_interval` if given; otherwise process available data and stop."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._process_and_tidy)
            .trigger(**trigger)
        )
        with session_defaults(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        if self.table.version() == 0:
            # No data has arrived yet. Commit an empty batch to initialize the table schema.
            self.commit(
                self.spark.createDataFrame([], self.prepare(stream_df).schema),
                batch_id=-1,
            )
        return self.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless it was already committed before a restart."""
        if self.table.has_batch(batch_id):
            # Streaming state advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.commit(batch_df, batch_id)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a new micro-batch. Jobs with additional tables must write those first."""
        self.table.add(self.contribution(batch_df), batch_id)

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.process(batch_df, batch_id)


class EventJob(StreamJob):
    """A job that applies a model to each event once; see `deduplicate_events` for `forget_after`."""

    columns: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        forget_after: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.forget_after = forget_after

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_columns = cols(
            ["event_id", *self.columns, *self.model.preparation.layout.features]
        )
        return deduplicate_events(stream_df, required_columns, self.forget_after)


def deduplicate_events(
    stream_df: DataFrame,
    columns: Sequence[Column],
    forget_after: timedelta | None = None,
) -> DataFrame:
    """Select the given columns and deduplicate the stream by `event_id`.

    By default, Spark's state store retains every ID. `forget_after` sets a watermark that evicts IDs that long
    after their `received_at`, which bounds the state but drops deliveries that arrive behind the watermark.
    """
    # Streaming dropDuplicates has no partial aggregation, so all duplicates of a hot key would go to one task.
    # Salt the first pass with the input partition ID to spread them across tasks.
    salt = F.spark_partition_id() % SALT_BUCKETS
    events_df = stream_df.select(
        *columns,
        F.col("received_at").cast("timestamp").alias("_received"),
        salt.alias("_lane"),
    )
    if forget_after is not None:
        events_df = events_df.withWatermark(
            "_received", f"{int(forget_after.total_seconds())} seconds"
        )
    for keys in (["event_id", "_lane"], ["event_id"]):
        events_df = (
            events_df.dropDuplicates(keys)
            if forget_after is None
            else events_df.dropDuplicatesWithinWatermark(keys)
        )
    return events_df.drop("_received", "_lane")
