"""Tests that texts reach Python tasks in size-limited Arrow batches without truncation or data loss."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from pricewright.llm import arrays, tables

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_chosen_size(spark) -> Iterator[None]:
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_limits_batch_size_without_data_loss(spark):
    @arrays.releasing_memory
    def compute_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    text_bytes = tables.ARROW_BATCH_BYTES // 2
    texts_df = spark.range(10, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), text_bytes).alias("text")
    )
    tables.limit_arrow_batch_size(spark)
    batch_sizes = [
        row.bytes
        for row in texts_df.mapInArrow(compute_batch_sizes, "bytes long").collect()
    ]
    assert sum(batch_sizes) == 10 * text_bytes
    assert max(batch_sizes) <= tables.ARROW_BATCH_BYTES + text_bytes


def test_preserves_user_configured_batch_size(spark):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "12345")
    tables.limit_arrow_batch_size(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
