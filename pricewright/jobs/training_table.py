"""A persistent, deduplicated training table that is loaded incrementally in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.cars import CARS
from pricewright.errors import SchemaError
from pricewright.functions.columns import col, cols
from pricewright.layout import Layout
from pricewright.operators.dedup import DUPLICATE_COUNT, deduplicate, anti_join
from pricewright.operators.ordering import add_row_numbers
from pricewright.sources.stored import StoredTable


class TrainingTable:
    """One row per distinct listing, with the `source` it came from and a gapless `new_row_id`."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = CARS):
        self.layout = layout
        self._table = StoredTable(spark, folder)

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self._table.read()

    def merge(self, batch_df: DataFrame, source: str) -> int:
        """Insert new listings, keeping the first price seen for each, and return the number of rows inserted.

        The merge is insert-only, atomic and idempotent.
        """
        order = self.layout.order
        target = self.layout.target
        table_exists = self._table.version() > 0
        new_df = deduplicate(batch_df, order, ignore=[target]).drop(DUPLICATE_COUNT)
        start_id = 0
        if table_exists:
            stored_df = self.read().drop("source", "new_row_id")
            mismatched_cols = sorted(
                {name for name, _ in set(stored_df.dtypes) ^ set(batch_df.dtypes)}
            )
            if mismatched_cols:
                raise SchemaError(
                    f"the batch and the stored table differ in column {', '.join(mismatched_cols)}"
                )
            keys = [name for name in stored_df.columns if name not in (order, target)]
            new_df = anti_join(new_df, stored_df, keys).select(*cols(stored_df.columns))
            start_id = stored_df.count()
        numbered_df, inserted_count = add_row_numbers(
            new_df, [col(order)], "new_row_id", start_id
        )
        if inserted_count or not table_exists:
            self._table.add(numbered_df.withColumn("source", F.lit(source)))
        return inserted_count
