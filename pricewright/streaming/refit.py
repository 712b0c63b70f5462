"""Incremental ridge regression training on a stream of labelled listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.layout import Layout
from pricewright.models import cells
from pricewright.models.evaluation import held_out
from pricewright.models.preparation import Preparation
from pricewright.models.store import ModelStore
from pricewright.models.training_set import build_design_from_cells, training_set
from pricewright.operators.vocabulary import filter_known_levels
from pricewright.regressors.linear import DEFAULT_ALPHA
from pricewright.streaming.base import StreamJob


class RidgeRefit(StreamJob):
    """Publishes a model after each micro-batch, equivalent to a single fit on all rows seen so far.

    Medians, scales and levels are frozen after the initial training, so incoming rows can be aggregated into
    cell sums without rescanning historical rows.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, alpha: float = DEFAULT_ALPHA
    ):
        super().__init__(spark, output_dir)
        self.alpha = alpha
        self.models = ModelStore(spark, f"{output_dir}/models")
        self._frozen = ModelStore(spark, f"{output_dir}/preparation")

    def initialise(self, raw_df: DataFrame, layout: Layout) -> None:
        """Train the initial model on the raw historical rows, unless a previous run already did."""
        if self.table.version() == 0:
            with training_set(raw_df, layout) as training_data:
                self._frozen.publish(training_data.preparation)
                self.table.add(
                    _compute_cell_sums(training_data.rows, training_data.preparation)
                )
        self._publish()

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        preparation = self._frozen.load_preparation()
        return _compute_cell_sums(
            filter_known_levels(
                held_out(batch_df, preparation.layout), preparation.vocabulary
            ),
            preparation,
        )

    def merge(self, cell_sums: DataFrame) -> DataFrame:
        layout = self._frozen.load_preparation().layout
        return cells.roll_up(cell_sums, layout.categorical, cells.sums_per_cell(layout))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self._publish()

    def read(self) -> DataFrame:
        """Return the live model's terms, weights and training row count."""
        row_count = F.lit(self.models.notes()["training_rows"]).cast("long")
        return (
            self.models.load()
            .terms(self.spark)
            .select("term", "weight", row_count.alias("training_rows"))
        )

    def _publish(self) -> None:
        """Fit and publish a model from the stored sums, unless the live model is already up to date."""
        version = self.table.version()
        if (
            self.models.live_version() is None
            or self.models.notes()["sums_version"] != version
        ):
            fit = build_design_from_cells(
                self.table.read(), self._frozen.load_preparation()
            ).ridge(self.alpha)
            self.models.publish(
                fit.model,
                {"sums_version": version, "training_rows": fit.rows, "mse": fit.mse},
            )


def _compute_cell_sums(parsed_df: DataFrame, preparation: Preparation) -> DataFrame:
    layout = preparation.layout
    centred_df = cells.with_centred_values(
        parsed_df, layout, lambda name: F.lit(preparation.medians[name])
    )
    return cells.aggregate_cells(centred_df, layout, layout.categorical)
