"""Model-fitting helpers and constants shared across queries."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pricewright.cars import CARS
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.training import train
from pricewright.models.model import LinearModel
from pricewright.models.store import ModelStore
from pricewright.operators.screening import parse_and_validate, filter_valid_rows
from pricewright.operators.vocabulary import Vocabulary, fit_vocabulary
from pricewright.sources.scratch import scratch_path
from pricewright.sources.tables import read_table

# Experiment name and commit tag used to log runs of the standard price model.
EXPERIMENT = "Ridge best params"
COMMIT = "abc123"

# Categorical columns of a dealer listing, in feature order.
STOCK_CATEGORIES = (*CARS.categorical, "dealer", "town", "colour")


def train_and_reload_price_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the standard ridge model on `cars_train`, then save and reload it."""
    state_dir = scratch_path(spark, "state")
    train(read_table(spark, data_dir, "cars_train"), state_dir, on_refusal="skip")
    return StateFolder(spark, state_dir).models.load()


def fit_and_reload_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Fit, save and reload only the standard model's vocabulary.

    Deduplication is unnecessary because duplicates have the same category levels and validation errors.
    """
    train_df = read_table(spark, data_dir, "cars_train")
    CARS.check_features(train_df.schema)
    store = ModelStore(spark, scratch_path(spark, "levels"))
    store.publish(
        fit_vocabulary(
            filter_valid_rows(parse_and_validate(train_df, CARS)), CARS.categorical
        )
    )
    return store.load_vocabulary()


def literal_count_column(name: str, count: int) -> Column:
    """Return `count` as a literal long column with the given name."""
    return F.lit(count).cast("long").alias(name)
