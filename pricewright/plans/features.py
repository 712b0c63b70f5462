"""Queries that fit and apply median imputation, standardization and one-hot encoding."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis.profile import compute_correlations
from pricewright.cars import CARS
from pricewright.functions.columns import col, cols, finite, is_numeric_type, stack
from pricewright.jobs.feature_table import FeatureTable
from pricewright.models.preparation import (
    FILLED_VALUES,
    Imputation,
    cast_numeric_features,
)
from pricewright.models.store import ModelStore
from pricewright.models.training_set import training_set
from pricewright.operators import screening, vocabulary
from pricewright.operators.medians import compute_column_medians
from pricewright.operators.moments import compute_column_moments
from pricewright.plans.shared import (
    STOCK_CATEGORIES,
    literal_count_column,
    fit_and_reload_vocabulary,
)
from pricewright.sources.scratch import scratch_path
from pricewright.sources.stored import StoredTable
from pricewright.sources.tables import read_table, create_local_table


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and reload the exact median of each numeric column in `dealer_stock`."""
    stock_df = read_table(spark, data_dir, "dealer_stock")
    columns = _get_numeric_columns(stock_df.drop(CARS.order))
    medians = compute_column_medians(
        stock_df.withColumns({name: finite(col(name)) for name in columns}), columns
    )
    row_count = stock_df.count()
    medians_df = create_local_table(
        spark,
        [
            (name, median.count, row_count - median.count, median.value)
            for name, median in medians.items()
        ],
        "column_name string, value_count bigint, missing_rows bigint, median double",
    )
    return StoredTable(spark, scratch_path(spark, "medians")).replace(medians_df).read()


def fit_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and reload the mean and scale of each numeric feature in `dealer_stock`."""
    stock_df = read_table(spark, data_dir, "dealer_stock")
    moments_df = compute_column_moments(
        stock_df, _get_numeric_columns(stock_df.drop(CARS.order, CARS.target))
    )
    return StoredTable(spark, scratch_path(spark, "moments")).replace(moments_df).read()


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the `dealer_stock` vocabulary, returning each level's frequency and one-hot index."""
    store = ModelStore(spark, scratch_path(spark, "vocabulary"))
    store.publish(
        vocabulary.fit_table_vocabulary(
            read_table(spark, data_dir, "dealer_stock"), STOCK_CATEGORIES
        )
    )
    return store.load_vocabulary().describe()


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in parseable test listings using the saved training medians."""
    store = ModelStore(spark, scratch_path(spark, "medians"))
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        store.publish(Imputation(train_set.layout, train_set.medians))
    imputed_df = store.load_imputation().fill(
        _load_parseable_test_rows(spark, data_dir)
    )
    return imputed_df.select(
        "row_id",
        *cast_numeric_features(CARS),
        F.col(FILLED_VALUES).alias("filled_values"),
    )


def standardize_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert numeric features of parseable test listings to z-scores using the saved training means and scales."""
    store = ModelStore(spark, scratch_path(spark, "moments"))
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        store.publish(train_set.preparation)
    return (
        store.load_preparation()
        .standardize(_load_parseable_test_rows(spark, data_dir))
        .select("row_id", *CARS.numeric)
    )


def one_hot_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test listing's active one-hot indicators. Listings with a null or unseen level are quarantined."""
    vocab = fit_and_reload_vocabulary(spark, data_dir)
    test_df = read_table(spark, data_dir, "cars_test")
    checks = [
        *screening.category_checks(CARS),
        *vocabulary.level_checks(CARS.categorical),
    ]
    validated_df = screening.with_validation_result(vocab.locate(test_df), checks)
    quarantine = StoredTable(spark, scratch_path(spark, "quarantine"))
    quarantine.replace(screening.refused_rows(validated_df, cols(test_df.columns)))
    indicators = {
        name: F.struct(
            vocabulary.indicator_index(vocabulary.position_of(name), vocab).alias(
                "indicator_index"
            ),
            vocabulary.term_name(F.lit(name), col(name)).alias("term"),
        )
        for name in CARS.categorical
    }
    encoded_df = (
        screening.filter_valid_rows(validated_df)
        .select("row_id", stack(indicators, "one"))
        .select("row_id", "one.*")
    )
    return encoded_df.where(F.col("indicator_index").isNotNull())


def one_hot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indexes of each dealer listing whose six categorical columns are all non-null."""
    stock_df = read_table(spark, data_dir, "dealer_stock").select(
        "row_id", *STOCK_CATEGORIES
    )
    vocab = vocabulary.fit_table_vocabulary(stock_df, STOCK_CATEGORIES)
    index_columns = [
        vocabulary.indicator_index(vocabulary.position_of(name), vocab).alias(
            f"{name}_index"
        )
        for name in STOCK_CATEGORIES
    ]
    return vocab.locate(stock_df.dropna()).select(
        "row_id", *index_columns, literal_count_column("width", vocab.width)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return its vectors as z-score columns and a one-hot bit string."""
    table = FeatureTable(spark, scratch_path(spark, "features"))
    table.write(read_table(spark, data_dir, "cars_train"))
    values = F.col("values")
    indicators = (
        F.slice(values, len(CARS.numeric) + 1, F.size(values))
        .cast("array<int>")
        .cast("array<string>")
    )
    return (
        table.read()
        .withColumn("values", vector_to_array("features"))
        .select(
            "row_id",
            "label",
            *[values[index].alias(name) for index, name in enumerate(CARS.numeric)],
            F.array_join(indicators, "").alias("indicators"),
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the price in the training set."""
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        return compute_correlations(train_set)


def _get_numeric_columns(rows: DataFrame) -> list[str]:
    return [field.name for field in rows.schema if is_numeric_type(field.dataType)]


def _load_parseable_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = screening.parse_numbers(read_table(spark, data_dir, "cars_test"), CARS)
    return screening.filter_valid_rows(
        screening.with_validation_result(parsed_df, screening.measurement_checks(CARS))
    )
