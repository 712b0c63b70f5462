"""Reports on the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import finite
from pricewright.sources.run_log import get_run_parameter


def get_best_runs(runs: DataFrame) -> DataFrame:
    """Return each experiment's total and finished run counts, and its run with the highest R-squared.

    Ties are broken by the latest start time, then the lowest run id. Duplicate records are counted once.
    """
    distinct_runs = runs.select(
        "experiment",
        "run_id",
        "commit_id",
        (F.expr("timestamp_ntz'1970-01-01'") - F.col("started_at")).alias("age"),
        finite(F.col("r2_score")).alias("r2_score"),
        get_run_parameter("alpha").alias("alpha"),
    ).distinct()
    output_cols = ["run_id", "commit_id", "r2_score", "alpha"]
    sort_key = F.when(
        F.col("r2_score").isNotNull(), F.struct(-F.col("r2_score"), "age", *output_cols)
    )
    experiments = distinct_runs.groupBy("experiment").agg(
        F.count("*").alias("runs"),
        F.count("r2_score").alias("finished_runs"),
        F.min(sort_key).alias("best"),
    )
    return experiments.select(
        "experiment", "runs", "finished_runs", *[f"best.{name}" for name in output_cols]
    )
