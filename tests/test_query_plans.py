"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from pricewright.analysis import accuracy, pricing
from pricewright.operators.dedup import anti_join
from pricewright.plans import cleaning, training
from pricewright.plans.shared import train_and_reload_price_model
from pricewright.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_and_reload_price_model(spark, sample_dir)


@pytest.fixture
def listings(spark, sample_dir):
    return read_table(spark, sample_dir, "cars_test")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_runs_in_single_stage_and_prunes_unused_columns(
    model, listings, plan_of
):
    plan = plan_of(model.score(listings).select("row_id", "prediction", "reason"))
    assert set(extract_operators(plan)) <= {"Scan", "ColumnarToRow", "Project"}
    assert not re.search(r"ReadSchema:.*(name|torque|selling_price)", plan)
    assert "from_json" not in plan


def test_scoring_uses_single_codegen_stage_within_jit_method_size_limit(
    model, listings, plan_of
):
    (max_method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(model.score(listings), "codegen")
    )
    assert int(max_method_size) < 8000


def test_filtering_on_validation_result_parses_each_measurement_once(
    model, listings, plan_of
):
    plan = plan_of(accuracy.compute_prediction_errors(listings, model))
    assert plan.count("[eE]") == 3
    assert "PushedFilters: [IsNotNull(selling_price)]" in plan


def test_dedup_partially_aggregates_before_single_shuffle(spark, sample_dir, plan_of):
    operators = [
        op
        for op in extract_operators(plan_of(cleaning.dedup_exact(spark, sample_dir)))
        if op != "Project"
    ]
    assert operators == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "AdaptiveSparkPlan",
    ]


def test_anti_join_broadcasts_small_batch_to_prefilter_stored_table(
    spark, sample_dir, listings, plan_of
):
    plan = plan_of(
        anti_join(
            listings, read_table(spark, sample_dir, "cars_train"), ["name", "year"]
        )
    )
    assert "BroadcastHashJoin LeftSemi" in plan


def test_top_n_limit_is_applied_before_shuffle(model, listings, plan_of):
    operators = extract_operators(
        plan_of(pricing.find_most_underpriced(listings, model, "name", 3))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_jobs_unpersist_cached_dataframes(spark, sample_dir):
    training.score_listings(spark, sample_dir).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
