"""Test reports against hand-computed results on small tables.

The two training rows have years 2000 and 2002, so a year's z-score is year - 2001. Their prices are
100,000 and 150,800. With a ridge penalty of 506, the model predicts 125,400 + 100 * (year - 2001).
"""

import math
from datetime import date, datetime

import pytest

from pricewright.cars import FEED_SCHEMA, LISTING_SCHEMA, SALE_SCHEMA
from pricewright.plans.catalog import QUERIES
from tests.made_up import make_listing, write_table

BASE_PRICE = 125_400
TRAINING_ROWS = [
    make_listing(year=2000, selling_price=100_000),
    make_listing(year=2002, selling_price=150_800),
]
# The predictions are BASE_PRICE, BASE_PRICE + 100 and BASE_PRICE + 200, giving errors of -30, 10 and 50.
TEST_ROWS = [
    make_listing(year=2001 + i, selling_price=BASE_PRICE + offset)
    for i, offset in enumerate((30, 90, 150))
]
SCHEMAS = {
    "cars_train": LISTING_SCHEMA,
    "cars_test": LISTING_SCHEMA,
    "listing_feed": FEED_SCHEMA,
    "sale_reports": SALE_SCHEMA,
}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in (
            {"cars_train": TRAINING_ROWS, "cars_test": TEST_ROWS} | tables
        ).items():
            indexed_rows = (
                [row | {"row_id": i} for i, row in enumerate(rows)]
                if name.startswith("cars")
                else rows
            )
            write_table(tmp_path / f"{name}.parquet", indexed_rows, SCHEMAS.get(name))
        return sorted(
            map(tuple, QUERIES[query_name](spark, str(tmp_path)).collect()), key=str
        )

    return run_report


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def make_sales_tables(
    *sales: tuple[datetime, int, int | None]
) -> dict[str, list[dict]]:
    """Build one listing event and two identical sale reports per (timestamp, year, price), all at that timestamp."""
    ids = [
        dict.fromkeys(["event_id", "listing_id", "report_id"], i)
        for i in range(len(sales))
    ]
    timestamps = [
        dict.fromkeys(["event_time", "sold_at", "received_at"], timestamp)
        for timestamp, _, _ in sales
    ]
    rows = [
        make_listing(year=year, selling_price=price, **ids[i], **timestamps[i])
        for i, (_, year, price) in enumerate(sales)
    ]
    return {"listing_feed": rows, "sale_reports": rows * 2}


def test_segment_errors(report):
    segments = report("segment_errors")
    assert len({row[:3] for row in segments}) == 8
    assert [row[3:] for row in segments] == approx_rows(
        (3, 10, 3500 / 3, 1 - 3500 / 7200)
    ) * 8


def test_calibration_deciles(report):
    buckets = [
        (1, BASE_PRICE, 30),
        (4, BASE_PRICE + 100, 90),
        (7, BASE_PRICE + 200, 150),
    ]
    expected = [
        (decile, 1, *[prediction] * 3, BASE_PRICE + offset)
        for decile, prediction, offset in buckets
    ]
    assert report("calibration_deciles") == approx_rows(*expected)


@pytest.mark.parametrize(("errors", "margin"), [(8, None), (9, 9), (19, 18)])
def test_prediction_intervals(report, errors, margin):
    rows = [
        make_listing(year=2001, selling_price=BASE_PRICE + i * (-1) ** i if i else None)
        for i in range(errors + 1)
    ]
    bounds = (BASE_PRICE - margin, BASE_PRICE + margin) if margin else (None, None)
    assert report("prediction_intervals", cars_test=rows) == approx_rows(
        (0, BASE_PRICE, *bounds, errors)
    )


def test_explain_predictions(report):
    rows = [make_listing(year=1998, km_driven=1), make_listing(fuel="Steam")]
    assert report("explain_predictions", cars_test=rows) == approx_rows(
        (0, BASE_PRICE - 300, -300, *[0] * 8, "year")
    )


def test_numeric_drift_with_all_null_column_in_both_datasets(report):
    train_rows, test_rows = (
        [row | {"seats": None} for row in rows] for rows in (TRAINING_ROWS, TEST_ROWS)
    )
    drift = {
        row[0]: row[1:]
        for row in report("numeric_drift", cars_train=train_rows, cars_test=test_rows)
    }
    assert drift["year"] == pytest.approx((2, 3, 2001, 2002, 1, 0.5))
    assert drift["engine"] == (2, 3, 1197, 1197, 0, 0)
    assert drift["seats"] == (0, 0, None, None, 0, None)


def test_level_drift(report):
    drift = report(
        "level_drift",
        cars_test=[make_listing(fuel=fuel) for fuel in ("Petrol", "", "", "", None)],
    )
    assert drift[:2] == [
        ("fuel", "", 0, 3, 0, 0.75, True),
        ("fuel", "Petrol", 2, 1, 1, 0.25, False),
    ]


def test_daily_sale_accuracy(report):
    prices = [
        (1, BASE_PRICE - 10),
        (1, None),
        (7, BASE_PRICE + 20),
        (8, BASE_PRICE - 40),
    ]
    daily_metrics = report(
        "daily_sale_accuracy",
        **make_sales_tables(
            *[(datetime(2024, 3, day, 23), 2001, price) for day, price in prices]
        ),
    )
    assert [
        (sale_date.day, *metrics) for sale_date, *metrics in daily_metrics
    ] == approx_rows(
        (1, 2, 1, 10, 100, 100), (7, 1, 1, -20, 400, 250), (8, 1, 1, 40, 1600, 1000)
    )


def test_monthly_backtest(report):
    rows_by_month = {1: TRAINING_ROWS, 2: TEST_ROWS}
    sales = [
        (datetime(2024, month_num, 5), row["year"], row["selling_price"])
        for month_num, rows in rows_by_month.items()
        for row in rows
    ]
    ((month, *metrics),) = report("monthly_backtest", **make_sales_tables(*sales))
    assert (month, metrics) == (
        date(2024, 2, 1),
        pytest.approx([2, 3, 10, 3500 / 3, 1 - 3500 / 7200]),
    )


def test_sale_price_index(report):
    sales = [
        (datetime(2024, 3, 5), 2001, price)
        for price in (BASE_PRICE, 2 * BASE_PRICE, 6 * BASE_PRICE, None)
    ]
    ((month, *metrics),) = report("sale_price_index", **make_sales_tables(*sales))
    assert (month, metrics) == (date(2024, 3, 1), pytest.approx([3, 2, 3]))


def test_best_run_per_experiment(report):
    runs = [
        ("a", "x", 1, 0.5),
        ("c", "x", 2, 0.5),
        ("b", "x", 2, 0.5),
        ("b", "x", 2, 0.5),
        ("d", None, 3, math.nan),
    ]
    rows = [
        {
            "run_id": run_id,
            "experiment": experiment,
            "started_at": datetime(2024, 1, day),
            "r2_score": score,
        }
        | {
            "mse": 1.0,
            "commit_id": run_id.upper(),
            "params": [{"name": "alpha", "value": f"{day}.0"}],
        }
        for run_id, experiment, day, score in runs
    ]
    best_runs = report("best_run_per_experiment", training_runs=rows)
    assert best_runs == [
        ("x", 3, 3, "b", "B", 0.5, "2.0"),
        (None, 1, 0, None, None, None, None),
    ]


def test_feature_correlations(report):
    rows = [
        make_listing(year=2000 + i, selling_price=price)
        for i, price in enumerate((10, 10, 20, 80))
    ]
    stats_by_pair = {
        row[:2]: row[2:] for row in report("feature_correlations", cars_train=rows)
    }
    assert len(stats_by_pair) == 21
    assert stats_by_pair["selling_price", "year"] == pytest.approx(
        (27.5, 110 / math.sqrt(5 * 3400), 4.5 / math.sqrt(5 * 4.5))
    )
    assert stats_by_pair["engine", "year"] == (0, None, None)


def test_suspect_prices_flags_outliers_across_group_sizes(report):
    prices = {
        "pair": [100, 9],
        "three": [100, 100, 501],
        "at the limit": [20, 100, 500],
        "alone": [7],
    }
    rows = [
        make_listing(name=name, km_driven=i, selling_price=price)
        for name in prices
        for i, price in enumerate(prices[name])
    ]
    assert report("suspect_prices", cars_train=rows) == [
        (1, "pair", 2015, 9, 54.5, 2),
        (4, "three", 2015, 501, 100, 3),
    ]
