"""Synthetic listings, feeds and exports for tests. Invalid values and corrupted text are intentional."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.cars import CAR_COLUMNS, FEED_SCHEMA, LISTING_SCHEMA, SALE_SCHEMA

_DEALERS = ["large"] * 7 + ["a", "a", "b", "no seats", "no fuel", "", None]
_EDGE_CASE_VALUES = {
    "name": [None, "", 'The "Best", really', "Zoë ", "x" * 3000],
    "year": [None, 0],
    "selling_price": [None, None, 0, 1, 40_000_000],
    "km_driven": [None, 0, -5],
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    "fuel": [None, "diesel", "", "Ａ", "\U00020b9f"],
    "transmission": [None, "a.b`c"],
    "owner": [None, "FIRST"],
    "mileage": [
        None,
        "12 mpg",
        "12 kg",
        " kmpl",
        "1e1km/kg",
        "\t19. kmpl",
        "1e999 kmpl",
    ],
    "engine": [None, "1248CC", "1,248 CC", "998.9 CC", "-.5"],
    "max_power": [None, " bhp", "", "inf bhp", "0"],
    "torque": [None, "12 kgm, 2,000 rpm"],
    "seats": [None, math.nan, math.inf, 5.5, -0.0],
}


def make_listing(**overrides) -> dict:
    """Return a valid default listing with any field overrides applied."""
    return {
        "row_id": 0,
        "name": "Alpha 1.2",
        "year": 2015,
        "selling_price": 400_000,
        "km_driven": 50_000,
        "fuel": "Petrol",
        "transmission": "Manual",
        "owner": "First",
        "mileage": "20.5 kmpl",
        "engine": "1197 CC",
        "max_power": "82 bhp",
        "torque": "113Nm",
        "seats": 5.0,
    } | overrides


def generate_listings(count: int, seed: int = 1) -> list[dict]:
    """Generate shuffled listings with sparse IDs, some negative. A third are duplicates of one advert."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        year = rng.randint(2000, 2023)
        power = rng.randint(500, 1900) / 10
        row = make_listing(
            name=rng.choice(["Alpha 1.2"] * 4 + [f"Beta {i}" for i in range(6)]),
            year=year,
            km_driven=rng.randint(1000, 200_000),
            fuel=rng.choice(["Petrol", "Petrol", "Diesel", "CNG"]),
            transmission=rng.choice(["Manual", "Manual", "Automatic"]),
            owner=rng.choice(["First", "Second", "Third"]),
            mileage=f"{rng.randint(100, 280) / 10} kmpl",
            engine=f"{rng.randint(800, 2500)} CC",
            max_power=f"{power} bhp",
            seats=float(rng.choice([4, 5, 5, 7])),
        )
        if index % 3 == 0:
            row = make_listing()
        elif index % 10 == 1:
            row = dict(rng.choice(rows))
        price = int(1500 * power * 1.09 ** (year - 2000) * rng.uniform(0.8, 1.2))
        row |= {"row_id": 7 * index - 100, "selling_price": price}
        rows.append(
            row
            | {
                name: rng.choice(values)
                for name, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.05
            }
        )
    rng.shuffle(rows)
    return rows


def generate_dealer_stock(count: int, seed: int = 3) -> list[dict]:
    """Generate listings skewed towards one dealer. Another has no valid rows, and a third has only null seats."""
    rng = random.Random(seed)
    rows = generate_listings(count, seed)
    for row in rows:
        row |= {
            "dealer": rng.choice([*_DEALERS, f"d{rng.randrange(9)}"]),
            "town": rng.choice(
                [
                    "Hub",
                    "Hub",
                    "St. `Odd`",
                    "",
                    None,
                    *[f"town {rng.randrange(60)}"] * 12,
                ]
            ),
            "colour": rng.choice(["white", "black", "écru"]),
            "boot_space": rng.choice(
                [f"{rng.randint(200, 600)} L"] * 12 + ["315L", "315 litres", None]
            ),
            "kerb_weight": rng.choice(
                [rng.uniform(700, 2000)] * 5 + [None, math.nan, -math.inf]
            ),
            "accident_free": rng.choice([True, True, False, None]),
            "wheels": rng.choice([4, 4, None]),
            "stocked_epoch": 1_700_000_000 + rng.randrange(100_000),
        }
        row |= {"no seats": {"seats": None}, "no fuel": {"fuel": None}}.get(
            row["dealer"], {}
        )
    return rows + [row | {"row_id": row["row_id"] + 1} for row in rows[:20]]


def generate_feed_events(count: int, seed: int = 4) -> list[dict]:
    """Generate out-of-order events with timestamp ties, duplicates, unseen categories and one hot listing ID."""
    rng = random.Random(seed)
    rows = generate_listings(count, seed)
    for row in rows:
        event_time = _random_timestamp(rng)
        row |= {
            "event_id": row["row_id"],
            "listing_id": rng.choice([1, rng.randrange(40), rng.randrange(40)]),
            "event_time": event_time,
            "received_at": event_time + timedelta(hours=rng.choice([-1, 0, 1, 2, 480])),
            "fuel": rng.choice([row["fuel"]] * 15 + ["Electric", "Petrol "]),
        }
    rows += [rows[0]] * 40 + rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def generate_sale_reports(count: int, seed: int = 5) -> list[dict]:
    """Generate sale reports for feed and unknown listings. Timestamps align with the feed's to hit boundary cases."""
    rng = random.Random(seed)
    rows = [
        {
            "report_id": report_id,
            "listing_id": rng.choice([1, 1, None, *[rng.randrange(45)] * 4]),
            "sold_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
            "selling_price": rng.choice([None, *[rng.randint(100_000, 900_000)] * 9]),
        }
        for report_id in rng.sample(range(5 * count), count)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def build_export_lines(rows: list[dict], columns: list[str]) -> list[str]:
    """Return the rows as CSV lines, with a leading blank line and one of each kind of malformed record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [columns, *[[row.get(name, "True") for name in columns] for row in rows]]
    )
    header, *lines = buffer.getvalue().splitlines()
    return [
        "",
        header,
        *lines[:5],
        "",
        header,
        "Short,NA",
        lines[0] + ",surplus",
        lines[1][:-1] + ',"open',
        *lines[5:],
    ]


def frame(spark: SparkSession, rows: list[dict], schema=LISTING_SCHEMA) -> DataFrame:
    """Create a DataFrame from the rows, inferring the schema if `schema` is None."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema and to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: list[dict], schema=None) -> None:
    """Write the rows to a Parquet file, split into small row groups."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema and to_arrow_schema(schema)),
        path,
        row_group_size=200,
    )


def write_tables(output_dir: Path) -> None:
    """Write all input tables for the built-in queries."""
    rng = random.Random(6)
    overrides = [{}] * 12 + [{"selling_price": None}] * 3 + [{"owner": "New"}]
    test_rows = [row | rng.choice(overrides) for row in generate_listings(300, 2)]
    exports = {
        "train/b.csv": build_export_lines(generate_listings(200, 7), list(CAR_COLUMNS)),
        "train/a 100%+é/x=1.csv": build_export_lines(
            generate_listings(60, 8), [*sorted(CAR_COLUMNS), "checked"]
        ),
        "train/only header.csv": [",".join(CAR_COLUMNS)],
        "test/_z.csv": build_export_lines(
            generate_listings(90, 9),
            [name for name in CAR_COLUMNS if name != "selling_price"],
        ),
        "test/Z.csv": build_export_lines(
            generate_listings(20, 10), list(reversed(CAR_COLUMNS))
        ),
        "test/empty.csv": [""],
    }
    csv_line_rows = [
        {"file_name": name, "line_no": 2 * i + 1, "line_text": line}
        for name, lines in exports.items()
        for i, line in enumerate(lines)
    ]
    rng.shuffle(csv_line_rows)
    write_table(
        output_dir / "cars_train.parquet", generate_listings(600), LISTING_SCHEMA
    )
    write_table(output_dir / "cars_test.parquet", test_rows, LISTING_SCHEMA)
    write_table(output_dir / "dealer_stock.parquet", generate_dealer_stock(400))
    write_table(
        output_dir / "listing_feed.parquet" / "part.parquet",
        generate_feed_events(300),
        FEED_SCHEMA,
    )
    write_table(
        output_dir / "sale_reports.parquet", generate_sale_reports(300), SALE_SCHEMA
    )
    write_table(output_dir / "car_csv_lines.parquet", csv_line_rows)
    write_table(output_dir / "training_runs.parquet", _generate_runs(rng))
    write_table(output_dir / "model_configs.parquet", _build_model_configs())
    write_table(output_dir / "part.parquet", _generate_parts(rng))


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 1, 2, 3, 9]) + 30 * rng.randrange(4)
    return datetime(2024, 2, 1) + timedelta(days=days, hours=rng.choice([0, 23]))


def _generate_runs(rng: random.Random) -> list[dict]:
    param_pairs = [("Alpha", "9"), ("alpha", None), ("alpha", "1.50")]
    alpha_params = [
        *({"name": name, "value": value} for name, value in param_pairs),
        None,
    ]
    runs = [
        {
            "run_id": run_id,
            "experiment": rng.choice(["nightly", "nightly", "Nightly", None, run_id]),
            "commit_id": rng.choice(["c1", "c2", None]),
            "started_at": datetime(2024, 1, rng.randint(1, 2)),
            "params": rng.choice([None, [], *[rng.sample(alpha_params, 3)] * 4]),
            "r2_score": rng.choice([0.5, 0.5, -1.0, None, math.nan, math.inf]),
            "mse": rng.choice([1e9, None, math.nan]),
        }
        for run_id in ["current", *[f"run {i}" for i in range(60)]]
    ]
    return runs + runs[:15]


def _build_model_configs() -> list[dict]:
    configs = [
        *[
            ("ridge", alpha, True)
            for alpha in (506.0, 0.0, 1e9, -1.0, math.nan, math.inf)
        ],
        ("ridge", None, None),
        ("ridge", 0.5, False),
        ("least_squares", math.nan, False),
        ("least_squares", None, None),
        ("huber", 1.0, True),
        ("Ridge", 1.0, True),
        (None, 1.0, True),
    ]
    columns = ("config_id", "regressor", "alpha", "fit_intercept")
    return [
        dict(zip(columns, (config_id, *row)))
        for config_id, row in enumerate(configs, -2)
    ]


def _generate_parts(rng: random.Random) -> list[dict]:
    return [
        {
            "p_partkey": key,
            "p_name": rng.choice(["bolt", "nut", None]),
            "p_brand": rng.choice(["A", "A", "B", None]),
            "p_type": rng.choice(["small", "large"]),
            "p_size": rng.choice([None, *range(9)]),
            "p_retailprice": rng.choice([None, math.nan, *[rng.uniform(1, 99)] * 9]),
        }
        for key in range(150)
    ]
