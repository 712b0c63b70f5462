"""Tests for exports with extra columns and multi-line records, using the csv module and NumPy as a reference."""

import csv
import io
import re
import statistics
from itertools import groupby

import numpy as np
import pytest

from pricewright import CARS, Layout
from pricewright.functions.csv_fields import MISSING_MARKERS
from pricewright.functions.measurements import DECIMAL_PATTERN
from pricewright.plans import exports
from tests import by_hand

NUMERIC_COLUMNS = ("year", "selling_price", "km_driven", "seats")
LAYOUT = Layout(
    **vars(CARS)
    | {
        "numeric": (*CARS.numeric, "bids", "serviced", "tread (mm.)"),
        "categorical": (*CARS.categorical, "grade", "sale_month", "body"),
    }
)


def cast_field(name: str, text: str | None):
    """Cast a field to its column's type. Raise ValueError if the cast fails."""
    if text is None or name in (
        *LAYOUT.categorical,
        *LAYOUT.dropped,
        *LAYOUT.measurements,
    ):
        return text
    if name == "serviced":
        return ["false", "true"].index(text.lower())
    return float(text if re.fullmatch(f" *{DECIMAL_PATTERN} *", text) else "no number")


def read_files(
    data_dir: str, prefix: str
) -> dict[str, tuple[list[str], list[dict | None]]]:
    """Return the header and records of each file under the path prefix. Malformed records are None."""
    lines = sorted(
        by_hand.read_rows(data_dir, "auction_csv_lines"),
        key=lambda row: (row["file_name"], row["line_no"]),
    )
    parsed_files = {}
    for file_name, file_lines in groupby(lines, lambda row: row["file_name"]):
        header, *rows = filter(
            None,
            csv.reader(
                io.StringIO("".join(row["line_text"] + "\n" for row in file_lines))
            ),
        )
        parsed_files[file_name] = header, [record(header, fields) for fields in rows]
    return {
        name: content
        for name, content in parsed_files.items()
        if name.startswith(prefix)
    }


def record(header: list[str], fields: list[str]) -> dict | None:
    non_null = {
        name: text
        for name, text in zip(header, fields)
        if text not in ("", *MISSING_MARKERS)
    }
    if len(fields) > len(header) or not all(
        re.fullmatch(f" *{DECIMAL_PATTERN} *", non_null.get(name, "0"))
        for name in NUMERIC_COLUMNS
    ):
        return None
    return {name: non_null.get(name) for name in LAYOUT.columns}


def parse_feature(name: str, text: str | None):
    rules = {rule.column: rule for rule in LAYOUT.units}
    return (
        by_hand.parse_measurement(text, rules[name])
        if name in rules
        else cast_field(name, text)
    )


@pytest.fixture(scope="module")
def effect_of(sample_dir):
    """Return a function that computes a field's contribution to the predicted price.

    The function returns the intercept when the name is None, and raises if the value cannot be scored.
    """
    records = [
        row for _, rows in read_files(sample_dir, "train/").values() for row in rows
    ]
    rows = [
        {"row_id": i} | {name: cast_field(name, row[name]) for name in row}
        for i, row in enumerate(records)
        if row
    ]
    problem = by_hand.build_problem(rows, LAYOUT)
    weights = dict(zip(problem.terms, problem.ridge(506)))
    weights[f"body_{max(records[i]['body'] for i in problem.ids)}"] = 0.0

    def impute(name: str, value: float | None) -> float:
        value = medians[name] if value is None else value
        return np.trunc(value) if name in LAYOUT.whole else value

    train_values = {
        name: [parse_feature(name, records[i][name]) for i in problem.ids]
        for name in LAYOUT.numeric
    }
    medians = {
        name: statistics.median(value for value in values if value is not None)
        for name, values in train_values.items()
    }
    train_values = {
        name: np.array([impute(name, value) for value in values])
        for name, values in train_values.items()
    }

    def compute_contribution(name: str | None, text: str | None = None) -> float:
        if name not in LAYOUT.numeric:
            return weights[f"{name}_{text}" if name else "intercept"]
        return (
            weights[name]
            * (impute(name, parse_feature(name, text)) - train_values[name].mean())
            / train_values[name].std()
        )

    return compute_contribution


def call_or_none(func, *args):
    try:
        return func(*args)
    except (KeyError, ValueError):
        return None


def test_new_exports_are_scored_with_training_schema(spark, sample_dir, effect_of):
    def predict_price(row: dict) -> float:
        return effect_of(None) + sum(
            effect_of(name, row[name]) for name in LAYOUT.features
        )

    expected = [
        row and call_or_none(predict_price, row)
        for _, rows in read_files(sample_dir, "test/").values()
        for row in rows
    ]
    actual = sorted(exports.train_from_inferred_csv(spark, sample_dir).collect())
    assert [row.row_id for row in actual] == list(range(len(expected)))
    assert [row.prediction for row in actual] == pytest.approx(expected)


def test_check_scoring_files_counts_imputed_and_rejected_values(
    spark, sample_dir, effect_of
):
    expected = []
    for file_name, (header, rows) in read_files(sample_dir, "test/").items():
        for name in {*header, *LAYOUT.features}:
            status = (
                "absent"
                if name not in header
                else "used" if name in LAYOUT.features else "ignored"
            )
            texts = [row[name] for row in rows if row and status != "ignored"]
            valid_texts = [
                text
                for text in texts
                if call_or_none(effect_of, name, text) is not None
            ]
            counts = sum(
                parse_feature(name, text) is None for text in valid_texts
            ), len(texts) - len(valid_texts)
            expected.append(
                (
                    file_name,
                    name,
                    status,
                    len(header),
                    len(rows),
                    rows.count(None),
                    *counts,
                )
            )
    assert sorted(exports.check_scoring_files(spark, sample_dir).collect()) == sorted(
        expected
    )
