"""Tests for column expressions: measurement parsing, CSV fields and error metrics."""

import csv
import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright import CARS
from pricewright.functions import csv_fields
from pricewright.functions.columns import finite, truncate
from pricewright.functions.measurements import unit_of
from pricewright.functions.metrics import error_metrics
from pricewright.operators.screening import measurement_checks, parse_numbers
from pricewright.sources.tables import create_local_table
from tests import by_hand
from tests.made_up import make_listing, frame

MALFORMED = "malformed"


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = create_local_table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


def parse_measurements(spark, column: str, texts) -> list:
    (check,) = (check for check in measurement_checks(CARS) if check.column == column)
    parsed_df = parse_numbers(
        frame(spark, [make_listing(**{column: text}) for text in texts]), CARS
    )
    return [
        MALFORMED if failed else value
        for value, failed in parsed_df.select(column, check.failed).collect()
    ]


@pytest.mark.parametrize(
    ("column", "accepted", "malformed"),
    [
        (
            "mileage",
            {
                "23.4 kmpl": 23.4,
                "17.3 km/kg": 17.3,
                "12 kg": 12,
                "9 km/l": 9,
                "1e3": 1000,
                "\t.5 ": 0.5,
                None: None,
            },
            [
                "12 mpg",
                "12 KMPL",
                "12d",
                " kmpl",
                "",
                "1_000",
                "0x1p3",
                "1e999",
                "١٢ kmpl",
                "12 kmpl\n",
            ],
        ),
        (
            "engine",
            {"1248 CC": 1248, "1248CC": 1248, "+1248": 1248},
            ["1248 cc", "1,248 CC", " CC", "NaN"],
        ),
        (
            "max_power",
            {"74 bhp": 74, "74 hp": 74, "0": 0, " bhp": None, "": None},
            ["74 PS", "inf bhp", "74f"],
        ),
    ],
)
def test_unit_rules(spark, column, accepted, malformed):
    assert parse_measurements(spark, column, [*accepted, *malformed]) == [
        *accepted.values(),
        *[MALFORMED] * len(malformed),
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    rule=st.sampled_from(CARS.units),
    texts=st.lists(st.text("019.e+- \tkmpl/gCbh", max_size=6), min_size=80),
)
def test_measurement_parsing_matches_python_reference(spark, rule, texts):
    def parse_with_reference(text: str):
        try:
            return by_hand.parse_measurement(text, rule)
        except ValueError:
            return MALFORMED

    assert parse_measurements(spark, rule.column, texts) == [
        parse_with_reference(text) for text in texts
    ]


def test_unit_of_extracts_text_after_last_digit(spark):
    assert evaluate_expression(
        spark, unit_of, ["1,2 kmpl ", "1e3", " bhp", "1\n2 a\nb", None]
    ) == ["kmpl", "", "bhp", "a\nb", None]


def test_finite_and_truncate(spark):
    assert evaluate_expression(
        spark, finite, [1.5, math.nan, math.inf, -math.inf], "double"
    ) == [1.5, None, None, None]
    assert evaluate_expression(spark, truncate, [5.5, -5.5, 1e300, None], "double") == [
        5,
        -5,
        1e300,
        None,
    ]


def test_splitting_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    # A line has an unclosed quote if and only if csv.reader continues the record on the next line.
    unclosed = [len(list(csv.reader([line, "next"]))) == 1 for line in lines]
    assert evaluate_expression(spark, csv_fields.has_unclosed_quote, lines) == unclosed
    assert evaluate_expression(spark, csv_fields.split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_long_quoted_fields_are_not_truncated(spark):
    line = '"' + 'a"",' * 50_000 + '",b' + ',"c"' * 5_000
    assert evaluate_expression(spark, csv_fields.split_fields, [line]) == [
        ['a",' * 50_000, "b", *["c"] * 5_000]
    ]
    assert evaluate_expression(
        spark, csv_fields.has_unclosed_quote, [line, line[:-1]]
    ) == [False, True]


def test_missing_markers_match_exactly(spark):
    non_markers = ["na", " NA", "NONE", " "]
    fields = ["", *csv_fields.MISSING_MARKERS, *non_markers]
    assert (
        evaluate_expression(
            spark, lambda _: csv_fields.nullify_missing("value"), fields
        )
        == [None] * 19 + non_markers
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(2, 1), (3, 3), (4, 5), (None, 99), (99, None)], (3, 2 / 3, 0.75)),
        ([(1, 1), (1, 1)], (2, 0, 1)),
        ([(2, 1), (1, 1)], (2, 0.5, 0)),
        ([(2, 1)], (1, 1, None)),
        ([], (0, None, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = create_local_table(spark, pairs, "prediction double, price double")
    metrics_df = df.agg(
        *error_metrics(
            F.col("prediction"), F.col("price"), "row_count", "mse", "r2_score"
        )
    )
    assert tuple(metrics_df.first()) == pytest.approx(expected)
