"""Plain Python reference implementation of training, used to verify the distributed jobs."""

import math
import re
import statistics
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from pricewright import CARS, Layout, UnitRule


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def normalize_non_finite(row: dict) -> dict:
    """Return the row with NaN and infinite values replaced by None."""
    return row | {
        name: None
        for name, value in row.items()
        if isinstance(value, float) and not math.isfinite(value)
    }


def parse_measurement(text: str | None, rule: UnitRule) -> float | None:
    """Parse the numeric value of a measurement. Raise ValueError if it is malformed."""
    if text is None:
        return None
    for characters in rule.strip:
        text = text.rstrip(characters)
    text = text.strip(" \t\n\r\x0b\x0c")
    if not text and rule.bare_unit_is_missing:
        return None
    if re.search(r"[^0-9.eE+-]", text) or not math.isfinite(float(text)):
        raise ValueError(text)
    return float(text)


@dataclass
class RegressionProblem:
    """A design matrix and target. The first feature is the intercept's column of ones."""

    ids: list[int]
    terms: list[str]
    features: np.ndarray
    target: np.ndarray

    @cached_property
    def split(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of singleton features (nonzero in one row), the other features, and each singleton's row."""
        is_singleton = np.count_nonzero(self.features, axis=0) == 1
        return (
            is_singleton,
            self.features[:, ~is_singleton],
            self.features[:, is_singleton].argmax(axis=0),
        )

    def ridge(self, alpha: float, rows=slice(None)) -> np.ndarray:
        """Fit ridge coefficients on the selected rows using least squares on the penalty-augmented matrix."""
        penalty = math.sqrt(alpha) * np.eye(len(self.terms))[1:]
        target = np.concatenate([self.target[rows], np.zeros(len(penalty))])
        return np.linalg.lstsq(np.vstack([self.features[rows], penalty]), target)[0]

    def coefficients(self, term_rows: list) -> np.ndarray:
        """Return the weights from collected (`term`, `weight`) rows, ordered to match `self.terms`."""
        weights = {row.term: row.weight for row in term_rows}
        assert sorted(row.term for row in term_rows) == sorted(self.terms)
        return np.array([weights[term] for term in self.terms])


def build_problem(raw_rows: list[dict], layout: Layout = CARS) -> RegressionProblem:
    """Deduplicate, parse, impute, scale and one-hot encode the rows using a resolved layout."""
    first_row_by_key = {}
    for row in sorted(raw_rows, key=lambda row: row[layout.order]):
        row = normalize_non_finite(row)
        first_row_by_key.setdefault(
            tuple(
                value
                for name, value in row.items()
                if name not in (layout.order, layout.target)
            ),
            row,
        )
    rows = []
    for row in first_row_by_key.values():
        try:
            parsed = row | {
                rule.column: parse_measurement(row[rule.column], rule)
                for rule in layout.units
            }
        except ValueError:
            continue
        if all(row[name] is not None for name in layout.categorical):
            rows.append(parsed)

    def impute_column(name: str) -> np.ndarray:
        median = statistics.median(
            float(row[name]) for row in rows if row[name] is not None
        )
        values = np.array(
            [median if row[name] is None else row[name] for row in rows], dtype=float
        )
        return np.trunc(values) if name in layout.whole else values

    columns = {"intercept": np.ones(len(rows))}
    for name in layout.numeric:
        values = impute_column(name)
        columns[name] = (
            (values - values.mean()) / values.std()
            if np.ptp(values)
            else np.zeros(len(rows))
        )
    levels = [
        (name, level)
        for name in layout.categorical
        for level in sorted({row[name] for row in rows})
    ]
    columns |= {
        f"{name}_{level}": np.array([row[name] == level for row in rows])
        for name, level in levels[:-1]
    }
    features = np.column_stack(list(columns.values()))
    return RegressionProblem(
        [row[layout.order] for row in rows],
        list(columns),
        features,
        impute_column(layout.target),
    )
