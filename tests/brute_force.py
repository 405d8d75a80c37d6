"""Brute-force reference implementations that are independent of Spark and of the library's code."""

from __future__ import annotations

import csv
import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow.parquet as pq

CATEGORICAL_COLUMNS = ["tariff", "territory", "contract_term", "pay_method", "device"]
NUMERIC_COLUMNS = [
    "tenure_months",
    "line_count",
    "support_calls",
    "voice_minutes",
    "data_gb",
    "roaming_mb",
    "discount_pct",
]
PERCENTS = [1, 5, 10, 25, 50, 75, 85, 95, 99]
ELASTIC_NET = {"reg_param": 0.4, "elastic_net": 0.8, "standardize": False}


@cache
def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_missing(value) -> bool:
    return value is None or value != value


def is_valid(row: dict, columns: Iterable[str] | None = None) -> bool:
    return not any(
        is_missing(row[name]) or row[name] in (math.inf, -math.inf)
        for name in columns or row
    )


def distinct(rows: Iterable[dict]) -> list[dict]:
    def get_dedup_key(row: dict) -> str:
        return repr(
            [
                value + 0.0 if isinstance(value, float) else value
                for value in row.values()
            ]
        )

    return list({get_dedup_key(row): row for row in rows}.values())


def clean(rows: Iterable[dict]) -> list[dict]:
    return [row for row in distinct(rows) if not all(map(is_missing, row.values()))]


def get_distinct_valid_rows(
    rows: Iterable[dict], columns: Sequence[str] | None = None
) -> list[dict]:
    return [row for row in distinct(rows) if is_valid(row, columns)]


def hash_to_unit_interval(key, seed: int = 1234) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def percentile(values: Sequence[float], percent: int) -> float | None:
    sorted_values = sorted(value for value in values if not is_missing(value))
    return (
        sorted_values[-(-percent * len(sorted_values) // 100) - 1]
        if sorted_values
        else None
    )


def sort_levels_by_frequency(values: Iterable[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda level: (-counts[level], level))


def rank_encode_target(rows: list[dict], target: str = "avgbill") -> list[dict]:
    """Replace each row's target with its frequency rank. Python and Spark format typical amounts identically."""
    ranks = {
        text: float(n)
        for n, text in enumerate(
            sort_levels_by_frequency(repr(row[target] + 0.0) for row in rows)
        )
    }
    return [{**row, target: ranks[repr(row[target] + 0.0)]} for row in rows]


def compute_metrics(labels: np.ndarray, predictions: np.ndarray) -> dict:
    mse = float(np.mean((labels - predictions) ** 2))
    r2 = float(1 - mse / labels.var()) if labels.min() < labels.max() else None
    return {
        "r2": r2,
        "mse": mse,
        "rmse": math.sqrt(mse),
        "mae": float(np.mean(np.abs(labels - predictions))),
    }


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    reg_param: float = 0.4,
    elastic_net: float = 0.0,
    standardize: bool = True,
    fit_intercept: bool = True,
) -> tuple[np.ndarray, float]:
    """Fit penalized least squares on the full design matrix: directly for ridge, by ADMM if there is an L1 term."""
    weights = np.zeros(features.shape[1])
    if labels.min() == labels.max():
        return weights, float(labels[0])
    non_constant = features.min(axis=0) < features.max(axis=0)
    feature_std = features[:, non_constant].std(axis=0)
    x = (
        features[:, non_constant]
        - fit_intercept * features[:, non_constant].mean(axis=0)
    ) / feature_std
    y = labels - fit_intercept * labels.mean()
    penalty_scale = np.ones(len(feature_std)) if standardize else 1 / feature_std
    l2_penalty = reg_param * (1 - elastic_net) * penalty_scale**2 / labels.std()
    augmented = np.vstack([x, np.diag(np.sqrt(len(y) * l2_penalty))])
    solution = np.linalg.lstsq(
        augmented, np.concatenate([y, np.zeros(len(l2_penalty))]), rcond=None
    )[0]
    if reg_param * elastic_net:
        rho = 0.1
        inverse = np.linalg.inv(x.T @ x / len(y) + np.diag(l2_penalty + rho))
        xty = x.T @ y / len(y)
        dual = np.zeros(len(solution))
        for _ in range(20_000):
            prox_input = inverse @ (xty + rho * (solution - dual)) + dual
            solution = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - reg_param * elastic_net * penalty_scale / rho, 0
            )
            dual = prox_input - solution
    weights[non_constant] = solution / feature_std
    return weights, float(
        fit_intercept * (labels.mean() - features.mean(axis=0) @ weights)
    )


class DesignMatrix:
    """A dense design matrix built from valid rows."""

    def __init__(
        self,
        rows: list[dict],
        categories=CATEGORICAL_COLUMNS,
        numbers=NUMERIC_COLUMNS,
        target: str = "avgbill",
    ) -> None:
        self.rows = rows
        self.numbers = numbers
        self.levels = {
            name: sort_levels_by_frequency(row[name] for row in rows)
            for name in categories
        }
        self.slots = [
            (name, level) for name in categories for level in self.levels[name][:-1]
        ]
        self.slots += [(name, None) for name in numbers]
        self.features = np.array([self.vector(row) for row in rows])
        self.labels = np.array([row[target] for row in rows], dtype=float)
        self.trains = self.draws() < 0.8

    def vector(self, row: dict) -> list[float]:
        return [
            float(row[name] if level is None else row[name] == level)
            for name, level in self.slots
        ]

    def draws(self, seed: int = 1234) -> np.ndarray:
        return np.array([hash_to_unit_interval(row["id"], seed) for row in self.rows])

    def coefficients(self, train_mask=None, **penalty) -> list[tuple]:
        train_mask = self.trains if train_mask is None else train_mask
        weights, intercept = fit(
            self.features[train_mask], self.labels[train_mask], **penalty
        )
        rows = [(*slot, float(weight)) for slot, weight in zip(self.slots, weights)]
        return [*rows, ("(intercept)", None, intercept)]

    def predictions(self, train_mask=None, **penalty) -> np.ndarray:
        *weights, intercept = (
            weight for *_, weight in self.coefficients(train_mask, **penalty)
        )
        return self.features @ weights + intercept

    def outcome(self, train_mask=None, test_mask=None, **penalty) -> dict:
        train_mask = self.trains if train_mask is None else train_mask
        test_mask = ~train_mask if test_mask is None else test_mask
        metrics = compute_metrics(
            self.labels[test_mask], self.predictions(train_mask, **penalty)[test_mask]
        )
        return {
            "n_train": int(train_mask.sum()),
            "n_test": int(test_mask.sum()),
            **metrics,
        }

    def scores(self, rows: Iterable[dict]) -> list[tuple]:
        """Return the scoring status and ridge prediction for each new row."""
        *weights, intercept = (weight for *_, weight in self.coefficients())

        def score_row(row: dict) -> tuple:
            if not is_valid(row, [*self.levels, *self.numbers]):
                return "missing", None
            if any(row[name] not in levels for name, levels in self.levels.items()):
                return "unseen", None
            return "scored", float(np.dot(self.vector(row), weights) + intercept)

        return [score_row(row) for row in rows]


@cache
def subscriber_design(data_dir: str) -> DesignMatrix:
    return DesignMatrix(get_distinct_valid_rows(load(data_dir, "subscribers")))


@cache
def panel_design(data_dir: str) -> DesignMatrix:
    rows = get_distinct_valid_rows(load(data_dir, "usage_panel"))
    predictors = [name for name in rows[0] if name not in ("id", "avgbill")]
    categorical_cols = [name for name in predictors if isinstance(rows[0][name], str)]
    return DesignMatrix(
        rows,
        categorical_cols,
        [name for name in predictors if name not in categorical_cols],
    )


def read_csv_lines(
    data_dir: str, archive: str
) -> tuple[list[str], list[tuple[dict, list[str]]]]:
    """Return an archive's header and a ``(line, fields)`` pair for each data line."""
    lines = load(data_dir, archive)
    header = next(line["line_text"] for line in lines if line["line_no"] == 1).split(
        ","
    )
    data_lines = [
        line for line in lines if line["line_no"] > 1 and line["line_text"].strip()
    ]
    return header, [
        (line, next(csv.reader([line["line_text"]], escapechar="\\")))
        for line in data_lines
    ]


def parse_field(text: str, dtype: str):
    """Parse a CSV field as ``dtype``, returning ``None`` if it is empty, malformed or out of range."""
    try:
        if dtype in ("int", "bigint"):
            limit = 2**31 if dtype == "int" else 2**63
            return int(text) if -limit <= int(text) < limit else None
        if dtype == "boolean":
            return {"true": True, "false": False}.get(text.lower())
        return float(text) if dtype == "double" else text or None
    except ValueError:
        return None


def read_csv_rows(data_dir: str, archive: str, dtypes: dict[str, str]) -> list[dict]:
    """Read an archive's rows with lowercase column names. Columns not in ``dtypes`` remain strings."""
    header, lines = read_csv_lines(data_dir, archive)
    names = [name.lower() for name in header]
    padding = [""] * len(names)
    return [
        {
            name: parse_field(text, dtypes.get(name))
            for name, text in zip(names, fields + padding)
        }
        for _, fields in lines
    ]


BILLING_COLUMN_TYPES = {
    "id": "bigint",
    **dict.fromkeys(NUMERIC_COLUMNS[:3], "int"),
    **dict.fromkeys([*NUMERIC_COLUMNS[3:], "avgbill"], "double"),
}
