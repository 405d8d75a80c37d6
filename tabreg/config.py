"""Configuration and validation rules for a regression run."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

# Each validator accepts either a Python value or a Spark Column, so the same rules apply
# to a single ``Settings`` object and to a table of stored settings.
SETTING_VALIDATORS = {
    "train_split": lambda fraction: (fraction > 0) & (fraction < 1),
    "random_state": lambda seed: True,
    "max_iter": lambda iterations: iterations >= 1,
    "max_depth": lambda depth: (depth >= 0) & (depth <= 30),
    "max_bins": lambda bins: bins >= 2,
    "n_trees": lambda trees: trees >= 1,
    "fit_intercept": lambda flag: True,
    "standardize": lambda flag: True,
    "elastic_net": lambda l1_ratio: (l1_ratio >= 0) & (l1_ratio <= 1),
    "reg_param": lambda strength: strength >= 0,
}

SPLIT_MODES = ("keyed", "random")
SOLVERS = ("exact", "iterative")
LABEL_MODES = ("value", "rank")
INVALID_ROW_POLICIES = ("error", "skip")


def validate_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise a ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")


@dataclass(frozen=True)
class Settings:
    """Train/test split settings and hyperparameters for the four models.

    Attributes:
        train_split: Fraction of rows used for training.
        random_state: Seed for the split and the random forest's bootstrap samples.
        max_iter: Maximum iterations for the linear model, and the number of boosted trees.
        max_depth: Maximum tree depth.
        max_bins: Maximum number of quantile bins per numeric predictor in the tree models.
        n_trees: Number of trees in the random forest.
        fit_intercept: Whether the two linear models have an intercept.
        standardize: Whether the elastic net penalises standardized weights.
        elastic_net: L1 ratio of the elastic net penalty.
        reg_param: Regularization strength for the two linear models.
        split_mode: ``keyed`` puts all rows with the same id in the same split; ``random`` samples per row.
        solver: Solver for the two linear models. ``exact`` takes one pass and supports up to 4,096 features;
            ``iterative`` takes one pass per iteration, has no feature limit, and fails if it does not converge.
    """

    train_split: float = 0.8
    random_state: int = 1234
    max_iter: int = 100
    max_depth: int = 10
    max_bins: int = 5
    n_trees: int = 1000
    fit_intercept: bool = True
    standardize: bool = False
    elastic_net: float = 0.8
    reg_param: float = 0.4
    split_mode: str = "keyed"
    solver: str = "exact"

    def __post_init__(self) -> None:
        validate_choice("split_mode", self.split_mode, SPLIT_MODES)
        validate_choice("solver", self.solver, SOLVERS)
        errors = []
        for name, in_range in SETTING_VALIDATORS.items():
            value = getattr(self, name)
            if value is None or not math.isfinite(value) or not in_range(value):
                errors.append(f"{name}={value!r}")
        if errors:
            raise ValueError(f"settings missing or out of range: {', '.join(errors)}")


@dataclass(frozen=True)
class RunConfig:
    """Configuration for the end-to-end workflow.

    Attributes:
        source_path: File, directory or glob to load.
        source_format: Any format that Spark reads, such as ``csv`` or ``parquet``.
        id_column: Column that identifies an observation.
        target_column: Numeric column to predict.
        settings: Split and model settings.
        label_mode: ``value`` predicts the target; ``rank`` predicts its frequency rank.
        on_invalid: ``error`` fails on null, NaN or infinite values; ``skip`` drops the affected rows.
        predictors: Predictor columns. Defaults to all usable columns when ``None``.
        exclude: Columns to exclude from the predictors.
        categorical: Non-string columns to treat as categorical.
        source_schema: DDL schema string such as ``id bigint, bill double``. If omitted, CSV and JSON
            sources need an extra pass for schema inference.
        check_schema: Whether to infer the schema even when ``source_schema`` is set, and warn on a
            mismatch. Columns are then matched by name, regardless of order.
        source_options: Spark reader options, such as ``{"sep": ";"}``.
        drop_empty_predictors: Whether to drop predictors whose values are all missing instead of
            raising an error.
    """

    source_path: str
    source_format: str = "csv"
    id_column: str = "id"
    target_column: str = "AvgBill"
    settings: Settings = field(default_factory=Settings)
    label_mode: str = "value"
    on_invalid: str = "error"
    predictors: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    source_schema: str | None = None
    check_schema: bool = False
    source_options: Mapping[str, str] = field(default_factory=dict)
    drop_empty_predictors: bool = False

    def __post_init__(self) -> None:
        validate_choice("label_mode", self.label_mode, LABEL_MODES)
        validate_choice("on_invalid", self.on_invalid, INVALID_ROW_POLICIES)
