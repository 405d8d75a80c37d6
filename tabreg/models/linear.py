"""The elastic-net linear model and the Gaussian generalized linear model.

They differ only in their ``Penalty``. A ``LinearFitter`` uses statistics from a single table scan
to fit either model to any of the table's parts (numbered row subsets).
"""

from __future__ import annotations

import itertools
import operator
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.errors import EmptySideError
from tabreg.functions.columns import array_literal, create_local_dataframe
from tabreg.models.base import Model
from tabreg.models.moments import Moments, compute_moments
from tabreg.models.penalty import Penalty, fit_elastic_net
from tabreg.operators.encoding import Encoding, Slot
from tabreg.operators.roles import Roles

INTERCEPT = "(intercept)"
COEFFICIENT_SCHEMA = "column_name string, column_value string, weight double"


def linear_prediction(encoding: Encoding) -> Column:
    """Build the prediction expression for indexed rows with ``intercept`` and ``LinearModel.lookup_tables`` columns."""
    terms = [
        f"by_level[{i}][{index_col}]"
        for i, index_col in enumerate(encoding.index_columns)
    ]
    terms += [
        f"by_number[{i}] * {numeric_col}"
        for i, numeric_col in enumerate(encoding.number_columns)
    ]
    terms.append("intercept")
    # Pairwise summation keeps the expression tree shallow for wide tables.
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in itertools.batched(terms, 2)]
    return F.expr(terms[0])


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model with an ``intercept`` and one weight per feature slot, on the original feature scale."""

    weights: Sequence[float]
    intercept: float

    @classmethod
    def from_slots(
        cls, encoding: Encoding, weights: Mapping[Slot, float], intercept: float
    ) -> LinearModel:
        """Build a model from a slot-to-weight mapping. Missing slots default to 0."""
        return cls(
            encoding,
            [float(weights.get(slot, 0.0)) for slot in encoding.slots],
            float(intercept),
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` per ``column_name`` and ``column_value``, including ``(intercept)``."""
        rows = [
            (*slot, weight) for slot, weight in zip(self.encoding.slots, self.weights)
        ]
        return create_local_dataframe(
            spark, [*rows, (INTERCEPT, None, self.intercept)], COEFFICIENT_SCHEMA
        )

    def lookup_tables(self) -> tuple[list[list[float]], list[float]]:
        """Return categorical weights by column and level index (``by_level``) and numeric weights (``by_number``)."""
        by_slot = dict(zip(self.encoding.slots, self.weights))
        by_level = [
            [by_slot.get((name, level), 0.0) for level in levels]
            for name, levels in self.encoding.levels.items()
        ]
        return by_level, [by_slot[name, None] for name in self.encoding.continuous]

    def _predict(self, indexed_df: DataFrame) -> DataFrame:
        by_level, by_number = self.lookup_tables()
        weight_cols = {
            "intercept": F.lit(self.intercept),
            "by_level": array_literal(by_level, "array<double>"),
            "by_number": array_literal(by_number, "double"),
        }
        return indexed_df.withColumns(weight_cols).withColumn(
            "prediction", linear_prediction(self.encoding)
        )

    def _save(self, folder: str) -> dict:
        return {"weights": list(self.weights), "intercept": self.intercept}

    @classmethod
    def _load(cls, folder: str, encoding: Encoding, **state) -> LinearModel:
        return cls(encoding, **state)


class LinearFitter:
    """Fits linear models exactly from precomputed per-part moments, without running further Spark jobs.

    Attributes:
        encoding: The feature vector layout, with levels counted over all parts.
        sizes: The number of rows in each non-empty part.
        moments: The moments of the continuous predictors, target and level indicators per non-empty part.
    """

    def __init__(self, roles: Roles, moments: Mapping[int, Moments]) -> None:
        level_counts = sum(
            (Counter(part_moments.level_counts) for part_moments in moments.values()),
            Counter(),
        )
        self.encoding = Encoding.from_counts(roles, level_counts)
        self.sizes = {
            part_id: part_moments.n for part_id, part_moments in moments.items()
        }
        self.moments = moments

    def count(self, part_ids: Collection[int]) -> int:
        """Return the total row count of the given parts, which must not overlap."""
        return sum(self.sizes.get(part_id, 0) for part_id in part_ids)

    def fit(
        self,
        part_ids: Collection[int],
        penalty: Penalty,
        excluded_cols: Collection[str] = (),
    ) -> LinearModel:
        """Fit a model to the given parts, fixing the weights of ``excluded_cols`` at 0."""
        if not self.count(part_ids):
            raise EmptySideError("there are no training rows")
        included = self.encoding.without(excluded_cols)
        moments = reduce(
            operator.add,
            (self.moments[part_id] for part_id in part_ids if part_id in self.sizes),
        )
        moments = moments.over(included.indicators)
        label_idx = len(self.encoding.continuous)
        features = [
            *range(label_idx + 1, len(moments.sums)),
            *map(self.encoding.continuous.index, included.continuous),
        ]
        weights, intercept = fit_elastic_net(moments, label_idx, features, penalty)
        return LinearModel.from_slots(
            self.encoding, dict(zip(included.slots, weights)), intercept
        )


def build_linear_fitter(
    df: DataFrame, roles: Roles, part_exprs: Sequence[Column]
) -> LinearFitter:
    """Build a fitter for the parts defined by ``part_exprs``. All predictor and target values must be valid."""
    return LinearFitter(
        roles,
        compute_moments(
            df, [*roles.continuous, roles.target], roles.categorical, part_exprs
        ),
    )
