"""A train/test split shared by all models that are fitted and evaluated on it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.config import Settings
from tabreg.errors import EmptySideError, SchemaError
from tabreg.models.base import Model
from tabreg.models.iterative import fit_iteratively
from tabreg.models.level_weights import HighCardinalityModel
from tabreg.models.linear import LinearFitter, LinearModel, build_linear_fitter
from tabreg.models.penalty import Penalty
from tabreg.operators.cleaning import select_modelling_rows, validate_rows
from tabreg.operators.encoding import Encoding, fit_encoding, id_and_label
from tabreg.operators.model_tables import slot_names, spread_features
from tabreg.operators.roles import Roles
from tabreg.operators.splitting import TEST, TRAIN, TrainTestSplit, split_rows

TRAIN_PART, TEST_PART = 0, 1


class Holdout:
    """A train/test split of valid rows, with shared statistics that are computed lazily and cached.

    The pass that builds the linear fitter also yields the encoding and the split sizes. If it has not run,
    they are computed with simple count aggregations.
    """

    def __init__(self, split: TrainTestSplit, roles: Roles) -> None:
        self.spark = split.rows.sparkSession
        self.samples = split
        self.roles = roles
        self.part = F.when(split.side == TRAIN, TRAIN_PART).otherwise(TEST_PART)
        self._known = {}
        self._locks = {}

    def shared(self, key: Hashable, compute: Callable):
        """Return the cached result of ``compute``, which runs once per ``key`` even with concurrent callers."""
        return self._once(key, compute, lock=key)

    def _once(self, cache_key: Hashable, compute: Callable, lock: Hashable = None):
        with self._locks.setdefault(lock, threading.Lock()):
            if cache_key not in self._known:
                self._known[cache_key] = compute()
            return self._known[cache_key]

    @property
    def fitter(self) -> LinearFitter:
        """The linear model fitter, which can fit either the training or the test set."""
        fitter = self._once(
            "fitter",
            lambda: build_linear_fitter(self.samples.rows, self.roles, [self.part]),
        )
        self._known.update(encoding=fitter.encoding, sizes=fitter.sizes)
        return fitter

    @property
    def encoding(self) -> Encoding:
        """The feature vector layout, with levels counted over both the training and test sets."""
        return self._once(
            "encoding", lambda: fit_encoding(self.samples.rows, self.roles)
        )

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return self._sizes().get(TRAIN_PART, 0)

    @property
    def n_test(self) -> int:
        """The number of test rows."""
        return self._sizes().get(TEST_PART, 0)

    def _sizes(self) -> dict[int, int]:
        return self._once(
            "sizes",
            lambda: dict(self.samples.rows.groupBy(self.part).count().collect()),
        )

    @classmethod
    def of_encoded(cls, train_df: DataFrame, test_df: DataFrame) -> Holdout:
        """Build a holdout from pre-split DataFrames of ``id``, ``label`` and ``features``, keeping every row.

        Each vector slot becomes a numeric predictor; use ``spread_features`` to prepare other data for scoring.
        Raises an error on an empty DataFrame, inconsistent vector lengths or non-finite values.
        """
        train_df, test_df = (
            df.select("id", "label", "features") for df in (train_df, test_df)
        )
        union_df = train_df.withColumn("side", F.lit(TRAIN)).union(
            test_df.withColumn("side", F.lit(TEST))
        )
        vector = F.unwrap_udt("features")
        length = F.coalesce(vector["size"], F.size(vector["values"]), F.lit(-1))
        lengths = {
            side: bounds
            for side, *bounds in union_df.groupBy("side")
            .agg(F.min(length), F.max(length))
            .collect()
        }
        for side in (TRAIN, TEST):
            if side not in lengths:
                raise EmptySideError(f"the {side} table has no rows")
        n_slots, *other_lengths = {*lengths[TRAIN], *lengths[TEST]}
        if other_lengths or n_slots < 0:
            raise SchemaError(
                f"the vectors must be present and of one length; their lengths range over {lengths}"
            )
        roles = Roles("id", "label", continuous=slot_names(n_slots))
        expanded_df = spread_features(union_df, n_slots)
        validate_rows(expanded_df, [*roles.continuous, roles.target])
        return cls(TrainTestSplit(expanded_df, F.col("side")), roles)

    @classmethod
    def of(
        cls, df: DataFrame, roles: Roles, settings: Settings = Settings()
    ) -> Holdout:
        """Split the distinct, valid rows of a raw DataFrame into training and test sets."""
        return cls(
            split_rows(select_modelling_rows(df, roles.columns), roles.id, settings),
            roles,
        )

    def require_training_rows(self) -> None:
        """Raise ``EmptySideError`` if the training set is empty."""
        if not self.n_train:
            raise EmptySideError(
                f"the split leaves no training rows, and {self.n_test} test rows"
            )

    def require_both_sides(self) -> None:
        """Raise ``EmptySideError`` if either the training or the test set is empty."""
        self.require_training_rows()
        if not self.n_test:
            raise EmptySideError(
                f"the split leaves no test rows, and {self.n_train} training rows"
            )

    def score(self, model: Model, passthrough_cols: Sequence[Column] = ()) -> DataFrame:
        """Return ``id``, ``label``, ``passthrough_cols`` and ``prediction`` for every test row."""
        return model.score(
            self.samples.test, [*id_and_label(self.roles), *passthrough_cols]
        ).drop("status")


def fit_linear(
    holdout: Holdout, settings: Settings = Settings()
) -> LinearModel | HighCardinalityModel:
    """Fit the elastic-net linear model to the training rows."""
    return _fit_penalised(holdout, Penalty.linear(settings), settings.solver)


def fit_glm(
    holdout: Holdout, settings: Settings = Settings()
) -> LinearModel | HighCardinalityModel:
    """Fit the Gaussian, identity-link generalized linear model to the training rows."""
    return _fit_penalised(holdout, Penalty.glm(settings), settings.solver)


def _fit_penalised(
    holdout: Holdout, penalty: Penalty, solver: str
) -> LinearModel | HighCardinalityModel:
    if solver == "exact":
        return holdout.fitter.fit([TRAIN_PART], penalty)
    holdout.require_training_rows()
    return fit_iteratively(holdout.samples, holdout.roles, holdout.n_train, penalty)
