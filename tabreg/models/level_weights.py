"""Linear model that stores high-cardinality levels and their weights in a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.columns import as_level
from tabreg.models.base import Model
from tabreg.models.linear import LinearModel
from tabreg.operators.encoding import MISSING, SCORED, UNSEEN, Encoding
from tabreg.operators.levels import LEVEL, look_up

_STATUS_SQL = (
    f"CASE WHEN column_value IS NULL THEN '{MISSING}' "
    f"WHEN status = '{SCORED}' AND weight IS NULL THEN '{UNSEEN}' ELSE status END AS status"
)


@dataclass(frozen=True)
class HighCardinalityModel(Model):
    """Linear model with a distributed weight table for the high-cardinality ``columns``.

    ``weights`` holds the coefficients of the encoded predictors. ``level_weights`` has one row per level,
    with ``column_name``, ``column_value``, ``n_rows``, ``has_slot`` and ``weight``. Each column's least
    frequent level is the reference level, which has no feature slot and a weight of 0.
    """

    weights: Sequence[float]
    intercept: float
    columns: Sequence[str]
    level_weights: DataFrame
    n_train: int

    @property
    def n_slots(self) -> int:
        """The number of features."""
        return len(self.weights) + self.level_weights.filter("has_slot").count()

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` per ``column_name`` and ``column_value``, including ``(intercept)``."""
        return self._encoded.coefficients(spark).union(
            self.level_weights.filter("has_slot").select(*LEVEL, "weight")
        )

    def score(self, df: DataFrame, keep_cols: Sequence[Column | str] = ()) -> DataFrame:
        """Return ``keep_cols``, ``status`` and ``prediction`` for each row. See ``Model.score``."""
        passthrough = [
            F.struct(*keep_cols).alias("kept"),
            F.array(*map(as_level, self.columns)).alias("levels"),
        ]
        scored = super().score(df, passthrough)
        for i, name in enumerate(self.columns):
            lookup = self.level_weights.filter(F.col("column_name") == name).select(
                "column_value", "n_rows", "weight"
            )
            joined = look_up(
                scored.withColumn("column_value", F.col("levels")[i]),
                lookup,
                ["column_value"],
            )
            scored = joined.selectExpr(
                "kept", "levels", _STATUS_SQL, "prediction + weight AS prediction"
            )
        return scored.select("kept.*", "status", "prediction")

    @property
    def _encoded(self) -> LinearModel:
        return LinearModel(self.encoding, self.weights, self.intercept)

    def _predict(self, indexed_df: DataFrame) -> DataFrame:
        return self._encoded._predict(indexed_df)

    def _save(self, folder: str) -> dict:
        self.level_weights.write.parquet(f"{folder}/level-weights")
        return {
            **self._encoded._save(folder),
            "columns": list(self.columns),
            "n_train": self.n_train,
        }

    @classmethod
    def _load(cls, folder: str, encoding: Encoding, **state) -> HighCardinalityModel:
        return cls(
            encoding,
            level_weights=SparkSession.active().read.parquet(f"{folder}/level-weights"),
            **state,
        )
