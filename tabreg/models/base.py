"""Base class for fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.encoding import SCORED, Encoding
from tabreg.sources.filesystem import read_json_document, write_document

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Model(ABC):
    """A fitted model bundled with its feature encoding so that it can score raw rows."""

    encoding: Encoding

    def score(
        self, df: DataFrame, passthrough_cols: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``status`` and ``prediction`` for each row of a batch or streaming DataFrame.

        The prediction is null unless the status is ``scored``. See ``Encoding.index`` for the status values.
        """
        predictions = self._predict(
            self.encoding.index(df, [F.struct(*passthrough_cols).alias("_kept")])
        )
        return predictions.selectExpr(
            "_kept.*",
            "status",
            f"if(status = '{SCORED}', prediction, NULL) AS prediction",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its encoding to a new ``folder``."""
        metadata = {
            "kind": type(self).__name__,
            "encoding": asdict(self.encoding),
            "state": self._save(folder),
        }
        write_document(spark, f"{folder}/{_METADATA_FILE}", metadata)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Model:
        """Load the model saved in ``folder``, using the subclass recorded in its metadata."""
        metadata = read_json_document(spark, f"{folder}/{_METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no complete model")
        model_class = {
            subclass.__name__: subclass for subclass in Model.__subclasses__()
        }[metadata["kind"]]
        return model_class._load(
            folder, Encoding(**metadata["encoding"]), **metadata["state"]
        )

    @abstractmethod
    def _predict(self, indexed_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the output of ``Encoding.index``."""

    @abstractmethod
    def _save(self, folder: str) -> dict:
        """Write any large artifacts under ``folder`` and return the remaining state to pass to ``_load``."""

    @classmethod
    @abstractmethod
    def _load(cls, folder: str, encoding: Encoding, **state) -> Model:
        """Rebuild the model from the artifacts and state produced by ``_save``."""
