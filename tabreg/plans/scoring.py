"""Publishing fitted models and scoring new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabreg.functions.columns import column
from tabreg.models.base import Model
from tabreg.operators.cleaning import drop_invalid_rows
from tabreg.operators.incremental import LatestRows
from tabreg.sources.snapshots import SnapshotStore


def publish_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save ``model`` and its encoding as the latest snapshot in ``folder``."""
    with SnapshotStore(spark, folder).publish() as snapshot:
        model.save(spark, snapshot.path)


def load_published_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest model published to ``folder``."""
    snapshot = SnapshotStore(spark, folder).latest()
    if snapshot is None:
        raise FileNotFoundError(f"no model has been published in {folder}")
    return Model.load(spark, snapshot.path)


def score_into_table(
    df: DataFrame, model_folder: str, keep_columns: Sequence[str], output_folder: str
) -> DataFrame:
    """Score ``df`` with a published model, overwrite the table in ``output_folder`` and return it."""
    scores_df = load_published_model(df.sparkSession, model_folder).score(
        df, [column(name) for name in keep_columns]
    )
    return SnapshotStore(df.sparkSession, output_folder).replace("scores", scores_df)


def upsert_latest_scores(
    table: LatestRows, model: Model, batch_df: DataFrame, fingerprint: str | None = None
) -> None:
    """Score a batch and upsert it into ``table``, dropping rows with an invalid key or ordering value.

    Scoring runs before the merge, so each row's shuffle payload is only a status and a prediction.
    """
    keep_columns = [table.key, *table.order]
    table.merge(
        model.score(
            drop_invalid_rows(batch_df, keep_columns),
            [column(name) for name in keep_columns],
        ),
        fingerprint,
    )
