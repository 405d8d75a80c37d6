"""Streaming jobs for scoring, accuracy monitoring and incremental model refitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.config import Settings
from tabreg.functions.columns import column, create_local_dataframe
from tabreg.models.base import Model
from tabreg.models.level_sums import LevelSums
from tabreg.models.linear import COEFFICIENT_SCHEMA
from tabreg.operators.cleaning import drop_invalid_rows
from tabreg.operators.evaluation import regression_metrics
from tabreg.operators.roles import Roles
from tabreg.plans.scoring import publish_model, load_published_model
from tabreg.sources.snapshots import SnapshotStore
from tabreg.sources.storage import cached
from tabreg.streaming.cleaning import deduplicate_by_key
from tabreg.streaming.job import RESULT, Destination, StreamJob


def start_scoring_stream(
    stream: DataFrame,
    fit_model: Callable[[], Model],
    key: str,
    passthrough_cols: Sequence[str],
    destination: Destination,
) -> StreamJob:
    """Append ``key``, ``passthrough_cols``, ``status`` and ``prediction`` to a table, once per ``key``.

    ``fit_model`` is called on the first start only. The model is saved with the job and reused on
    restart. Rows are scored before deduplication so that fewer columns are shuffled.
    """
    spark = stream.sparkSession
    model_folder = f"{destination.folder}/model"
    if SnapshotStore(spark, model_folder).latest() is None:
        publish_model(spark, fit_model(), model_folder)
    scored_df = load_published_model(spark, model_folder).score(
        stream, [column(name) for name in (key, *passthrough_cols)]
    )
    return destination.append(deduplicate_by_key(scored_df, key, scored_df.columns))


def start_daily_metrics_stream(
    scored_df: DataFrame,
    time_col: str,
    group_cols: Sequence[str],
    destination: Destination,
) -> StreamJob:
    """Maintain regression metrics for a scored stream per ``day`` and group. Late rows update their event date."""
    valid_df = drop_invalid_rows(scored_df, [time_col, "label", "prediction"])
    dated_df = valid_df.select(
        F.to_date(column(time_col)).alias("day"),
        *map(column, group_cols),
        "label",
        "prediction",
    )
    return destination.upsert(
        regression_metrics(dated_df, ["day", *group_cols]).drop("n_skipped"),
        ["day", *group_cols],
    )


def start_model_refit_stream(
    stream: DataFrame,
    roles: Roles,
    destination: Destination,
    reg_param: float = Settings.reg_param,
) -> StreamJob:
    """Incrementally refit a generalized linear model on all valid rows so far and publish its coefficients.

    Each batch's sums are added to the stored sums, so a refit matches a full fit without rereading
    earlier rows, even when new category levels appear. The model can also be loaded from
    ``<folder>/published`` with ``load_published_model``.
    """
    spark = stream.sparkSession

    def refit(store: SnapshotStore, batch_df: DataFrame, batch_id: int) -> None:
        previous_snapshot = store.latest()
        # A replayed batch must still be consumed for upstream stateful operators to commit their state.
        with cached(batch_df):
            sums = LevelSums.of(
                batch_df,
                roles,
                previous_snapshot and LevelSums.load(previous_snapshot, roles),
            )
            if sums is None or (
                previous_snapshot and previous_snapshot.facts["batch_id"] >= batch_id
            ):
                return
            with store.publish() as snapshot:
                model = sums.save(snapshot).fit_glm(reg_param)
                model.save(spark, snapshot.path)
                snapshot.write(RESULT, model.coefficients(spark))
                snapshot.facts["batch_id"] = batch_id

    valid_df = drop_invalid_rows(stream, [*roles.predictors, roles.target])
    return destination.for_each_batch(
        valid_df, "append", refit, create_local_dataframe(spark, [], COEFFICIENT_SCHEMA)
    )
