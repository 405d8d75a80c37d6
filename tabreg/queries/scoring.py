"""Batch scoring of new rows with the generalized linear model trained on subscriber bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.models.holdout import fit_glm
from tabreg.operators.cleaning import clean
from tabreg.operators.incremental import LatestRows
from tabreg.plans.scoring import upsert_latest_scores, publish_model, score_into_table
from tabreg.queries.tables import (
    ID,
    ROLES,
    get_pending_quarterly_loads,
    read,
    build_subscriber_holdout,
)
from tabreg.sources.storage import make_unique_path


def applicant_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the model under ``folder``, score the applicants with the saved model and write the scores there too."""
    folder = folder or make_unique_path(spark, "applicant-scores")
    publish_model(
        spark, fit_glm(build_subscriber_holdout(spark, data_dir)), f"{folder}/model"
    )
    return score_into_table(
        clean(read(spark, data_dir, "applicants")),
        f"{folder}/model",
        [ID],
        f"{folder}/scores",
    )


def latest_score_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the feed's pending quarterly loads and upsert the prediction for each subscriber's latest bill."""
    model = fit_glm(build_subscriber_holdout(spark, data_dir))
    folder = folder or make_unique_path(spark, "latest-scores")
    table = LatestRows(spark, folder, ID, ["billed_at", "received_at", "message_id"])
    feed = read(spark, data_dir, "bill_feed")
    for load in get_pending_quarterly_loads(
        feed, [ID, "billed_at", *ROLES.predictors], table.fingerprints()
    ):
        upsert_latest_scores(table, model, load.rows, load.fingerprint)
    if not table.fingerprints():
        upsert_latest_scores(table, model, feed.limit(0))
    return table.read().select(ID, "message_id", "billed_at", "status", "prediction")
