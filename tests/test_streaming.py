"""Tests that streaming results are independent of micro-batch boundaries and restarts never drop or duplicate rows."""

import datetime
import random
from math import nan, nextafter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabreg import Roles, fit_many_levels
from tabreg.functions.columns import create_local_dataframe
from tabreg.models.linear import LinearModel
from tabreg.operators import incremental
from tabreg.operators.cleaning import clean
from tabreg.operators.encoding import Encoding
from tabreg.operators.evaluation import regression_metrics
from tabreg.operators.incremental import LatestRows
from tabreg.operators.profiling import category_profile, numeric_summary
from tabreg.operators.splitting import TrainTestSplit
from tabreg.plans.scoring import load_published_model
from tabreg.sources import snapshots
from tabreg.streaming.cleaning import start_cleaning_stream, deduplicate_by_key
from tabreg.streaming.job import Destination, read_file_stream
from tabreg.streaming.modelling import (
    start_daily_metrics_stream,
    start_model_refit_stream,
    start_scoring_stream,
)
from tabreg.streaming.profiling import (
    start_approx_quantiles_stream,
    start_category_profile_stream,
    start_numeric_summary_stream,
)
from tests import brute_force as plain
from tests.comparing import assert_ranks_within, assert_rows

SCHEMA = (
    "id bigint, made_at timestamp_ntz, plan string, prediction double, label double"
)
COLUMNS = ["made_at", "plan", "prediction", "label"]
ROLES = Roles("id", "label", ("plan",), ("prediction",))


def make_input_batches() -> list[list[tuple]]:
    """Return three batches; the last has late rows, a new most frequent level, and duplicates from the first."""
    rng = random.Random(5)

    def make_rows(ids: range, day: int, plans: list) -> list[tuple]:
        event_time = datetime.datetime(2024, 3, day, 23, 59)
        predictions = [rng.choice([None, nan, *[rng.uniform(0, 50)] * 12]) for _ in ids]
        return [
            (key, event_time, rng.choice(plans), value, rng.uniform(0, 9))
            for key, value in zip(ids, predictions)
        ]

    first_batch = make_rows(range(60), 1, ["a", "a", "b", None])
    return [
        first_batch,
        make_rows(range(60, 100), 30, ["a", ""]),
        make_rows(range(100, 300), 1, ["late"]) + first_batch[:25],
    ]


class Feed:
    """Test harness providing a landing directory and the destination of the streaming job that reads it."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.landing = folder / "landing"
        self.landing.mkdir()
        self.destination = Destination(str(folder / "job"))

    def deliver(self, rows: list[tuple]) -> None:
        file_name = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(
            create_local_dataframe(self.spark, rows, SCHEMA).toArrow(),
            self.landing / file_name,
        )

    def stream(self):
        return read_file_stream(
            self.spark, str(self.landing), SCHEMA, files_per_batch=1
        )

    def so_far(self):
        return self.spark.read.schema(SCHEMA).parquet(str(self.landing)).distinct()


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


def check_quantiles(result, rows) -> None:
    assert_ranks_within(
        result, [row.asDict() for row in rows.collect()], ["prediction"], 0.01
    )


def check_daily_metrics(result, rows) -> None:
    dated_df = rows.selectExpr("*", "date(made_at) AS day")
    assert_rows(result, regression_metrics(dated_df, ["day", "plan"]).drop("n_skipped"))


def check_weights(result, rows) -> None:
    design = plain.DesignMatrix(
        plain.get_distinct_valid_rows(row.asDict() for row in rows.collect()),
        ["plan"],
        ["prediction"],
        "label",
    )
    assert_rows(result, design.coefficients(slice(None)))


PUBLISHING_JOBS = {
    "numeric summary": (
        lambda stream, destination: start_numeric_summary_stream(
            stream, ["prediction", "label"], destination
        ),
        lambda result, rows: assert_rows(
            result, numeric_summary(rows, ["prediction", "label"])
        ),
    ),
    "category profile": (
        lambda stream, destination: start_category_profile_stream(
            stream, ["plan"], "label", destination
        ),
        lambda result, rows: assert_rows(
            result, category_profile(rows, ["plan"], "label")
        ),
    ),
    "quantiles": (
        lambda stream, destination: start_approx_quantiles_stream(
            stream, ["prediction"], destination
        ),
        check_quantiles,
    ),
    "daily metrics": (
        lambda stream, destination: start_daily_metrics_stream(
            stream, "made_at", ["plan"], destination
        ),
        check_daily_metrics,
    ),
    "model": (
        lambda stream, destination: start_model_refit_stream(
            stream, ROLES, destination
        ),
        check_weights,
    ),
}


@pytest.mark.parametrize("name", PUBLISHING_JOBS)
def test_failure_after_publish_does_not_double_count_batch(feed, monkeypatch, name):
    start_job, check_result = PUBLISHING_JOBS[name]
    first_batch, *remaining_batches = make_input_batches()
    write_document = snapshots.write_document

    def run_job():
        return start_job(
            deduplicate_by_key(feed.stream(), "id", COLUMNS), feed.destination
        ).finish()

    def publish_then_fail(*args):
        write_document(*args)
        raise OSError("power cut")

    feed.deliver(first_batch)
    check_result(run_job(), feed.so_far())
    for rows in remaining_batches:
        feed.deliver(rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(snapshots, "write_document", publish_then_fail)
        run_job()
    check_result(run_job(), feed.so_far())


def test_cleaning_stream_deduplicates_across_restarts(feed):
    for rows, special_values in zip(
        make_input_batches(), [(0.0, nan), (-0.0, -nan), (0.0, None)]
    ):
        feed.deliver(
            [
                *rows,
                (None, None, "zero", *special_values),
                (None, None, None, nan, None),
            ]
        )
        assert_rows(
            start_cleaning_stream(feed.stream(), feed.destination).finish(),
            clean(feed.so_far()),
        )


def test_cleaning_stream_preserves_near_duplicates(feed):
    event_time = datetime.datetime(2024, 3, 1)
    rows = [
        (1, event_time + datetime.timedelta(microseconds=offset), "a", 1.0, 1.0)
        for offset in (0, 1)
    ]
    rows += [
        (1, event_time, plan, 1.0, 1.0)
        for plan in (None, "", "null", "A", "a ", "\u00e4", "a\u0308")
    ]
    rows += [
        (1, event_time, "a", *pair)
        for pair in [(nextafter(1, 2), 1.0), (None, 1.0), (1.0, None), (nan, 1.0)]
    ]
    feed.deliver(rows * 2)
    assert_rows(start_cleaning_stream(feed.stream(), feed.destination).finish(), rows)


def test_hot_key_duplicates_are_dropped_before_stateful_operator(feed):
    first_row, *other_rows = make_input_batches()[0]
    feed.deliver([*other_rows, *[first_row] * 30_000])
    job = start_cleaning_stream(feed.stream(), feed.destination)
    assert_rows(job.finish(), [first_row, *other_rows])
    (state_operator,) = job.query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_scoring_stream_reuses_initial_model_after_restart(feed):
    encoding = Encoding({"plan": ["a", "b"]}, ["prediction"])
    models = [
        LinearModel(encoding, [1.0, 2.0], intercept) for intercept in (3.0, 50.0, 70.0)
    ]
    model_iter = iter(models)
    for rows in make_input_batches():
        feed.deliver(rows)
        scored_df = start_scoring_stream(
            feed.stream(), lambda: next(model_iter), "id", ["plan"], feed.destination
        ).finish()
    assert_rows(scored_df, models[0].score(feed.so_far(), ["id", "plan"]))


def test_running_job_publishes_model_and_preserves_session_config(spark, feed):
    original_conf = spark.conf.getAll
    job = start_model_refit_stream(
        feed.stream(),
        ROLES,
        Destination(feed.destination.folder, interval="100 milliseconds"),
    )
    try:
        assert job.read().collect() == []
        assert spark.conf.getAll == original_conf
        create_local_dataframe(spark, make_input_batches()[0], SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(str(feed.landing))
        job.query.processAllAvailable()
        check_weights(
            load_published_model(
                spark, f"{feed.destination.folder}/published"
            ).coefficients(spark),
            feed.so_far(),
        )
    finally:
        job.query.stop()


def test_streaming_model_matches_batch_fit_when_cardinality_grows_across_restart(
    spark, feed
):
    rng = random.Random(1)
    for ids, n_levels in ((range(300), 10), (range(300, 12_000), 5000)):
        feed.deliver(
            [
                (
                    key,
                    None,
                    str(key % n_levels),
                    key % 13,
                    key % 13 + key % 5 + rng.random(),
                )
                for key in ids
            ]
        )
        coefficients_df = start_model_refit_stream(
            feed.stream(), ROLES, feed.destination
        ).finish()
    assert coefficients_df.count() == 5001
    assert_rows(
        coefficients_df,
        fit_many_levels(
            TrainTestSplit(feed.so_far(), F.lit("train")), ROLES, "plan"
        ).coefficients(spark),
    )


def test_daily_metrics_write_only_days_changed_by_batch(spark, feed):
    for day in (1, 2, 3):
        feed.deliver([(day, datetime.datetime(2024, 3, day), "a", 1.0, 2.0)])
    assert (
        start_daily_metrics_stream(feed.stream(), "made_at", ["plan"], feed.destination)
        .finish()
        .count()
        == 3
    )
    assert (
        spark.read.parquet(f"{feed.destination.folder}/groups/segment-*").count() == 3
    )


def test_jobs_handle_empty_input(feed):
    assert (
        start_cleaning_stream(feed.stream(), feed.destination).finish().collect() == []
    )
    summary_df = start_numeric_summary_stream(
        feed.stream(), ["label"], Destination(f"{feed.destination.folder}-2")
    ).finish()
    assert_rows(summary_df, [("label", 0, 0, None, None, None)])


@pytest.mark.parametrize("segments", [1, 16])
def test_latest_rows_upsert_is_order_independent_idempotent_and_atomic(
    spark, tmp_path, monkeypatch, segments
):
    monkeypatch.setattr(incremental, "MAX_SEGMENTS", segments)
    schema = "note string, key int, version int"
    table = LatestRows(spark, str(tmp_path), "key", ["version"])
    newer_rows = [("new", 1, 5), (None, 2, 9)]
    older_rows = [("old", 1, 4), ("old", 2, 1), ("only", 3, 1)]
    for rows in (newer_rows, older_rows, newer_rows):
        table.merge(create_local_dataframe(spark, rows, schema))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('damaged load')) AS note", "1 AS key", "9 AS version"
    )
    with pytest.raises(Exception, match="damaged load"):
        table.merge(failing_df)
    assert_rows(table.read(), [*newer_rows, older_rows[-1]])


def test_summary_stream_publishes_and_resumes_with_auto_broadcast_disabled(
    spark, feed, uncoalesced
):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    try:
        for rows in make_input_batches()[::2]:
            feed.deliver(rows)
            job = start_numeric_summary_stream(
                deduplicate_by_key(feed.stream(), "id", COLUMNS),
                ["label"],
                feed.destination,
            )
            assert_rows(job.finish(), numeric_summary(feed.so_far(), ["label"]))
    finally:
        spark.conf.unset(conf_key)
