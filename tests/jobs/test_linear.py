"""Check the linear model jobs against reference fits on the full design matrix."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from tabreg.queries import evaluation, linear, scoring, streams
from tests import brute_force as plain
from tests.brute_force import CATEGORICAL_COLUMNS, ELASTIC_NET, NUMERIC_COLUMNS
from tests.comparing import assert_records, assert_rows

ROUNDING_TOLERANCE = 0.00051
OBSERVED_COLUMNS = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "avgbill"]


@pytest.fixture
def design(data_dir) -> plain.DesignMatrix:
    return plain.subscriber_design(data_dir)


def expected_holdout_scores(design: plain.DesignMatrix, **penalty) -> list[dict]:
    scored = zip(design.rows, design.predictions(**penalty).tolist(), design.trains)
    return [
        {**row, "label": row["avgbill"], "prediction": pred}
        for row, pred, is_train in scored
        if not is_train
    ]


@pytest.mark.parametrize(
    ("job", "title", "penalty"),
    [
        (linear.linear_summary, "Linear Regression", ELASTIC_NET),
        (linear.glm_summary, "Generalized Linear Model", {}),
    ],
)
def test_summary(spark, data_dir, design, job, title, penalty):
    summary = job(spark, data_dir).first().asDict()
    assert summary.pop("minutes") > 0
    assert summary == pytest.approx(
        {"model": title, **design.outcome(**penalty)}, abs=ROUNDING_TOLERANCE
    )


@pytest.mark.parametrize(
    ("job", "penalty"),
    [(linear.linear_coefficients, ELASTIC_NET), (linear.glm_coefficients, {})],
)
def test_coefficients(spark, data_dir, design, job, penalty):
    assert_rows(job(spark, data_dir), design.coefficients(**penalty), 1e-6)


def test_holdout_scores(spark, data_dir, design):
    assert_records(
        linear.linear_holdout_scores(spark, data_dir),
        expected_holdout_scores(design, **ELASTIC_NET),
    )
    assert_records(
        linear.glm_holdout_scores(spark, data_dir), expected_holdout_scores(design)
    )


def test_wide_feature_selection_matches_optimal_fit(spark, data_dir):
    expected = [
        (*row, row[2] != 0)
        for row in plain.panel_design(data_dir).coefficients(**ELASTIC_NET)
    ]
    assert_rows(linear.wide_linear_selection(spark, data_dir), expected, 1e-6)
    assert ("tax_pct", None, 0.0, False) in expected


def test_selected_predictors_with_special_column_names(spark, data_dir):
    dtypes = {
        "id": "bigint",
        "usage.gb": "double",
        "label": "int",
        "auto_pay": "boolean",
        "avgbill": "double",
    }
    categoricals = ["tariff name", "features"]
    rows = plain.get_distinct_valid_rows(
        plain.read_csv_rows(data_dir, "dealer_csv", dtypes), [*dtypes, *categoricals]
    )
    coefficients = plain.DesignMatrix(
        rows, categoricals, ["usage.gb", "label", "auto_pay"]
    ).coefficients()
    expected = [
        (name.replace("tariff name", "Tariff Name"), *rest)
        for name, *rest in coefficients
    ]
    assert_rows(linear.csv_chosen_predictors_model(spark, data_dir), expected, 1e-7)


def test_high_cardinality_fit_matches_one_hot_fit(spark, odd_dir):
    rows = plain.get_distinct_valid_rows(
        plain.load(odd_dir, "bill_feed"), ["id", "cell_site", *OBSERVED_COLUMNS]
    )
    design = plain.DesignMatrix(rows, ["cell_site", *CATEGORICAL_COLUMNS])
    assert_records(
        linear.many_level_glm(spark, odd_dir),
        [{"n_slots": len(design.slots), **design.outcome()}],
    )


def test_per_account_models(spark, data_dir):
    rows_by_account = defaultdict(list)
    for row in plain.get_distinct_valid_rows(
        plain.load(data_dir, "bill_feed"), ["account_id", *NUMERIC_COLUMNS, "avgbill"]
    ):
        rows_by_account[row["account_id"]].append(row)
    expected = [
        (account_id, name, len(rows), coefficient)
        for account_id, rows in rows_by_account.items()
        for name, _, coefficient in plain.DesignMatrix(rows, []).coefficients(
            slice(None)
        )
    ]
    assert_rows(linear.account_models(spark, data_dir), expected, 1e-7)


def test_errors_by_level(spark, data_dir, design):
    scores_by_level = defaultdict(list)
    for row in expected_holdout_scores(design):
        for name in CATEGORICAL_COLUMNS:
            scores_by_level[name, row[name]].append((row["label"], row["prediction"]))
    expected = []
    for level, scored in scores_by_level.items():
        labels, predictions = np.array(scored).T
        metrics = plain.compute_metrics(labels, predictions)
        expected.append(
            (
                *level,
                len(scored),
                labels.mean(),
                predictions.mean(),
                metrics["rmse"],
                metrics["mae"],
            )
        )
    assert_rows(evaluation.errors_by_level(spark, data_dir), expected, 1e-7)


def test_largest_errors(spark, data_dir, design):
    scored = [
        {**row, "abs_error": abs(row["label"] - row["prediction"])}
        for row in expected_holdout_scores(design)
    ]
    top_errors = sorted(
        scored, key=lambda row: (-row["abs_error"], row["id"], row["label"])
    )[:100]
    expected = [
        {**row, "error_rank": rank} for rank, row in enumerate(top_errors, start=1)
    ]
    assert_records(evaluation.largest_errors(spark, data_dir), expected)


def test_label_modes(spark, data_dir, design):
    rank_design = plain.DesignMatrix(plain.rank_encode_target(design.rows))
    expected = [
        {"label_mode": "value", **design.outcome()},
        {"label_mode": "rank", **rank_design.outcome()},
    ]
    assert_records(evaluation.label_mode_comparison(spark, data_dir), expected)


def test_penalty_sweep(spark, data_dir, design):
    penalties = [
        {"reg_param": reg_param, "elastic_net": l1_ratio, "standardize": standardize}
        for reg_param in (0.04, 0.4, 4.0)
        for l1_ratio in (0.0, 0.5, 0.8)
        for standardize in (False, True)
    ]
    expected = [{**penalty, **design.outcome(**penalty)} for penalty in penalties]
    assert_records(evaluation.penalty_sweep(spark, data_dir), expected)


def test_ablation(spark, data_dir, design):
    expected = []
    for removed in CATEGORICAL_COLUMNS + NUMERIC_COLUMNS:
        predictors = [
            [name for name in group if name != removed]
            for group in (CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
        ]
        reduced = plain.DesignMatrix(design.rows, *predictors)
        context = {
            "column_name": removed,
            "n_slots": len(reduced.slots),
            "full_rmse": design.outcome()["rmse"],
        }
        expected.append({**context, **reduced.outcome()})
    assert_records(evaluation.predictor_ablation(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, design):
    folds = np.floor(design.draws() * 5)
    expected = [{"fold": fold, **design.outcome(folds != fold)} for fold in range(5)]
    assert_records(evaluation.cross_validation(spark, data_dir), expected)


def test_split_sensitivity(spark, data_dir, design):
    expected = [
        {
            "seed": seed,
            "train_split": train_fraction,
            **design.outcome(design.draws(seed) < train_fraction),
        }
        for seed in range(1234, 1239)
        for train_fraction in (0.5, 0.8, 0.9)
    ]
    assert_records(evaluation.split_sensitivity(spark, data_dir), expected)


def test_monthly_backtest(spark, data_dir):
    design = plain.DesignMatrix(
        plain.get_distinct_valid_rows(
            plain.load(data_dir, "bill_feed"), ["billed_at", *OBSERVED_COLUMNS]
        )
    )
    months = np.array(
        [
            datetime.date(row["billed_at"].year, row["billed_at"].month, 1)
            for row in design.rows
        ]
    )
    _, *test_months = sorted(set(months))
    expected = [
        {"bill_month": month, **design.outcome(months < month, months == month)}
        for month in test_months
    ]
    assert_records(evaluation.monthly_backtest(spark, data_dir), expected)


def test_applicant_scoring(spark, data_dir, design):
    applicants = plain.clean(plain.load(data_dir, "applicants"))
    expected = [
        (row["id"], *score) for row, score in zip(applicants, design.scores(applicants))
    ]
    assert_rows(scoring.applicant_scoring(spark, data_dir), expected, 1e-7)
    assert {status for _, status, _ in expected} == {"scored", "missing", "unseen"}


def test_latest_score_upsert(spark, data_dir, design):
    messages = plain.get_distinct_valid_rows(
        plain.load(data_dir, "bill_feed"), ["id", "billed_at"]
    )
    messages.sort(
        key=lambda row: (row["billed_at"], row["received_at"], row["message_id"])
    )
    latest = list({row["id"]: row for row in messages}.values())
    scored = zip(latest, design.scores(latest))
    expected = [
        (row["id"], row["message_id"], row["billed_at"], *score)
        for row, score in scored
    ]
    assert_rows(scoring.latest_score_upsert(spark, data_dir), expected, 1e-7)


def test_stream_scoring(spark, data_dir, design):
    messages = plain.distinct(plain.load(data_dir, "bill_feed"))
    expected = [
        (row["message_id"], row["id"], *score)
        for row, score in zip(messages, design.scores(messages))
    ]
    assert_rows(streams.stream_scoring(spark, data_dir), expected, 1e-7)


def test_streaming_fit_matches_batch_fit(spark, data_dir):
    design = plain.DesignMatrix(
        plain.get_distinct_valid_rows(
            plain.load(data_dir, "bill_feed"), OBSERVED_COLUMNS
        )
    )
    assert_rows(
        streams.stream_glm_refit(spark, data_dir),
        design.coefficients(slice(None)),
        1e-7,
    )
