"""Tests for moment-based linear models against known coefficients, MLlib and optimality conditions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import functions as F

from tabreg import (
    EmptySideError,
    Holdout,
    Model,
    Settings,
    assign_roles,
    fit_glm,
    fit_linear,
)
from tabreg.errors import (
    InvalidRowsError,
    NotConvergedError,
    SchemaError,
    TooManyLevelsError,
)
from tabreg.functions.columns import create_local_dataframe
from tabreg.models.many_levels import fit_many_levels
from tabreg.models.moments import Moments, compute_moments
from tabreg.models.penalty import Penalty, fit_elastic_net
from tabreg.models.per_group import fit_glm_per_group
from tabreg.operators.model_tables import encode_rows, model_table
from tabreg.plans.experiments import cross_validate, monthly_backtest, penalty_sweep
from tests import brute_force as plain
from tests.comparing import assert_rows, count_jobs


@pytest.fixture(scope="module")
def signal(spark):
    features_df = spark.range(200).selectExpr(
        "id", "id % 10 AS x1", "id div 10 % 5 AS x2", "if(id % 4 = 0, 'b', 'a') AS g"
    )
    return features_df.selectExpr(
        "*", "double(5 + 2 * x1 - 3 * x2 + 10 * int(g = 'a')) AS label"
    )


@pytest.fixture(scope="module")
def noisy(signal):
    return signal.withColumn("label", F.expr("label + hash(id) % 40 / 10"))


def make_holdout(df, settings: Settings = Settings()) -> Holdout:
    return Holdout.of(df, assign_roles(df.schema, "id", "label"), settings)


@pytest.mark.parametrize("fit", [fit_linear, fit_glm])
def test_unregularized_fit_recovers_true_coefficients(spark, signal, fit):
    coefficients_df = fit(make_holdout(signal), Settings(reg_param=0)).coefficients(
        spark
    )
    assert_rows(
        coefficients_df,
        [
            ("g", "a", 10.0),
            ("x1", None, 2.0),
            ("x2", None, -3.0),
            ("(intercept)", None, 5.0),
        ],
    )


@pytest.mark.parametrize("fit_intercept", [True, False])
@pytest.mark.parametrize("standardize", [True, False])
def test_weights_match_mllib(noisy, fit_intercept, standardize):
    holdout = make_holdout(noisy)
    train_df = model_table(holdout.samples.train, holdout.roles, holdout.encoding)
    common_params = {"regParam": 0.4, "fitIntercept": fit_intercept}
    estimators = {
        fit_linear: LinearRegression(
            elasticNetParam=0.8, standardization=standardize, tol=1e-14, **common_params
        ),
        fit_glm: GeneralizedLinearRegression(**common_params),
    }
    for fit, estimator in estimators.items():
        model = fit(
            holdout, Settings(fit_intercept=fit_intercept, standardize=standardize)
        )
        mllib_model = estimator.fit(train_df)
        assert [*model.weights, model.intercept] == pytest.approx(
            [*mllib_model.coefficients, mllib_model.intercept], abs=1e-5
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.sampled_from([3, 8, 60]),
    penalty=st.builds(
        Penalty,
        st.sampled_from([0.0, 0.01, 0.4, 50.0]),
        st.sampled_from([0.0, 0.8, 1.0]),
        st.booleans(),
        st.booleans(),
    ),
)
def test_weights_satisfy_kkt_conditions_on_collinear_features(seed, n_rows, penalty):
    rng = np.random.default_rng(seed)
    base = (rng.normal(size=(n_rows, 5)) + 3 * rng.normal(size=(n_rows, 1)) + 1) * [
        1,
        1,
        100,
        0.01,
        10,
    ]
    features = np.column_stack(
        [base, base[:, 0] + base[:, 1], base[:, 4], np.full(n_rows, 0.1)]
    )
    labels = base @ [2, -1, 0.02, 50, 0] + rng.normal(size=n_rows)
    terms = np.column_stack([features, labels])
    moments = Moments(
        n_rows,
        [],
        terms.sum(0),
        np.cov(terms.T, bias=True) * n_rows,
        terms.min(0),
        terms.max(0),
    )

    weights, intercept = fit_elastic_net(moments, 8, list(range(8)), penalty)
    assert weights[7] == 0
    residuals = labels - features @ weights - intercept
    feature_std = features.std(axis=0)
    scale = feature_std if penalty.standardize else np.ones(8)
    lasso = penalty.reg_param * penalty.elastic_net * scale
    ridge = penalty.reg_param * (1 - penalty.elastic_net) * scale**2 / labels.std()
    neg_gradient = features.T @ residuals / n_rows - ridge * weights
    kkt_violation = np.where(
        weights == 0,
        np.maximum(np.abs(neg_gradient) - lasso, 0),
        neg_gradient - lasso * np.sign(weights),
    )
    assert kkt_violation[:7] / feature_std[:7] == pytest.approx(0, abs=1e-6)
    assert (
        residuals.mean() == pytest.approx(0, abs=1e-8)
        if penalty.fit_intercept
        else intercept == 0
    )


def test_moments_are_partition_independent_and_numerically_stable(spark):
    df = spark.range(30_000).selectExpr(
        "1e12 + double(id % 7) AS x", "string(id div 9000) AS g", "id % 2 AS part"
    )
    levels = [("g", str(i)) for i in range(4)]
    ids = np.arange(1, 30_000, 2)
    expected = np.cov(
        [ids % 7, *(ids // 9000 == i for i in range(4))], bias=True
    ) * len(ids)
    for partitioned_df in (df.coalesce(1), df.repartition(40)):
        moments = compute_moments(partitioned_df, ["x"], ["g"], [F.col("part")])[1]
        assert moments.level_counts == dict(zip(levels, [4500, 4500, 4500, 1500]))
        assert moments.over(levels).scatter == pytest.approx(
            expected, abs=1e-4 * expected.max()
        )


def test_predictions_are_invariant_to_feature_scale_and_offset(noisy):
    rescaled = make_holdout(
        noisy.withColumn("x1", F.expr("x1 * 1e-9")).withColumn(
            "x2", F.expr("x2 * 1000 + 1e10")
        )
    )
    original = make_holdout(noisy)
    assert_rows(
        rescaled.score(fit_glm(rescaled)), original.score(fit_glm(original)), 1e-6
    )


def test_constant_labels_or_no_predictors_give_intercept_only_model(signal):
    constant_model = fit_linear(make_holdout(signal.withColumn("label", F.lit(0.1))))
    assert (constant_model.weights, constant_model.intercept) == ([0, 0, 0], 0.1)
    label_only_holdout = make_holdout(signal.select("id", "label"))
    mean = label_only_holdout.samples.train.agg(F.avg("label")).first()[0]
    assert_rows(
        label_only_holdout.score(fit_linear(label_only_holdout))
        .select("prediction")
        .distinct(),
        [(mean,)],
    )


def test_fit_raises_without_complete_rows(signal):
    holdout = make_holdout(signal.withColumn("x1", F.expr("double('NaN')")))
    with pytest.raises(EmptySideError):
        fit_linear(holdout)


def test_empty_fold_has_null_metrics(signal):
    single_id_df = signal.withColumn("id", F.lit(1))
    fold_metrics_df = cross_validate(
        single_id_df, assign_roles(single_id_df.schema, "id", "label")
    )
    assert_rows(
        fold_metrics_df.drop("fold"),
        [(0, 200, *[None] * 4)] + [(200, 0, *[None] * 4)] * 4,
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, noisy, tmp_path):
    model = fit_glm(make_holdout(noisy))
    model.save(spark, str(tmp_path))
    assert Model.load(spark, str(tmp_path)) == model
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_iterative_solver_matches_exact_solver_or_raises_not_converged(spark, noisy):
    holdout = make_holdout(
        noisy.withColumn("site", F.expr("string(hash(id) % 12)")).coalesce(1)
    )
    exact_model = fit_glm(holdout)
    iterative_model = fit_glm(holdout, Settings(solver="iterative"))
    assert_rows(
        iterative_model.coefficients(spark), exact_model.coefficients(spark), 1e-3
    )
    assert_rows(holdout.score(iterative_model), holdout.score(exact_model), 1e-3)
    with pytest.raises(NotConvergedError):
        fit_glm(holdout, Settings(solver="iterative", max_iter=2))


def make_high_cardinality_df(spark, n_rows: int, n_sites: int):
    features_df = spark.range(0, n_rows, 1, 1).selectExpr(
        "id", f"string(id % {n_sites}) AS site", "hash(id) % 50 AS x"
    )
    return features_df.selectExpr("*", "x + hash(site) % 9 + hash(id, 1) % 5D AS label")


def fit_ridge_weights(features, labels):
    covariance = np.cov(np.column_stack([features, labels]).T, bias=True)
    regularized_cov = covariance[:-1, :-1] + np.diag(
        0.4 / labels.std() * covariance.diagonal()[:-1] + 1e-30
    )
    weights = np.linalg.solve(regularized_cov, covariance[:-1, -1])
    return weights, labels.mean() - features.mean(axis=0) @ weights


def build_site_matrix(df, encoding):
    arrow_table = df.toArrow()
    site_one_hot = np.array(arrow_table["site"].to_pylist(), int)[:, None] == np.array(
        encoding.levels["site"][:-1], int
    )
    return (
        np.column_stack([site_one_hot, arrow_table["x"]]),
        arrow_table["label"].to_numpy(),
    )


def test_exact_solver_fits_thousands_of_features_and_raises_above_limit(spark):
    holdout = make_holdout(make_high_cardinality_df(spark, 7500, 2500))
    model = fit_glm(holdout)
    weights, intercept = fit_ridge_weights(
        *build_site_matrix(holdout.samples.train, model.encoding)
    )
    assert [*model.weights, model.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-7
    )
    with pytest.raises(TooManyLevelsError, match="iterative"):
        fit_glm(make_holdout(make_high_cardinality_df(spark, 5000, 5000)))


def test_backtest_over_many_months_matches_exact_ridge_fit(spark):
    df = make_high_cardinality_df(spark, 24 * 700, 600)
    dated_df = df.withColumn(
        "day", F.expr("add_months(date'2022-01-01', int(id div 700))")
    )
    monthly_metrics = sorted(
        monthly_backtest(dated_df, make_holdout(df).roles, "day").collect()
    )
    features, labels = build_site_matrix(df, make_holdout(df).encoding)
    assert len(monthly_metrics) == 23
    for month in (1, 23):
        weights, intercept = fit_ridge_weights(
            features[: 700 * month], labels[: 700 * month]
        )
        residuals = (labels - features @ weights - intercept)[700 * month :][:700]
        assert monthly_metrics[month - 1].mse == pytest.approx(
            np.mean(residuals**2), rel=1e-8
        )


def test_pre_encoded_holdout_gives_same_fit_and_validates_input(noisy):
    holdout = make_holdout(noisy)
    train_df, test_df = (
        model_table(df, holdout.roles, holdout.encoding)
        for df in (holdout.samples.train, holdout.samples.test)
    )
    encoded_holdout = Holdout.of_encoded(train_df, test_df)
    assert_rows(
        encoded_holdout.score(fit_linear(encoded_holdout)),
        holdout.score(fit_linear(holdout)),
    )
    with pytest.raises(EmptySideError, match="test table"):
        Holdout.of_encoded(train_df, test_df.limit(0))
    with pytest.raises(SchemaError, match="one length"):
        Holdout.of_encoded(
            train_df, encode_rows(noisy, make_holdout(noisy.drop("g")).roles)
        )
    with pytest.raises(InvalidRowsError, match="label"):
        Holdout.of_encoded(
            train_df.withColumn("label", F.expr("double('NaN')")), test_df
        )


def test_penalty_sweep_job_count_is_independent_of_grid_size(spark, noisy):
    def count_sweep_jobs(reg_params: list[float]) -> int:
        return count_jobs(
            spark, lambda: penalty_sweep(make_holdout(noisy), reg_params, [0.0, 0.5])
        )

    assert count_sweep_jobs([0.01, 0.1, 1.0, 10.0]) == count_sweep_jobs([1.0])


@pytest.mark.parametrize(
    ("site", "label"), [("hash(id) % 40", "label"), ("1", "label"), ("id % 7", "3.3D")]
)
def test_fit_many_levels_matches_glm_predictions(noisy, site, label):
    df = noisy.withColumns({"site": F.expr(f"string({site})"), "label": F.expr(label)})
    holdout = make_holdout(df)
    model = fit_many_levels(holdout.samples, holdout.roles, "site")
    scoring_df = df.withColumn(
        "site", F.expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN 'new' ELSE site END")
    )
    assert model.n_slots == len(holdout.encoding.slots)
    assert_rows(
        model.score(scoring_df, ["id"]), fit_glm(holdout).score(scoring_df, ["id"])
    )


def test_groups_are_fitted_independently(spark):
    rows = [("line", float(x), 7.0, 1.0 + 2 * x) for x in range(5)]
    rows += [
        ("single", 1.0, 2.0, 3.0),
        ("flat", 1.0, 2.0, 0.1),
        ("flat", 5.0, 1.0, 0.1),
        ("flat", 2.0, 1.0, 0.1),
    ]
    rows += [("twins", 0.0, 0.0, 0.0), ("twins", 1.0, 1.0, 4.0)]
    rows += [("huge", 1e300, 1.0, 1e300), ("huge", -1e300, 2.0, 0.0)]
    df = create_local_dataframe(
        spark, rows, "`the key` string, x double, weight double, y double"
    )
    coefficients_df = fit_glm_per_group(
        df, "the key", ["x", "weight"], "y", reg_param=0.0
    ).drop("n_rows")
    expected = {
        "line": [2.0, 0.0, 1.0],
        "single": [0.0, 0.0, 3.0],
        "flat": [0.0, 0.0, 0.1],
        "twins": [2.0, 2.0, 0.0],
    }
    assert_rows(
        coefficients_df.filter("`the key` != 'huge'"),
        [
            (key, *pair)
            for key, weights in expected.items()
            for pair in zip(["x", "weight", "(intercept)"], weights)
        ],
        1e-5,
    )


def test_per_group_fit_handles_groups_spanning_partitions_and_batches(
    spark, tiny_batches
):
    features_df = spark.range(0, 600, 1, 9).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 40) AS key", "hash(id) % 50 AS x"
    )
    df = features_df.selectExpr(
        "*",
        "0.1D AS fixed",
        "1e9 + id % 7 AS far",
        "x + id % 7 + hash(id, 1) % 9D AS y",
    )
    predictors = ["x", "fixed", "far"]
    rows = [row.asDict() for row in df.collect()]
    expected = []
    for key in {row["key"] for row in rows}:
        design = plain.DesignMatrix(
            [row for row in rows if row["key"] == key], [], predictors, "y"
        )
        expected += [
            (key, name, len(design.rows), weight)
            for name, _, weight in design.coefficients(slice(None))
        ]
    actual = fit_glm_per_group(df, "key", predictors, "y").collect()
    assert_rows(actual, expected, 1e-6)
    assert {row.weight for row in actual if row.column_name == "fixed"} == {0}
