"""Experiments that fit multiple models to one table of valid rows.

An experiment scans the data twice, regardless of the number of linear models: once to compute the
moments used to fit them, and once to evaluate them all together. Moments are computed per part,
a numbered subset of the rows such as a fold or a month.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.config import LABEL_MODES, Settings
from tabreg.functions.columns import column, create_local_dataframe
from tabreg.functions.draws import uniform_by_id
from tabreg.functions.metrics import METRICS, metric_columns
from tabreg.models.comparison import (
    BOOSTING,
    FOREST,
    GLM,
    SUMMARY_SCHEMA,
    Learner,
    assess,
)
from tabreg.models.holdout import TEST_PART, TRAIN_PART, Holdout
from tabreg.models.linear import LinearFitter, build_linear_fitter, linear_prediction
from tabreg.models.penalty import Penalty
from tabreg.operators.encoding import Encoding, label_column
from tabreg.operators.levels import BROADCAST_BYTES, rank_labels, with_ranked_target
from tabreg.operators.roles import Roles
from tabreg.operators.splitting import TrainTestSplit, split_rows
from tabreg.session import run_concurrently
from tabreg.sources.storage import cached

_TRIAL_RESULT_SCHEMA = (
    "n_train bigint, n_test bigint, r2 double, mse double, rmse double, mae double"
)
_WEIGHTS_SCHEMA = "part bigint, trial int, intercept double, by_level array<array<double>>, by_number array<double>"


@dataclass(frozen=True)
class Trial:
    """Configuration of one linear model in an experiment: its identifying ``key`` and its train and test parts."""

    key: tuple
    train: Collection[int]
    test: Collection[int]
    penalty: Penalty
    without: Collection[str] = ()


def run_trials(
    df: DataFrame,
    roles: Roles,
    part_exprs: Sequence[Column],
    fitter: LinearFitter,
    trials: Sequence[Trial],
) -> list[tuple]:
    """Return each trial's key, ``n_train``, ``n_test`` and unrounded metrics (null if either split is empty)."""
    encoding, metrics = fitter.encoding, {}
    runnable_trials = [
        pair
        for pair in enumerate(trials)
        if fitter.count(pair[1].train) and fitter.count(pair[1].test)
    ]
    max_test_parts = max((len(trial.test) for _, trial in runnable_trials), default=1)
    bytes_per_trial = (
        8 * max_test_parts * (len(encoding.slots) + len(encoding.predictors) + 1)
    )
    for batch in itertools.batched(
        runnable_trials, max(1, BROADCAST_BYTES // bytes_per_trial)
    ):
        weights = []
        for trial_id, trial in batch:
            model = fitter.fit(trial.train, trial.penalty, trial.without)
            weights += [
                (part_id, trial_id, model.intercept, *model.lookup_tables())
                for part_id in trial.test
            ]
        metrics |= _evaluate_trials(df, roles, part_exprs, encoding, weights)

    null_metrics = [None] * len(METRICS)
    return [
        (
            *trial.key,
            fitter.count(trial.train),
            fitter.count(trial.test),
            *metrics.get(trial_id, null_metrics),
        )
        for trial_id, trial in enumerate(trials)
    ]


def _evaluate_trials(
    df: DataFrame,
    roles: Roles,
    part_exprs: Sequence[Column],
    encoding: Encoding,
    weights: Sequence[tuple],
) -> dict[int, list]:
    """Compute each trial's metrics, given its model ``weights`` for each of its test parts.

    The weights are broadcast-joined to the rows on ``part``. The caller estimates their size and
    evaluates in batches if they exceed ``BROADCAST_BYTES``.
    """
    if len(part_exprs) == 1:
        df = df.filter(part_exprs[0].isin(sorted({part_id for part_id, *_ in weights})))
    indexed_df = encoding.index(
        df, [F.array(*part_exprs).alias("parts"), label_column(roles)]
    )
    # With a plain ``explode``, Spark would evaluate the array a second time just to check that it is non-empty.
    exploded_df = indexed_df.withColumn("part", F.explode_outer("parts"))
    joined_df = exploded_df.join(
        F.broadcast(create_local_dataframe(df.sparkSession, weights, _WEIGHTS_SCHEMA)),
        "part",
    )
    metrics_df = (
        joined_df.withColumn("prediction", linear_prediction(encoding))
        .groupBy("trial")
        .agg(*metric_columns())
    )
    return {trial_id: metrics for trial_id, *metrics in metrics_df.collect()}


def _run_on_holdout(holdout: Holdout, trials: Sequence[Trial]) -> list[tuple]:
    return run_trials(
        holdout.samples.rows, holdout.roles, [holdout.part], holdout.fitter, trials
    )


def _run_on_parts(
    df: DataFrame,
    roles: Roles,
    part_exprs: Sequence[Column],
    build_trials: Callable[[list[int]], Sequence[Trial]],
) -> list[tuple]:
    """Run the trials that ``build_trials`` creates from the sorted ids of the non-empty parts.

    Both passes scan all rows, so the input is cached with its part columns precomputed.
    """
    exprs_by_name = {f"_tabreg_part_{i}": expr for i, expr in enumerate(part_exprs)}
    required_columns = [*exprs_by_name, *roles.predictors, roles.target]
    with cached(
        df.withColumns(exprs_by_name).select(*map(column, required_columns))
    ) as cached_df:
        part_columns = list(map(column, exprs_by_name))
        fitter = build_linear_fitter(cached_df, roles, part_columns)
        return run_trials(
            cached_df, roles, part_columns, fitter, build_trials(sorted(fitter.sizes))
        )


def penalty_sweep(
    holdout: Holdout,
    reg_params: Sequence[float],
    elastic_net_params: Sequence[float],
    settings: Settings = Settings(),
) -> DataFrame:
    """Evaluate the linear model at each penalty strength and elastic-net mix, with and without standardization."""
    trials = [
        Trial(
            key,
            [TRAIN_PART],
            [TEST_PART],
            Penalty(*key, settings.fit_intercept, settings.max_iter),
        )
        for key in itertools.product(reg_params, elastic_net_params, (False, True))
    ]
    schema = f"reg_param double, elastic_net double, standardize boolean, {_TRIAL_RESULT_SCHEMA}"
    return create_local_dataframe(
        holdout.spark, _run_on_holdout(holdout, trials), schema
    )


def predictor_ablation(holdout: Holdout, penalty: Penalty = Penalty.glm()) -> DataFrame:
    """Refit without each predictor in turn; ``full_rmse`` is the baseline error with all predictors."""
    trials = [
        Trial(
            (name, len(holdout.fitter.encoding.without([name]).slots)),
            [TRAIN_PART],
            [TEST_PART],
            penalty,
            [name],
        )
        for name in (None, *holdout.roles.predictors)
    ]
    (*_, full_rmse, _), *ablation_results = _run_on_holdout(holdout, trials)
    schema = (
        f"column_name string, n_slots int, {_TRIAL_RESULT_SCHEMA}, full_rmse double"
    )
    return create_local_dataframe(
        holdout.spark, [(*result, full_rmse) for result in ablation_results], schema
    )


def cross_validate(
    df: DataFrame,
    roles: Roles,
    n_folds: int = 5,
    seed: int = Settings.random_state,
    penalty: Penalty = Penalty.glm(),
) -> DataFrame:
    """Run k-fold cross-validation and return metrics per ``fold``. Rows with the same id share a fold."""
    part_exprs = [F.floor(uniform_by_id(roles.id, seed) * n_folds)]
    trials = [
        Trial((fold,), set(range(n_folds)) - {fold}, [fold], penalty)
        for fold in range(n_folds)
    ]
    results = _run_on_parts(df, roles, part_exprs, lambda _: trials)
    return create_local_dataframe(
        df.sparkSession, results, f"fold int, {_TRIAL_RESULT_SCHEMA}"
    )


def split_sensitivity(
    df: DataFrame,
    roles: Roles,
    seeds: Sequence[int],
    train_splits: Sequence[float],
    penalty: Penalty = Penalty.glm(),
) -> DataFrame:
    """Evaluate a model on the keyed split for each ``seed`` and ``train_split``.

    Each seed's random values are binned, using the training ratios as boundaries. Each bin is a
    part, and a split trains on the bins below its ratio.
    """
    ratios = sorted(train_splits)
    part_exprs, trials = [], []
    for seed, offset in zip(seeds, itertools.count(step=len(ratios) + 1)):
        bins = range(offset, offset + len(ratios) + 1)
        random_column = f"_tabreg_draw_{offset}"
        df = df.withColumn(random_column, uniform_by_id(roles.id, seed))
        part_exprs.append(
            sum(
                ((F.col(random_column) >= ratio).cast("int") for ratio in ratios),
                F.lit(offset),
            )
        )
        trials += [
            Trial((seed, ratio), bins[:i], bins[i:], penalty)
            for i, ratio in enumerate(ratios, start=1)
        ]
    results = _run_on_parts(df, roles, part_exprs, lambda _: trials)
    return create_local_dataframe(
        df.sparkSession,
        results,
        f"seed bigint, train_split double, {_TRIAL_RESULT_SCHEMA}",
    )


def monthly_backtest(
    df: DataFrame, roles: Roles, time_column: str, penalty: Penalty = Penalty.glm()
) -> DataFrame:
    """Backtest each calendar ``month`` after the first, training on an expanding window of all earlier months."""

    def build_trials(months: list[int]) -> list[Trial]:
        return [
            Trial(
                (datetime.date(month // 12, month % 12 + 1, 1),),
                months[:i],
                [month],
                penalty,
            )
            for i, month in enumerate(months[1:], start=1)
        ]

    part_exprs = [F.year(column(time_column)) * 12 + F.month(column(time_column)) - 1]
    results = _run_on_parts(df, roles, part_exprs, build_trials)
    return create_local_dataframe(
        df.sparkSession, results, f"month date, {_TRIAL_RESULT_SCHEMA}"
    )


def compare_label_modes(
    df: DataFrame, roles: Roles, learner: Learner = GLM, settings: Settings = Settings()
) -> DataFrame:
    """Evaluate ``learner`` on the target's ``value`` and on its frequency ``rank``, using the same split."""
    split_df = df.withColumn("_tabreg_side", split_rows(df, roles.id, settings).side)

    def evaluate_label_mode(label_mode: str) -> tuple:
        labelled_df = split_df
        if label_mode == "rank":
            labelled_df = with_ranked_target(
                split_df, roles.target, rank_labels(split_df, roles.target)
            )
        holdout = Holdout(TrainTestSplit(labelled_df, F.col("_tabreg_side")), roles)
        return label_mode, *assess(learner, holdout, settings, decimals=None).summary

    with cached(split_df):
        summaries = run_concurrently(df.sparkSession, evaluate_label_mode, LABEL_MODES)
    return create_local_dataframe(
        df.sparkSession, summaries, f"label_mode string, {SUMMARY_SCHEMA}"
    )


def tree_settings_sweep(
    holdout: Holdout,
    max_depths: Sequence[int],
    max_bins: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Evaluate random forest and boosted trees at each depth and bin count, with ensemble sizes from ``settings``."""

    def evaluate_trial(trial: tuple[Learner, int, int]) -> tuple:
        learner, depth, bins = trial
        assessment = assess(
            learner,
            holdout,
            replace(settings, max_depth=depth, max_bins=bins),
            decimals=None,
        )
        return depth, bins, *assessment.summary

    results = run_concurrently(
        holdout.spark,
        evaluate_trial,
        itertools.product((BOOSTING, FOREST), max_depths, max_bins),
    )
    return create_local_dataframe(
        holdout.spark, results, f"max_depth int, max_bins int, {SUMMARY_SCHEMA}"
    )
