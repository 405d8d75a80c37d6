"""Generalized linear model with one high-cardinality predictor (thousands to millions of levels).

Given all other weights, the optimal weight of a level is its mean residual, shrunk by the penalty.
Substituting that into the objective eliminates the level weights (a Schur complement) and leaves a
small system in the other weights. The fit is exact, takes two passes over the data, and keeps
the levels and their weights in a DataFrame throughout.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.config import Settings
from tabreg.functions.columns import as_level, as_number
from tabreg.models.holdout import TRAIN_PART, Holdout
from tabreg.models.level_weights import HighCardinalityModel
from tabreg.models.moments import Moments, compute_moments
from tabreg.models.penalty import solve_normal_equations
from tabreg.operators.encoding import Encoding
from tabreg.operators.roles import Roles
from tabreg.operators.splitting import TRAIN, TrainTestSplit
from tabreg.sources.storage import checkpoint_table


def fit_many_levels(
    split: TrainTestSplit,
    roles: Roles,
    column: str,
    reg_param: float = Settings.reg_param,
) -> HighCardinalityModel:
    """Fit a generalized linear model with an intercept and the high-cardinality predictor ``column``."""
    holdout = Holdout(
        split,
        replace(
            roles,
            categorical=tuple(name for name in roles.categorical if name != column),
        ),
    )
    fitter = holdout.fitter
    holdout.require_training_rows()
    moments = fitter.moments[TRAIN_PART].over(fitter.encoding.indicators)
    levels_df = checkpoint_table(_sum_by_level(holdout, column, moments))
    return absorb_levels(fitter.encoding, moments, column, levels_df, reg_param)


def absorb_levels(
    encoding: Encoding,
    moments: Moments,
    column: str,
    levels_df: DataFrame,
    reg_param: float,
) -> HighCardinalityModel:
    """Fit the model from the encoded predictors' ``moments`` and the aggregates from ``_sum_by_level``."""
    label_idx = len(encoding.continuous)
    n_train = F.col("n_train")
    (reference_level,) = levels_df.selectExpr(
        "max(struct(-n_rows, column_value)).column_value"
    ).first()
    has_slot = F.col("column_value") != reference_level
    term_weights, intercept, level_weight = {}, moments.low[label_idx], F.lit(0.0)
    if moments.varies[label_idx]:
        ridge = reg_param / np.sqrt(moments.scatter[label_idx, label_idx] / moments.n)
        shrinkage = 1 / (n_train * (1 + float(ridge) * (1 - n_train / moments.n)))
        scale = F.when(
            has_slot & n_train.between(1, moments.n - 1), shrinkage
        ).otherwise(0.0)
        sums = ["n_train", *(f"sum_{term}" for term in range(len(moments.sums)))]
        absorbed = compute_moments(
            levels_df.select(*[(F.sqrt(scale) * F.col(c)).alias(c) for c in sums]), sums
        )[0]
        residual_coefs = _residual_coefficients(moments, absorbed, label_idx, ridge)
        level_weight = scale * F.expr(
            " + ".join(
                f"double('{coef}') * {c}" for coef, c in zip(residual_coefs, sums)
            )
        )
        terms = [
            *((name, None) for name in encoding.continuous),
            None,
            *encoding.indicators,
        ]
        term_weights, intercept = (
            dict(zip(terms, -residual_coefs[1:])),
            residual_coefs[1:] @ moments.mean - residual_coefs[0],
        )

    output_cols = (
        "column_value",
        "n_rows",
        has_slot.alias("has_slot"),
        level_weight.alias("weight"),
    )
    level_weights = levels_df.select(F.lit(column).alias("column_name"), *output_cols)
    weights = [float(term_weights.get(slot, 0.0)) for slot in encoding.slots]
    return HighCardinalityModel(
        encoding, weights, float(intercept), [column], level_weights, moments.n
    )


def _sum_by_level(holdout: Holdout, column: str, moments: Moments) -> DataFrame:
    """Aggregate ``n_rows``, ``n_train`` and the training sum of each mean-centred term by level."""
    encoding = holdout.encoding
    keep_cols = [
        as_level(column).alias("column_value"),
        (holdout.samples.side == TRAIN).cast("int").alias("trains"),
        as_number(holdout.roles.target).alias("label"),
    ]
    terms = [*encoding.number_columns, "label"]
    for index_col, levels in zip(encoding.index_columns, encoding.levels.values()):
        terms += [
            f"int({index_col} = {level_idx})" for level_idx in range(len(levels) - 1)
        ]
    sum_exprs = [
        F.expr(f"sum(trains * ({term} - double('{mean}'))) AS sum_{i}")
        for i, (term, mean) in enumerate(zip(terms, moments.mean))
    ]
    by_level = encoding.index(holdout.samples.rows, keep_cols).groupBy("column_value")
    return by_level.agg(
        F.count("*").alias("n_rows"), F.sum("trains").alias("n_train"), *sum_exprs
    )


def _residual_coefficients(
    moments: Moments, absorbed: Moments, label_idx: int, ridge: float
) -> np.ndarray:
    """Return coefficients of the constant and centred terms that give a row's residual, excluding its level weight."""
    gram = np.pad(moments.scatter, (1, 0))
    gram[0, 0] = moments.n
    gram -= absorbed.scatter + np.outer(absorbed.sums, absorbed.mean)
    gram += np.diag(np.pad(ridge * moments.scatter.diagonal(), (1, 0)))
    free_terms = [
        0,
        *(1 + term for term in np.flatnonzero(moments.varies) if term != label_idx),
    ]
    coefs = np.zeros(len(gram))
    coefs[free_terms] = -solve_normal_equations(
        gram[np.ix_(free_terms, free_terms)], gram[free_terms, 1 + label_idx]
    )
    coefs[1 + label_idx] = 1.0
    return coefs
