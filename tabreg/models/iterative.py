"""Fit linear models with any number of features using MLlib's L-BFGS on sparse vectors, one pass per iteration."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.errors import NotConvergedError
from tabreg.models.level_weights import HighCardinalityModel
from tabreg.models.penalty import Penalty
from tabreg.operators.encoding import Encoding, label_column
from tabreg.operators.levels import LEVEL, count_levels
from tabreg.operators.model_tables import encode_by_layout, feature_layout
from tabreg.operators.roles import Roles
from tabreg.operators.splitting import TrainTestSplit
from tabreg.sources.storage import stored


def fit_iteratively(
    split: TrainTestSplit, roles: Roles, n_train: int, penalty: Penalty
) -> HighCardinalityModel:
    """Fit on the ``n_train`` training rows. Only the weights are collected to the driver; levels stay distributed."""
    layout = stored(feature_layout(split.rows, roles))
    if layout.count():
        weights, intercept = _minimise(
            encode_by_layout(split.train, roles, layout), n_train, penalty
        )
    else:
        label_mean = split.train.agg(F.avg(label_column(roles))).first()[0]
        weights = np.zeros(0)
        intercept = label_mean if penalty.fit_intercept else 0.0

    weights_df = layout.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(weights)), "weight": weights})
    )
    levels = count_levels(split.rows, roles.categorical).join(
        layout.join(weights_df, "slot"), list(LEVEL), "left"
    )
    level_weights = levels.selectExpr(
        *LEVEL,
        "n_rows",
        "slot IS NOT NULL AS has_slot",
        "coalesce(weight, 0) AS weight",
    )
    numeric_weights = weights[len(weights) - len(roles.continuous) :].tolist()
    encoding = Encoding({}, list(roles.continuous))
    return HighCardinalityModel(
        encoding,
        numeric_weights,
        intercept,
        roles.categorical,
        stored(level_weights),
        n_train,
    )


def _minimise(
    train_df: DataFrame, n_train: int, penalty: Penalty
) -> tuple[np.ndarray, float]:
    # MLlib's iterative solver scales by the sample standard deviation, whereas ``Penalty`` uses the population one.
    std_ratio = math.sqrt(1 - 1 / n_train) or 1.0
    lasso = penalty.lasso * (std_ratio if penalty.standardize else 1)
    ridge = penalty.ridge * (std_ratio if penalty.standardize else 1 / std_ratio)
    model = LinearRegression(
        solver="l-bfgs",
        regParam=lasso + ridge,
        elasticNetParam=lasso / (lasso + ridge) if lasso else 0.0,
        standardization=penalty.standardize,
        fitIntercept=penalty.fit_intercept,
        maxIter=penalty.max_iter,
        tol=1e-10,
    ).fit(train_df)
    if model.summary.totalIterations >= penalty.max_iter:
        raise NotConvergedError(
            f"the weights have not settled after {penalty.max_iter} iterations; raise max_iter"
        )
    return model.coefficients.toArray(), model.intercept
