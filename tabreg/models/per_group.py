"""Fit a separate generalized linear model for each group in a table.

A group's raw rows are never collected in one place. Each task pre-aggregates its rows into per-group
*summaries*, which are shuffled and merged, and the resulting small systems are solved in batches.
Even a heavily skewed key therefore shuffles only a few summaries per task.

A summary holds the row count, a reference row (``anchor``) and ``spread``: the offsets of the means
from the anchor, followed by the centred cross products. Using an actual row as the origin is exact for
a constant column and numerically stable for a nearly constant one. A single-row summary has an empty
``spread`` and shuffles only its own values; SQL's ``covar_pop`` buffers would be twenty times as large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tabreg.config import Settings
from tabreg.functions.batches import coalesce_batches, register_pickle_by_value
from tabreg.functions.columns import as_number, array_literal
from tabreg.functions.validity import canonical
from tabreg.models.linear import INTERCEPT

register_pickle_by_value(__name__)

_MIN_RIDGE = 1e-10


def fit_glm_per_group(
    df: DataFrame,
    key: str,
    predictors: Sequence[str],
    target: str,
    reg_param: float = Settings.reg_param,
) -> DataFrame:
    """Fit one model per ``key``, returning ``n_rows`` and the ``weight`` of each numeric predictor and ``(intercept)``.

    All predictor and target values must be valid. A predictor that is constant within a group gets
    a weight of 0 for that group. If a group's label is constant, all its predictor weights are 0.
    """
    row_stats = df.select(
        canonical(df.schema[key]).alias("key"),
        F.expr("1L AS n_rows"),
        F.array(*map(as_number, [*predictors, target])).alias("anchor"),
        F.expr("CAST(array() AS ARRAY<DOUBLE>) AS spread"),
    )
    summaries = (
        row_stats.mapInArrow(_merge_summaries_task, row_stats.schema)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    schema = StructType(row_stats.schema.fields[:2]).add(
        "weights", ArrayType(DoubleType())
    )
    weights_df = summaries.mapInArrow(partial(_solve_task, reg_param=reg_param), schema)
    term_names = array_literal([*predictors, INTERCEPT], "string")
    return weights_df.selectExpr(
        "key", "n_rows", "posexplode(weights) AS (term, weight)"
    ).select(
        F.col("key").alias(key),
        term_names[F.col("term")].alias("column_name"),
        "n_rows",
        "weight",
    )


def _merge_summaries_task(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(_merge_summaries, coalesce_batches(batches))


def _solve_task(
    batches: Iterable[pa.RecordBatch], reg_param: float
) -> Iterator[pa.RecordBatch]:
    """Fit models from summaries sorted by key, carrying over each batch's last group as it may span batches."""
    carryover = []
    for batch in batches:
        groups = _merge_summaries(pa.concat_batches([*carryover, batch]))
        carryover = [groups[-1:]]
        if groups.num_rows > 1:
            yield _solve_groups(groups[:-1], reg_param)
    for groups in carryover:
        yield _solve_groups(groups, reg_param)


def _unpack(
    summaries: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return row counts, anchors, mean offsets and, for multi-row summaries only, upper-triangular cross products."""
    n_rows = summaries["n_rows"].to_numpy()
    anchors = summaries["anchor"].flatten().to_numpy().reshape(len(n_rows), -1)
    n_terms = anchors.shape[1]
    spreads = (
        summaries["spread"]
        .flatten()
        .to_numpy()
        .reshape(-1, n_terms + n_terms * (n_terms + 1) // 2)
    )
    mean_offsets = np.zeros_like(anchors)
    mean_offsets[n_rows > 1] = spreads[:, :n_terms]
    return n_rows, anchors, mean_offsets, spreads[:, n_terms:]


def _lists(matrix: np.ndarray, row_mask: np.ndarray) -> pa.ListArray:
    """Convert each row of ``matrix`` to an Arrow list, which is empty where ``row_mask`` is false."""
    offsets = np.concatenate([[0], np.cumsum(row_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix[row_mask].ravel())


def _merge_summaries(summaries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge summaries by key, preserving the order in which keys first appear."""
    keys = summaries["key"].dictionary_encode(null_encoding="encode")
    group = keys.indices.to_numpy().astype(np.intp)
    n_rows, anchors, mean_offsets, scatters = _unpack(summaries)
    group_sizes = np.bincount(group, n_rows)
    group_anchors = np.empty((len(group_sizes), anchors.shape[1]))
    group_anchors[group] = anchors

    offsets = anchors - group_anchors[group] + mean_offsets
    group_offsets = np.column_stack(
        [np.bincount(group, n_rows * offset) / group_sizes for offset in offsets.T]
    )
    delta = np.ascontiguousarray((offsets - group_offsets[group]).T) * np.sqrt(n_rows)
    scatter = np.column_stack(
        [
            np.bincount(group, delta[i] * delta[j])
            for i, j in zip(*np.triu_indices(len(delta)))
        ]
    )
    np.add.at(scatter, group[n_rows > 1], scatters)

    spread = _lists(np.hstack([group_offsets, scatter]), group_sizes > 1)
    columns = [
        keys.dictionary,
        group_sizes.astype(np.int64),
        _lists(group_anchors, group_sizes > 0),
        spread,
    ]
    return pa.record_batch(columns, schema=summaries.schema)


def _solve_groups(groups: pa.RecordBatch, reg_param: float) -> pa.RecordBatch:
    """Solve for each group's ``weights`` (intercept last) from its merged summary, whose last term is the label."""
    n_rows, anchors, mean_offsets, scatters = _unpack(groups)
    means = anchors + mean_offsets
    n_groups, n_terms = means.shape
    row_idx, col_idx = np.triu_indices(n_terms)
    packed_cov = np.zeros((n_groups, len(row_idx)))
    packed_cov[n_rows > 1] = scatters / n_rows[n_rows > 1, None]
    covariances = np.empty((n_groups, n_terms, n_terms))
    covariances[:, row_idx, col_idx] = covariances[:, col_idx, row_idx] = packed_cov

    # Use an infinite standard deviation for constant terms so their correlations and weights become 0.
    variances = packed_cov[:, row_idx == col_idx]
    std = np.sqrt(np.where(variances > 0, variances, np.inf))
    feature_std, label_std = std[:, :-1], std[:, -1:]
    correlations = (
        covariances[:, :-1, :-1] / feature_std[:, :, None] / feature_std[:, None, :]
    )
    l2_penalties = np.maximum(reg_param / label_std, _MIN_RIDGE)[:, :, None] * np.eye(
        n_terms - 1
    )
    rhs = covariances[:, :-1, -1] / feature_std
    weights = (
        np.linalg.solve(correlations + l2_penalties, rhs[:, :, None])[:, :, 0]
        / feature_std
        + 0.0
    )
    intercepts = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    solutions = _lists(np.column_stack([weights, intercepts]), n_rows > 0)
    return groups.select(["key", "n_rows"]).append_column("weights", solutions)
