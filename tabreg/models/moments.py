"""Sufficient statistics for linear models, computed in one pass over a table.

Least squares depends only on the row count, sums and cross products, which can be merged across
tasks. Computing them for each *part* of a table (a row subset such as a train/test split, a fold
or a month) allows any number of linear models to be fitted without rescanning the data. Categorical
levels are discovered during the same pass, so no vocabulary has to be fitted first.

Each task aggregates its rows with NumPy: as SQL aggregates, the cross products of fifty numeric
columns alone would need over a thousand expressions.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.errors import TooManyLevelsError
from tabreg.functions.batches import coalesce_batches, register_pickle_by_value
from tabreg.functions.columns import as_level, as_number

register_pickle_by_value(__name__)

# The scatter matrix for this many terms takes 128 MB.
MAX_TERMS = 4096
_FAN_IN = 16
_PARTIAL_SCHEMA = "part bigint, moments binary"


@dataclass(frozen=True)
class Moments:
    """Count, sums and centred cross products of numeric terms followed by one indicator term per level.

    Attributes:
        n: The number of rows.
        levels: The ``(column, level)`` of each indicator term.
        sums: Each term's sum, which for an indicator is the exact count of its level.
        scatter: The mean-centred cross products. Centring preserves precision when a column's
            variation is small relative to its magnitude.
        low: The minimum of each numeric term.
        high: The maximum of each numeric term.
    """

    n: int
    levels: list[tuple[str, str]]
    sums: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """Each term's mean."""
        return self.sums / self.n

    @property
    def level_counts(self) -> dict[tuple[str, str], int]:
        """The row count of each observed level."""
        return {
            level: int(count)
            for level, count in zip(self.levels, self.sums[len(self.low) :])
            if count
        }

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant terms, using exact checks because the variance is subject to rounding error."""
        counts = self.sums[len(self.low) :]
        return np.concatenate(
            [self.low < self.high, (counts > 0) & (counts < self.n)]
        ) & (self.scatter.diagonal() > 0)

    def over(self, levels: Sequence[tuple[str, str]]) -> Moments:
        """Reindex the indicator terms to ``levels``, filling absent levels with zeros."""
        n_numbers = len(self.low)
        level_to_idx = {
            level: idx for idx, level in enumerate(self.levels, start=n_numbers)
        }
        indices = [
            *range(n_numbers),
            *(level_to_idx.get(level, -1) for level in levels),
        ]
        sums = np.append(self.sums, 0.0)
        scatter = np.pad(self.scatter, (0, 1))
        return Moments(
            self.n,
            list(levels),
            sums[indices],
            scatter[np.ix_(indices, indices)],
            self.low,
            self.high,
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        levels = list(dict.fromkeys(self.levels + other.levels))
        left = self.over(levels)
        right = other.over(levels)
        n = left.n + right.n
        delta = left.mean - right.mean
        scatter = (
            left.scatter
            + right.scatter
            + np.outer(delta, delta) * (left.n * right.n / n)
        )
        low = np.minimum(left.low, right.low)
        high = np.maximum(left.high, right.high)
        return Moments(n, levels, left.sums + right.sums, scatter, low, high)

    def to_document(self) -> dict:
        """Return the moments as a JSON-serializable dict."""
        return {
            name: value.tolist() if isinstance(value, np.ndarray) else value
            for name, value in vars(self).items()
        }

    @classmethod
    def from_document(cls, document: dict) -> Moments:
        """Deserialize moments from the output of ``to_document``."""
        arrays = {
            name: np.array(document[name])
            for name in ("sums", "scatter", "low", "high")
        }
        return cls(
            document["n"], [tuple(level) for level in document["levels"]], **arrays
        )


def compute_moments(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str] = (),
    parts: Sequence[Column] = (),
) -> dict[int, Moments]:
    """Compute the moments of each non-empty part of ``df``. All columns used must contain only valid values.

    Each expression in ``parts`` assigns a part ID to every row; by default, all rows belong to
    part 0. Task results are merged by tree aggregation, so the driver collects only one matrix per part.
    """
    parts = [expr.cast("bigint") for expr in parts or [F.lit(0)]]
    inputs = [*parts, *map(as_number, numeric_cols), *map(as_level, categories)]
    summarize = partial(
        _summarize_task,
        n_parts=len(parts),
        n_numbers=len(numeric_cols),
        categories=list(categories),
    )
    input_df = df.select(*inputs).toDF(*[f"input_{i}" for i in range(len(inputs))])
    partials = input_df.mapInArrow(summarize, _PARTIAL_SCHEMA)
    n_reducers = df.sparkSession.sparkContext.defaultParallelism
    while n_reducers > _FAN_IN:
        partials = partials.repartition(
            "part", F.spark_partition_id() % n_reducers
        ).mapInArrow(_merge_task, _PARTIAL_SCHEMA)
        n_reducers //= _FAN_IN
    merged_df = partials.repartition("part").mapInArrow(_merge_task, _PARTIAL_SCHEMA)
    totals = _merge_moments(_unpack(merged_df.toArrow().to_batches()))
    if totals is None:
        raise _too_many_terms_error()
    return totals


def validate_term_count(n_terms: int) -> None:
    """Raise ``TooManyLevelsError`` if ``n_terms`` exceeds the scatter matrix size limit, ``MAX_TERMS``."""
    if n_terms > MAX_TERMS:
        raise _too_many_terms_error()


def _too_many_terms_error() -> TooManyLevelsError:
    return TooManyLevelsError(
        f"an exact fit takes up to {MAX_TERMS} numbers and levels; use fit_many_levels or the iterative solver"
    )


def _summarize_block(
    numeric: np.ndarray, codes: list[np.ndarray], levels: list[list[tuple[str, str]]]
) -> Moments:
    """Compute the moments of ``numeric``, shaped (columns, rows), and of ``codes`` that index into ``levels``."""
    n_numbers, n = numeric.shape
    counts = [
        np.bincount(code, minlength=len(col_levels))
        for code, col_levels in zip(codes, levels)
    ]
    sums = np.concatenate([numeric.sum(axis=1), *counts])
    offsets = np.cumsum([n_numbers, *map(len, levels)])
    spans = [slice(start, end) for start, end in zip(offsets, offsets[1:])]

    centred = numeric - sums[:n_numbers, None] / n
    upper = np.zeros((len(sums), len(sums)))
    upper[:n_numbers, :n_numbers] = centred @ centred.T
    for i, (code, count, span) in enumerate(zip(codes, counts, spans)):
        upper[:n_numbers, span] = [
            np.bincount(code, values, len(count)) for values in centred
        ]
        for j in range(i + 1):
            expected = np.outer(counts[j], count) / n
            observed = np.bincount(
                codes[j] * len(count) + code, minlength=expected.size
            )
            upper[spans[j], span] = observed.reshape(expected.shape) - expected
    scatter = np.triu(upper) + np.triu(upper, 1).T
    all_levels = [level for col_levels in levels for level in col_levels]
    return Moments(
        n, all_levels, sums, scatter, numeric.min(axis=1), numeric.max(axis=1)
    )


def _summarize_batches(
    batches: Iterable[pa.RecordBatch],
    n_parts: int,
    n_numbers: int,
    categories: list[str],
) -> Iterator[tuple[int, Moments] | None]:
    for batch in coalesce_batches(batches):
        numeric = np.array(
            [array.to_numpy() for array in batch.columns[n_parts : n_parts + n_numbers]]
        )
        encoded = [
            array.dictionary_encode() for array in batch.columns[n_parts + n_numbers :]
        ]
        if n_numbers + sum(len(array.dictionary) for array in encoded) > MAX_TERMS:
            yield None
            return
        codes = [array.indices.to_numpy().astype(np.intp) for array in encoded]
        levels = [
            [(name, level) for level in array.dictionary.to_pylist()]
            for name, array in zip(categories, encoded)
        ]
        for part_ids in (array.to_numpy() for array in batch.columns[:n_parts]):
            for part_id in np.unique(part_ids):
                rows = np.flatnonzero(part_ids == part_id)
                yield int(part_id), _summarize_block(
                    numeric.take(rows, 1), [code[rows] for code in codes], levels
                )


def _merge_moments(
    partials: Iterable[tuple[int, Moments] | None],
) -> dict[int, Moments] | None:
    """Merge partial moments by part. Return ``None`` as soon as the term count is known to exceed ``MAX_TERMS``."""
    totals: dict[int, Moments] = {}
    seen_levels = set()
    for partial_result in partials:
        if partial_result is None:
            return None
        part_id, moments = partial_result
        seen_levels.update(moments.levels)
        if len(moments.low) + len(seen_levels) > MAX_TERMS:
            return None
        totals[part_id] = totals[part_id] + moments if part_id in totals else moments
    return totals


def _pack(totals: dict[int, Moments] | None) -> pa.RecordBatch:
    payloads = (
        [None]
        if totals is None
        else [pickle.dumps((part_id, vars(total))) for part_id, total in totals.items()]
    )
    part_ids = pa.array([None] if totals is None else list(totals), pa.int64())
    return pa.record_batch(
        {"part": part_ids, "moments": pa.array(payloads, pa.binary())}
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Moments] | None]:
    for payload in (value for batch in batches for value in batch["moments"]):
        if payload.is_valid:
            part_id, fields = pickle.loads(payload.as_py())
            yield part_id, Moments(**fields)
        else:
            yield None


def _summarize_task(
    batches: Iterable[pa.RecordBatch], **layout
) -> Iterator[pa.RecordBatch]:
    yield _pack(_merge_moments(_summarize_batches(batches, **layout)))


def _merge_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _pack(_merge_moments(_unpack(batches)))
