"""Encode predictor columns as feature vectors.

Each vector contains the one-hot encoded categorical columns, with the least frequent level of
each dropped, followed by the unscaled continuous columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.errors import TooManyLevelsError
from tabreg.functions.columns import (
    as_level,
    as_number,
    column,
    array_literal,
    quoted,
    create_local_dataframe,
)
from tabreg.functions.validity import all_valid
from tabreg.operators.levels import LEVEL, count_levels
from tabreg.operators.roles import Roles, resolve_column_name
from tabreg.sources.storage import cached

Slot = tuple[str, str | None]

MAX_VOCABULARY_BYTES = 64 * 2**20
SCORED = "scored"
MISSING = "missing"
UNSEEN = "unseen"

_LEVEL_BYTES = 64
_MAX_INLINE_LEVELS = 64


@dataclass(frozen=True)
class Encoding:
    """Fitted feature layout: categorical levels in descending frequency order, plus the continuous columns."""

    levels: Mapping[str, Sequence[str]]
    continuous: Sequence[str]

    @classmethod
    def from_counts(
        cls, roles: Roles, counts: Mapping[tuple[str, str], int]
    ) -> Encoding:
        """Build an encoding with levels sorted by descending count, breaking ties by ascending code point."""
        levels = {name: [] for name in roles.categorical}
        for name, level in sorted(counts, key=lambda key: (-counts[key], key[1])):
            levels[name].append(level)
        return cls(levels, list(roles.continuous))

    @cached_property
    def indicators(self) -> list[tuple[str, str]]:
        """The (column, level) pair for each one-hot slot."""
        return [
            (name, level)
            for name, levels in self.levels.items()
            for level in levels[:-1]
        ]

    @cached_property
    def slots(self) -> list[Slot]:
        """The (column, level) pair for each vector slot; the level is ``None`` for continuous columns."""
        return self.indicators + [(name, None) for name in self.continuous]

    @property
    def predictors(self) -> list[str]:
        """Predictor column names, categorical followed by continuous."""
        return [*self.levels, *self.continuous]

    @property
    def index_columns(self) -> list[str]:
        """Names of the level index columns produced by ``index``, one per categorical column."""
        return [f"_index_{position}" for position in range(len(self.levels))]

    @property
    def number_columns(self) -> list[str]:
        """Names of the numeric columns produced by ``index``, one per continuous column."""
        return [f"_number_{position}" for position in range(len(self.continuous))]

    def without(self, columns: Collection[str]) -> Encoding:
        """Return a copy of this encoding that excludes ``columns``."""
        levels = {
            name: levels for name, levels in self.levels.items() if name not in columns
        }
        return Encoding(
            levels, [name for name in self.continuous if name not in columns]
        )

    def index(self, df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Index the predictors, returning ``keep``, ``status``, ``index_columns`` and ``number_columns``.

        The status is ``missing`` if any predictor is null, NaN or infinite, else ``unseen`` if any
        level is unknown, else ``scored``. Missing and unseen values are replaced with 0 so downstream
        steps need no special handling. Requires no shuffle and supports streaming DataFrames.
        """
        is_complete = all_valid(
            df, [resolve_column_name(df.schema, name) for name in self.predictors]
        )
        predictors_df = df.select(
            *keep,
            is_complete.alias("_complete"),
            *[
                as_level(name).alias(index_col)
                for name, index_col in zip(self.levels, self.index_columns)
            ],
            *[
                _finite_or_zero(name).alias(value_col)
                for name, value_col in zip(self.continuous, self.number_columns)
            ],
        )
        indexed_df = _lookup_level_indices(
            predictors_df, dict(zip(self.index_columns, self.levels.values()))
        )
        all_known = " AND ".join(f"{name} > 0" for name in self.index_columns) or "true"
        status_sql = f"CASE WHEN NOT _complete THEN '{MISSING}' WHEN {all_known} THEN '{SCORED}' ELSE '{UNSEEN}' END"
        index_exprs = {
            name: F.expr(f"CAST(greatest({name} - 1, 0) AS INT)")
            for name in self.index_columns
        }
        return indexed_df.withColumns(
            {"status": F.expr(status_sql), **index_exprs}
        ).drop("_complete")

    def assemble(self, df: DataFrame) -> DataFrame:
        """Replace the index and numeric columns produced by ``index`` with an MLlib ``features`` vector."""
        sizes = {
            name: len(levels)
            for name, levels in zip(self.index_columns, self.levels.values())
        }
        multi_level_cols = [name for name, size in sizes.items() if size > 1]
        one_hot_cols = [f"_block{name}" for name in multi_level_cols]
        if multi_level_cols:
            # Set the category sizes in the column metadata so fitting OneHotEncoder doesn't scan the data.
            annotated_cols = {
                name: F.col(name).alias(
                    name,
                    metadata={"ml_attr": {"type": "nominal", "num_vals": sizes[name]}},
                )
                for name in multi_level_cols
            }
            df = df.select(
                *[annotated_cols.get(name, quoted(name)) for name in df.columns]
            )
            df = (
                OneHotEncoder(inputCols=multi_level_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=one_hot_cols + self.number_columns, outputCol="features"
        )
        return assembler.transform(df).drop(
            *self.index_columns, *one_hot_cols, *self.number_columns
        )


def _finite_or_zero(name: str) -> Column:
    value_sql = f"CAST({quoted(name)} AS DOUBLE)"
    return F.expr(f"if(abs({value_sql}) < double('inf'), {value_sql}, 0)")


def _lookup_level_indices(
    table: DataFrame, vocabularies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each level with its 1-based index in the column's vocabulary, or 0 or null if not found."""
    index_exprs = {}
    for name, levels in vocabularies.items():
        if len(levels) <= _MAX_INLINE_LEVELS:
            index_exprs[name] = F.array_position(
                array_literal(levels, "string"), F.col(name)
            )
        else:
            # Safe to broadcast: vocabulary size is checked against MAX_VOCABULARY_BYTES at fit time.
            vocab_df = create_local_dataframe(
                table.sparkSession,
                enumerate(levels, start=1),
                f"_place bigint, {name} string",
            )
            table = (
                table.join(F.broadcast(vocab_df), name, "left")
                .drop(name)
                .withColumnRenamed("_place", name)
            )
    return table.withColumns(index_exprs) if index_exprs else table


def fit_encoding(df: DataFrame, roles: Roles) -> Encoding:
    """Fit an encoding by counting the levels of all categorical predictors in a single pass.

    Every model embeds its encoding, so the vocabulary size is checked before collecting it to the driver.
    Above ``MAX_VOCABULARY_BYTES``, use ``encode_rows``, ``fit_many_levels`` or the iterative solver.
    """
    with cached(count_levels(df, roles.categorical)) as counts_df:
        estimated_bytes = F.sum(F.octet_length("column_value") + _LEVEL_BYTES)
        bytes_by_column = Counter(
            dict(counts_df.groupBy("column_name").agg(estimated_bytes).collect())
        )
        if bytes_by_column.total() > MAX_VOCABULARY_BYTES:
            raise TooManyLevelsError(
                f"the column {bytes_by_column.most_common(1)[0][0]!r} has too many levels for a model to carry; "
                "exclude it, or model it with fit_many_levels or the iterative solver"
            )
        names, levels, n_rows = (
            counts_df.select(*LEVEL, "n_rows").toArrow().to_pydict().values()
        )
    return Encoding.from_counts(roles, dict(zip(zip(names, levels), n_rows)))


def label_column(roles: Roles) -> Column:
    """Return the target column cast to double and aliased as ``label``."""
    return as_number(roles.target).alias("label")


def id_and_label(roles: Roles) -> list[Column]:
    """Return the leading ``id`` and ``label`` columns shared by model tables and scored tables."""
    return [column(roles.id).alias("id"), label_column(roles)]
