"""Incremental sufficient statistics for the generalized linear model, supporting any number of categorical levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import as_level, as_number
from tabreg.models.level_weights import HighCardinalityModel
from tabreg.models.linear import LinearFitter, LinearModel
from tabreg.models.many_levels import absorb_levels
from tabreg.models.moments import Moments, compute_moments, validate_term_count
from tabreg.models.penalty import Penalty
from tabreg.operators.encoding import Encoding, Slot
from tabreg.operators.levels import LEVEL
from tabreg.operators.roles import Roles
from tabreg.sources.snapshots import Snapshot
from tabreg.sources.storage import cached

_LEVELS_TYPE = "array<struct<column_name:string,column_value:string>>"


def _term_struct(name: Column, level: Column, total: Column) -> Column:
    return F.struct(name, level, total).cast(
        "struct<term_name:string,term_value:string,total:double>"
    )


@dataclass(frozen=True)
class LevelSums:
    """Moments of the numeric columns (``numbers``, label last) and a ``table`` of each term's ``total`` per level.

    A term is a numeric column minus its fixed ``origin`` (for numerical stability), or a level's 0/1 indicator.
    """

    roles: Roles
    numbers: Moments
    origin: Sequence[float]
    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, roles: Roles, previous: LevelSums | None = None
    ) -> LevelSums | None:
        """Aggregate validated rows in two passes and merge with ``previous``. Return ``None`` if ``df`` is empty."""
        names = [*roles.continuous, roles.target]
        numeric_moments = compute_moments(df, names).get(0)
        if numeric_moments is None:
            return None
        origin = previous.origin if previous else numeric_moments.mean.tolist()
        levels = F.array(
            *[F.struct(F.lit(name), as_level(name)) for name in roles.categorical]
        ).cast(_LEVELS_TYPE)
        sums = [
            _term_struct(F.lit(name), F.lit(None), F.sum(as_number(name) - shift))
            for name, shift in zip(names, origin)
        ]
        grouped_df = df.groupBy(levels.alias("levels")).agg(
            F.array(*sums).alias("sums"), F.count("*").alias("n")
        )
        counts = F.transform(
            "levels",
            lambda level: _term_struct(
                level["column_name"], level["column_value"], F.col("n")
            ),
        )
        levels_df = grouped_df.select(
            F.inline("levels"), F.concat("sums", counts).alias("terms")
        )
        terms_df = levels_df.select(*LEVEL, F.inline("terms"))
        if previous:
            numeric_moments = numeric_moments + previous.numbers
            terms_df = terms_df.union(previous.table)
        totals_df = terms_df.groupBy(*LEVEL, "term_name", "term_value").agg(
            F.sum("total").alias("total")
        )
        return cls(roles, numeric_moments, origin, totals_df)

    def save(self, snapshot: Snapshot) -> LevelSums:
        """Write the sums to a snapshot that is being published, and return the persisted copy."""
        snapshot.facts.update(numbers=self.numbers.to_document(), origin=self.origin)
        return replace(self, table=snapshot.write("level-sums", self.table))

    @classmethod
    def load(cls, snapshot: Snapshot, roles: Roles) -> LevelSums:
        """Load the sums that ``save`` wrote to ``snapshot``."""
        metadata = snapshot.facts
        return cls(
            roles,
            Moments.from_document(metadata["numbers"]),
            metadata["origin"],
            snapshot.read("level-sums"),
        )

    def fit_glm(self, reg_param: float) -> LinearModel | HighCardinalityModel:
        """Fit the GLM exactly, with an intercept. The highest-cardinality column's levels stay distributed."""
        roles = self.roles
        if not roles.categorical:
            return LinearFitter(roles, {0: self.numbers}).fit([0], Penalty(reg_param))
        cardinalities = dict(
            self.table.filter("column_name = term_name")
            .groupBy("column_name")
            .count()
            .collect()
        )
        absorbed_col = max(roles.categorical, key=cardinalities.get)
        validate_term_count(
            len(self.origin) + sum(cardinalities.values()) - cardinalities[absorbed_col]
        )
        encoding, terms, means, moments = self._gather_all_but(absorbed_col)

        def sum_where(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("total")).otherwise(0.0))

        n = sum_where(F.col("term_name") == absorbed_col).cast("bigint")
        conditions = [
            (F.col("term_name") == name) & F.col("term_value").eqNullSafe(level)
            for name, level in terms
        ]
        sums = [
            (sum_where(cond) - n * mean).alias(f"sum_{i}")
            for i, (cond, mean) in enumerate(zip(conditions, means))
        ]
        by_level = self.table.filter(F.col("column_name") == absorbed_col).groupBy(
            "column_value"
        )
        with cached(
            by_level.agg(n.alias("n_rows"), n.alias("n_train"), *sums)
        ) as levels_df:
            return absorb_levels(encoding, moments, absorbed_col, levels_df, reg_param)

    def _gather_all_but(
        self, absorbed_col: str
    ) -> tuple[Encoding, list[Slot], list[float], Moments]:
        """Collect the encoding, terms, term means (shifted as in ``table``) and moments, excluding ``absorbed_col``."""
        roles = self.roles
        numeric_moments = self.numbers
        k = len(self.origin)
        rows = self.table.filter(
            (F.col("column_name") != absorbed_col)
            & (F.col("term_name") != absorbed_col)
        ).collect()
        counts = {
            (name, level): total
            for name, level, term_name, _, total in rows
            if name == term_name
        }
        other_cols = tuple(name for name in roles.categorical if name != absorbed_col)
        encoding = Encoding.from_counts(replace(roles, categorical=other_cols), counts)
        terms = [
            *((name, None) for name in (*roles.continuous, roles.target)),
            *encoding.indicators,
        ]
        term_index = {term: i for i, term in enumerate(terms)}
        scatter = np.zeros((len(terms), len(terms)))
        for name, level, term_name, term_value, total in rows:
            if (name, level) in term_index and (term_name, term_value) in term_index:
                scatter[term_index[name, level], term_index[term_name, term_value]] = (
                    total
                )

        sizes = np.array([counts[level] for level in encoding.indicators])
        means = np.append(numeric_moments.mean - self.origin, sizes / numeric_moments.n)
        scatter[k:] -= np.outer(sizes, means)
        scatter[:k, :k], scatter[:k, k:] = numeric_moments.scatter, scatter[k:, :k].T
        moments = replace(
            numeric_moments,
            levels=encoding.indicators,
            sums=np.append(numeric_moments.sums, sizes),
            scatter=scatter,
        )
        return encoding, terms, means.tolist(), moments
