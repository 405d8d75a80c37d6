"""Exploratory analysis of a raw table: a cleaning audit and predictor distributions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.cleaning import (
    AUDIT_COUNTS,
    audit_from_counts,
    clean_from_counts,
    count_row_occurrences,
)
from tabreg.operators.profiling import (
    COUNTS,
    DISTRIBUTION,
    category_profile,
    numeric_profile,
)
from tabreg.operators.roles import Roles, describe_roles
from tabreg.sources.storage import stored


@dataclass(frozen=True)
class ExplorationReport:
    """Cleaning and profiling results for a raw table.

    Attributes:
        roles: The id, the target, and the lists of categorical and continuous predictors.
        columns: Every column's type and role.
        clean: The table with duplicate and empty rows removed.
        audit: Total and distinct row counts before and after cleaning.
        numeric: The ``numeric_profile`` of the continuous predictors.
        categories: The mean target per level of the categorical predictors.
    """

    roles: Roles
    columns: DataFrame
    clean: DataFrame
    audit: DataFrame
    numeric: DataFrame
    categories: DataFrame

    def figures(self) -> DataFrame:
        """Union the audit and both profiles in long format: ``section``, ``column_name``, ``item`` and ``figure``."""

        def unpivot_section(
            name: str, df: DataFrame, stat_names: tuple[str, ...]
        ) -> DataFrame:
            stat_columns = [
                F.col(stat_name).cast("double").alias(stat_name)
                for stat_name in stat_names
            ]
            return df.unpivot("column_name", stat_columns, "item", "figure").select(
                F.lit(name).alias("section"), "*"
            )

        audit_df = unpivot_section(
            "rows",
            self.audit.withColumn("column_name", F.lit(None).cast("string")),
            AUDIT_COUNTS,
        )
        levels_df = self.categories.select(
            F.lit("category"), "column_name", "column_value", "target_mean"
        )
        return audit_df.union(
            unpivot_section("numeric", self.numeric, COUNTS + DISTRIBUTION)
        ).union(levels_df)


def explore(df: DataFrame, roles: Roles) -> ExplorationReport:
    """Clean and profile ``df``. It is read and deduplicated once, regardless of the number of columns."""
    row_counts_df = stored(count_row_occurrences(df))
    clean_df = clean_from_counts(row_counts_df)
    return ExplorationReport(
        roles=roles,
        columns=describe_roles(df, roles),
        clean=clean_df,
        audit=audit_from_counts(row_counts_df),
        numeric=numeric_profile(clean_df, roles.continuous),
        categories=category_profile(clean_df, roles.categorical, roles.target),
    )
