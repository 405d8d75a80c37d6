"""Train/test splitting and split diagnostics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.config import Settings
from tabreg.functions.columns import as_number, column, create_local_dataframe, unpivot
from tabreg.functions.draws import uniform_by_id, uniform_by_row
from tabreg.operators.roles import Roles
from tabreg.sources.storage import checkpoint_table

TRAIN = "train"
TEST = "test"
REJECTED = "rejected"

_UNPIVOTED_VALUE_TYPE = "struct<column_value:string,value:double>"


@dataclass(frozen=True)
class TrainTestSplit:
    """A DataFrame and the expression that assigns each row to a split.

    The train and test sets are filters, so they need no shuffle and are pushed down to the scan.
    """

    rows: DataFrame
    side: Column

    @property
    def train(self) -> DataFrame:
        """The training rows, with all columns."""
        return self.rows.filter(self.side == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test rows, with all columns."""
        return self.rows.filter(self.side == TEST)

    def counts(self) -> dict[str, int]:
        """Count the rows in each split in a single pass."""
        return {
            TRAIN: 0,
            TEST: 0,
            **dict(self.rows.groupBy(self.side).count().collect()),
        }


def split_rows(
    df: DataFrame, id_column: str, settings: Settings = Settings()
) -> TrainTestSplit:
    """Split ``df`` without stratification, deterministically across runs and clusters.

    A keyed split keeps rows with the same id together and marks rows with a null id as
    ``rejected``. A random split assigns each distinct row independently.
    """
    if settings.split_mode == "random":
        return TrainTestSplit(
            df,
            _assign_split(uniform_by_row(df.columns, settings.random_state), settings),
        )
    split_expr = _assign_split(
        uniform_by_id(id_column, settings.random_state), settings
    )
    return TrainTestSplit(
        df, F.when(column(id_column).isNull(), REJECTED).otherwise(split_expr)
    )


def _assign_split(random_value: Column, settings: Settings) -> Column:
    return F.when(random_value < settings.train_split, TRAIN).otherwise(TEST)


def count_by_id_and_split(
    df: DataFrame, id_column: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute ``n_rows`` per ``id`` and ``side``. A keyed split aggregates first, so each id is hashed once."""
    if settings.split_mode == "random":
        split_expr = split_rows(df, id_column, settings).side
        return df.groupBy(column(id_column).alias("id"), split_expr.alias("side")).agg(
            F.count("*").alias("n_rows")
        )
    id_counts_df = df.groupBy(column(id_column).alias("id")).agg(
        F.count("*").alias("n_rows")
    )
    return id_counts_df.select(
        "id", split_rows(id_counts_df, "id", settings).side.alias("side"), "n_rows"
    )


def split_sizes(
    df: DataFrame, id_column: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute exact ``n_rows`` and ``n_ids`` for the train, test and rejected splits, with zeros if empty."""
    by_split = count_by_id_and_split(df, id_column, settings).groupBy("side")
    sizes_df = by_split.agg(
        F.sum("n_rows").alias("n_rows"), F.count("id").alias("n_ids")
    )
    splits_df = create_local_dataframe(
        df.sparkSession, [(TRAIN,), (TEST,), (REJECTED,)], "side string"
    )
    return splits_df.join(sizes_df, "side", "left").fillna(0)


def split_balance(split: TrainTestSplit, roles: Roles) -> DataFrame:
    """Compute ``train_mean`` and ``test_mean``: target and continuous means, and categorical level proportions."""

    def build_struct(level: Column, value: Column) -> Column:
        return F.struct(
            level.cast("string").alias("column_value"), value.alias("value")
        )

    numeric_columns = [*roles.continuous, roles.target]
    structs = {
        name: build_struct(column(name), F.lit(1.0)) for name in roles.categorical
    }
    structs |= {
        name: build_struct(F.lit(None), as_number(name)) for name in numeric_columns
    }
    values_df = unpivot(
        split.rows,
        structs,
        "cell",
        _UNPIVOTED_VALUE_TYPE,
        keep=[split.side.alias("side")],
    )
    # Placeholder rows belong to neither split and keep each numeric column in the output even for empty input.
    placeholder_df = create_local_dataframe(
        values_df.sparkSession, zip(numeric_columns), "column_name string"
    )
    by_level = values_df.unionByName(placeholder_df, allowMissingColumns=True).groupBy(
        "column_name", "cell.column_value"
    )

    split_names = (TRAIN, TEST)
    sums = [
        F.expr(f"sum(if(side = '{name}', cell.value, 0)) AS {name}_sum")
        for name in split_names
    ]
    counts = [
        F.expr(f"count(if(side = '{name}', cell.value, NULL)) AS {name}_rows")
        for name in split_names
    ]
    levels_df = checkpoint_table(by_level.agg(*sums, *counts))
    totals_df = levels_df.groupBy("column_name").agg(
        *[F.sum(f"{name}_rows").alias(f"{name}_total") for name in split_names]
    )
    means = [
        F.try_divide(f"{name}_sum", f"{name}_total").alias(f"{name}_mean")
        for name in split_names
    ]
    return levels_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name", "column_value", *means
    )
