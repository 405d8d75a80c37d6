"""Build and reshape model tables, which have ``id``, ``label`` and an MLlib ``features`` vector per row."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabreg.errors import TooManyLevelsError
from tabreg.functions.columns import (
    as_level,
    as_number,
    array_literal,
    quoted,
    create_local_dataframe,
)
from tabreg.operators.encoding import SCORED, Encoding, fit_encoding, id_and_label
from tabreg.operators.levels import LEVEL, index_levels, look_up
from tabreg.operators.roles import Roles
from tabreg.sources.storage import checkpoint_table

_LAYOUT_SCHEMA = "slot int, column_name string, column_value string, n_non_zero bigint"


def model_table(
    df: DataFrame, roles: Roles, encoding: Encoding, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a model table using a fitted ``encoding``. Rows that can't be encoded raise when an action runs."""
    indexed_df = encoding.index(df, [*id_and_label(roles), *keep])
    error_message = F.concat_ws(
        " ",
        F.lit("cannot encode a row with"),
        "status",
        F.lit("values; its id is"),
        "id",
    )
    is_encodable = F.assert_true(F.col("status") == SCORED, error_message).isNull()
    return encoding.assemble(indexed_df.filter(is_encodable)).select(
        "id", "label", "features", *keep
    )


def encode_rows(df: DataFrame, roles: Roles, keep: Sequence[str] = ()) -> DataFrame:
    """Fit an encoding of any cardinality on valid rows and return their model table. Scans ``df`` twice."""
    try:
        encoding = fit_encoding(df, roles)
    except TooManyLevelsError:
        return encode_by_layout(
            df, roles, checkpoint_table(feature_layout(df, roles)), keep
        )
    return model_table(df, roles, encoding, keep)


def encode_by_layout(
    df: DataFrame, roles: Roles, layout_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the same vectors as ``model_table`` from a materialized ``feature_layout``, without collecting it."""
    n_slots = layout_df.count()
    encoded_df = df.select(
        *id_and_label(roles),
        *keep,
        F.array(*map(as_level, roles.categorical)).alias("levels"),
        F.array(*map(as_number, roles.continuous)).alias("numbers"),
        F.array().alias("hot"),
    )
    for position, name in enumerate(roles.categorical):
        slots_df = layout_df.filter(F.col("column_name") == name).selectExpr(
            "column_value", "n_non_zero AS n_rows", "slot"
        )
        joined_df = look_up(
            encoded_df.withColumn("column_value", F.col("levels")[position]),
            slots_df,
            ["column_value"],
        )
        encoded_df = joined_df.withColumn(
            "hot", F.expr("array_compact(concat(hot, array(slot)))")
        ).drop("slot")
    indices = F.concat(
        "hot", array_literal(range(n_slots - len(roles.continuous), n_slots), "int")
    )
    values = F.expr("concat(array_repeat(1D, size(hot)), numbers)")
    return encoded_df.select(
        "id", "label", _sparse_vector(n_slots, indices, values).alias("features"), *keep
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark SQL has no function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *[value.alias(name) for name, value in fields.items()]
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]


def feature_layout(df: DataFrame, roles: Roles) -> DataFrame:
    """Map each vector ``slot`` to its ``column_name`` and ``column_value`` in a single pass over valid rows.

    ``n_non_zero`` is the number of rows with a non-zero value in the slot.
    """
    # Count non-zero values by treating each continuous column as a single-level category that is null at 0.
    non_zero_exprs = [
        f"if(CAST({quoted(name)} AS DOUBLE) != 0, '', NULL) AS {quoted(name)}"
        for name in roles.continuous
    ]
    index_df = index_levels(
        df.selectExpr(*map(quoted, roles.categorical), *non_zero_exprs),
        roles.predictors,
    )
    top_levels = (
        index_df.filter("level_index = 0")
        .select("column_name", "n_levels", "n_rows")
        .collect()
    )
    widths = {name: n_levels - 1 for name, n_levels, _ in top_levels}
    non_zero_counts = {name: n_rows for name, _, n_rows in top_levels}

    offsets = list(
        itertools.accumulate(
            (widths.get(name, 0) for name in roles.categorical), initial=0
        )
    )
    position = (
        F.array_position(
            array_literal(roles.categorical, "string"), F.col("column_name")
        )
        - 1
    )
    slot = array_literal(offsets, "int")[position] + F.col("level_index")
    indicators_df = index_df.filter("level_index < n_levels - 1").select(
        slot, *LEVEL, "n_rows"
    )
    continuous_slots = [
        (slot, name, None, non_zero_counts.get(name, 0))
        for slot, name in enumerate(roles.continuous, offsets[-1])
    ]
    return create_local_dataframe(
        df.sparkSession, continuous_slots, _LAYOUT_SCHEMA
    ).union(indicators_df)


def slot_names(n_slots: int) -> tuple[str, ...]:
    """Return the names of the slot columns produced by ``spread_features``."""
    return tuple(f"slot_{slot}" for slot in range(n_slots))


def spread_features(df: DataFrame, n_slots: int) -> DataFrame:
    """Expand ``features`` into one numeric column per slot, the scoring input for ``Holdout.of_encoded`` models."""
    passthrough_cols = [quoted(name) for name in df.columns if name != "features"]
    array_df = df.withColumn("features", vector_to_array(F.col("features")))
    return array_df.selectExpr(
        *passthrough_cols,
        *[
            f"features[{slot}] AS {name}"
            for slot, name in enumerate(slot_names(n_slots))
        ],
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per non-zero slot, with ``n_slots``, ``slot`` and ``slot_value``.

    Sparse vectors are not densified, so the cost doesn't grow with their dimension.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name != "features"]
    unwrapped_df = df.select(
        *passthrough_cols, F.unwrap_udt("features").alias("_vector")
    )
    exploded_df = unwrapped_df.selectExpr(
        "*", "posexplode(_vector.values) AS (_position, slot_value)"
    )
    return exploded_df.filter("slot_value != 0").selectExpr(
        *passthrough_cols,
        "coalesce(_vector.size, size(_vector.values)) AS n_slots",
        "coalesce(_vector.indices[_position], _position) AS slot",
        "slot_value",
    )
