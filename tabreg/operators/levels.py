"""Count, index and look up the levels of categorical columns of any cardinality.

Vocabularies stay in distributed DataFrames and are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.columns import as_level, as_number, column, unpivot_categorical
from tabreg.sources.storage import checkpoint_table, stored

LEVEL = ("column_name", "column_value")
BROADCAST_BYTES = 32 * 2**20

_FIELD_BYTES = 16
_NUM_SALTS = 4096


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n_rows`` per ``column_name`` and non-null ``column_value``, using exact string matching."""
    levels_df = unpivot_categorical(df, columns).filter("column_value IS NOT NULL")
    return levels_df.groupBy(*LEVEL).agg(F.count("*").alias("n_rows"))


def index_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count_levels`` result with each level's ``level_index`` and its column's ``n_levels``.

    Levels are indexed from 0 per column by descending count, breaking ties by ascending code point.
    A window per column would sort all of its levels in a single task, so this uses a distributed
    sort and offsets each partition by the column's level count in the preceding partitions.
    """
    sorted_df = count_levels(df, columns).orderBy(
        "column_name", F.desc("n_rows"), "column_value"
    )
    # Range partition boundaries are sampled, so checkpoint to keep them stable before counting.
    position_exprs = {
        "run": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    partitioned_df = checkpoint_table(sorted_df.withColumns(position_exprs))
    sizes_df = partitioned_df.groupBy("column_name", "run").agg(
        F.count("*").alias("size"), F.min("position").alias("start")
    )
    column_window = Window.partitionBy("column_name")
    offsets_df = sizes_df.select(
        "column_name",
        "run",
        (
            F.sum("size").over(column_window.orderBy("run"))
            - F.col("size")
            - F.col("start")
        ).alias("offset"),
        F.sum("size").over(column_window).cast("int").alias("n_levels"),
    )
    # Safe to broadcast: ``offsets_df`` has at most one row per partition plus one per column.
    joined_df = partitioned_df.join(F.broadcast(offsets_df), ["column_name", "run"])
    return joined_df.selectExpr(
        *LEVEL, "n_rows", "CAST(position + offset AS INT) AS level_index", "n_levels"
    )


def look_up(
    rows: DataFrame,
    levels: DataFrame,
    keys: Sequence[str],
    budget: int = BROADCAST_BYTES,
    reread: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to ``levels``, a materialized lookup table with unique keys and an ``n_rows`` column.

    ``levels`` is broadcast if its estimated size fits in ``budget`` bytes. Otherwise, only frequent
    levels are broadcast: those whose share of the budget is at most their share of the rows. The
    remaining levels use a sort-merge join, in which rows already matched by the broadcast are salted
    to avoid skew from hot keys.

    With ``reread``, rows matched by the broadcast skip the shuffle, and a second scan selects the
    unmatched rows. This is worthwhile when ``rows`` is read directly from a materialized table.
    """
    keys = list(keys)
    value_cols = [name for name in levels.columns if name not in (*keys, "n_rows")]
    row_bytes = F.octet_length(
        F.concat_ws("", *map(as_level, keys))
    ) + _FIELD_BYTES * len(levels.columns)
    total_bytes, total_rows = levels.agg(F.sum(row_bytes), F.sum("n_rows")).first()
    if (total_bytes or 0) <= budget:
        return rows.join(F.broadcast(levels.drop("n_rows")), keys, "left")

    frequent_df = levels.filter(row_bytes / budget <= F.col("n_rows") / total_rows)
    enriched_df = rows.join(
        F.broadcast(
            frequent_df.select(*keys, F.struct(*value_cols).alias("_frequent"))
        ),
        keys,
        "left",
    )
    if reread:
        input_cols = list(map(column, rows.columns))
        matched_df = enriched_df.filter("_frequent IS NOT NULL").select(
            *input_cols, "_frequent.*"
        )
        merge_joined_df = enriched_df.filter("_frequent IS NULL").join(
            levels.drop("n_rows").hint("merge"), keys, "left"
        )
        return matched_df.union(
            merge_joined_df.select(*input_cols, *map(column, value_cols))
        )

    salt = 1 + F.pmod(
        F.xxhash64(F.spark_partition_id(), *map(column, rows.columns)),
        F.lit(_NUM_SALTS),
    )
    salted_df = enriched_df.withColumn(
        "_salt", F.when(F.col("_frequent").isNull(), 0).otherwise(salt)
    )
    # The salt must not be a literal, or Spark turns it into a filter and drops it from the shuffle key.
    lookup_df = levels.select(
        *keys,
        F.least(F.col("n_rows"), F.lit(0)).alias("_salt"),
        F.struct(*value_cols).alias("_rare"),
    )
    joined_df = salted_df.join(lookup_df.hint("merge"), [*keys, "_salt"], "left")
    return joined_df.select(
        *map(column, rows.columns),
        *[_coalesce_frequent_and_rare(name) for name in value_cols],
    )


def _coalesce_frequent_and_rare(name: str) -> Column:
    return F.coalesce(F.col("_frequent")[name], F.col("_rare")[name]).alias(name)


def one_hot(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One-hot encode ``columns`` independently, returning ``keep``, ``column_name``, ``width`` and ``hot_slot``.

    A column with k levels produces vectors of width k - 1 with a single 1 at ``hot_slot``. The least
    frequent level is encoded as all zeros and has a null ``hot_slot``. Null values produce no row.

    Counting and encoding each need a pass, so the required columns are materialized to compute ``df`` only once.
    """
    materialized_df = stored(df.select(*map(column, dict.fromkeys([*keep, *columns]))))
    unpivoted_df = unpivot_categorical(
        materialized_df, columns, keep=[column(name) for name in keep]
    ).filter("column_value IS NOT NULL")
    width = F.col("n_levels") - 1
    return look_up(
        unpivoted_df, index_levels(materialized_df, columns), LEVEL, reread=True
    ).select(
        *map(column, keep),
        "column_name",
        width.alias("width"),
        F.nullif("level_index", width).alias("hot_slot"),
    )


def find_unseen_levels(
    counts_df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``counts_df``, a ``count_levels`` result, whose level is absent from ``reference_df``."""
    return counts_df.join(count_levels(reference_df, columns), list(LEVEL), "anti")


def _target_value(target: str) -> Column:
    """Cast the target to double, normalizing -0.0 to 0.0."""
    return as_number(target) + 0.0


def rank_labels(rows: DataFrame, target: str) -> DataFrame:
    """Return each distinct target ``value`` with its ``n_rows`` and its frequency rank as ``label``.

    As with categorical levels, ties are broken lexicographically, so 100.0 ranks before 20.0
    when both are equally frequent.
    """
    index_df = index_levels(
        rows.select(_target_value(target).alias("value")), ["value"]
    )
    return index_df.selectExpr(
        "CAST(column_value AS DOUBLE) AS value",
        "n_rows",
        "CAST(level_index AS DOUBLE) AS label",
    )


def with_ranked_target(rows: DataFrame, target: str, ranks_df: DataFrame) -> DataFrame:
    """Replace each target value in ``rows`` with its label from ``ranks_df``, a ``rank_labels`` result."""
    keyed_df = rows.withColumn("_tabreg_value", _target_value(target))
    labels_df = ranks_df.selectExpr(
        "value AS _tabreg_value", "n_rows", "label AS _tabreg_label"
    )
    ranked_df = look_up(keyed_df, labels_df, ["_tabreg_value"])
    return ranked_df.select(
        *[
            column("_tabreg_label" if name == target else name).alias(name)
            for name in rows.columns
        ]
    )
