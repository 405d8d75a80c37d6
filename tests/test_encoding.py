"""Tests for category indexing, label encoding and feature vector assembly."""

import re
from collections import Counter
from functools import partial
from math import inf, nan

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tabreg import TooManyLevelsError, assign_roles
from tabreg.functions.columns import create_local_dataframe
from tabreg.operators import encoding
from tabreg.operators.encoding import Encoding, fit_encoding
from tabreg.operators.levels import (
    index_levels,
    look_up,
    one_hot,
    rank_labels,
    with_ranked_target,
)
from tabreg.operators.model_tables import (
    encode_rows,
    feature_layout,
    explode_features,
    model_table,
)
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture
def bills(spark):
    rows = [
        (1, "basic", "north", 1, 10.0, 20.0),
        (2, "basic", "south", 2, 20.0, 30.0),
        (3, "plus", "north", 3, 30.0, 50.0),
        (4, "plus", "south", 4, 40.0, 50.0),
        (5, "basic", "north", 5, 50.0, 100.0),
        (6, "pro", "east", 6, 60.0, 3.0),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "id int, plan string, region string, tenure int, usage double, bill double",
    )


def collect_feature_vectors(df, target: str = "bill", id_column: str = "id") -> dict:
    roles = assign_roles(df.schema, id_column, target)
    encoded_df = model_table(df, roles, fit_encoding(df, roles))
    return {
        row.id: (row.label, row.features.toArray().tolist())
        for row in encoded_df.collect()
    }


def test_vectors_put_categorical_features_first_and_drop_rarest_level(bills):
    assert collect_feature_vectors(bills) == {
        1: (20, [1, 0, 1, 0, 1, 10]),
        2: (30, [1, 0, 0, 1, 2, 20]),
        3: (50, [0, 1, 1, 0, 3, 30]),
        4: (50, [0, 1, 0, 1, 4, 40]),
        5: (100, [1, 0, 1, 0, 5, 50]),
        6: (3, [0, 0, 0, 0, 6, 60]),
    }


def test_label_ranking_breaks_ties_lexicographically(bills):
    ranked_df = with_ranked_target(bills, "bill", rank_labels(bills, "bill"))
    assert ranked_df.columns == bills.columns
    assert dict(ranked_df.select("id", "bill").collect()) == {
        1: 2,
        2: 4,
        3: 0,
        4: 0,
        5: 1,
        6: 3,
    }


def test_ranked_labels_match_string_indexer(spark):
    df = create_local_dataframe(
        spark,
        zip([1e7, 9999999.0, 5e-4, 0.001, -3.5, 10.0, 1.0, 1.5e22, 7.0, 7.0]),
        "bill double",
    )
    labels = StringIndexer(inputCol="bill", outputCol="label").fit(df).labels
    assert [
        row.value for row in rank_labels(df, "bill").orderBy("label").collect()
    ] == list(map(float, labels))


def test_encoding_avoids_name_collisions_and_drops_single_level_columns(spark):
    schema = "key int, id string, features string, status string, label int, `a.b` boolean, `a``b c` float, y int"
    df = create_local_dataframe(
        spark,
        [
            (1, "x", "", "same", 5, True, 0.5, 9),
            (2, "y", "z", "same", 6, False, 2.0, 8),
        ],
        schema,
    )
    assert collect_feature_vectors(df, "y", "key") == {
        1: (9, [1, 1, 5, 1, 0.5]),
        2: (8, [0, 0, 6, 0, 2]),
    }


@pytest.mark.parametrize("n_levels", [3, 300])
def test_indexing_flags_unseen_and_missing_values(spark, n_levels):
    fitted_encoding = Encoding({"plan": [f"p{i}" for i in range(n_levels)]}, ["usage"])
    rows = [
        ("p1", 1.0),
        ("P1", 1.0),
        (None, 1.0),
        ("new", nan),
        ("p0", inf),
        ("p0", None),
        (f"p{n_levels - 1}", 0.0),
    ]
    df = create_local_dataframe(
        spark,
        [(key, *row) for key, row in enumerate(rows)],
        "key int, plan string, usage double",
    )
    indexed_rows = fitted_encoding.index(df, ["key"]).orderBy("key").collect()
    assert [row.status for row in indexed_rows] == [
        "scored",
        "unseen",
        *["missing"] * 4,
        "scored",
    ]
    assert [
        row[fitted_encoding.index_columns[0]]
        for row in indexed_rows
        if row.status == "scored"
    ] == [1, n_levels - 1]


def test_model_table_raises_on_unseen_values(bills):
    roles = assign_roles(bills.schema, "id", "bill")
    with pytest.raises(
        Exception, match="cannot encode a row with unseen values; its id is 6"
    ):
        model_table(bills, roles, fit_encoding(bills.filter("id < 6"), roles)).collect()


def test_exploding_wide_vectors_omits_zero_entries(spark):
    df = spark.range(500).selectExpr(
        "id", "lpad(string(id), 3, '0') AS code", "id % 2 AS odd", "1.0D AS bill"
    )
    roles = assign_roles(df.schema, "id", "bill")
    exploded_df = explode_features(
        model_table(df, roles, fit_encoding(df, roles))
    ).drop("label")
    expected = [(key, 500, key, 1.0) for key in range(499)] + [
        (key, 500, 499, 1.0) for key in range(1, 500, 2)
    ]
    assert_rows(exploded_df, expected)


def test_vocabulary_size_is_checked_before_collect(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_VOCABULARY_BYTES", 5_000)
    df = spark.range(100).selectExpr(
        "id", "string(id % 2) AS plan", "string(id) AS name", "1.0D AS bill"
    )
    with pytest.raises(TooManyLevelsError, match="'name'"):
        fit_encoding(df, assign_roles(df.schema, "id", "bill"))


@pytest.mark.parametrize("exclude", [[], ["tenure", "usage"]])
def test_vectors_are_unchanged_when_vocabulary_is_too_large_to_collect(
    bills, monkeypatch, exclude
):
    roles = assign_roles(bills.schema, "id", "bill", exclude=exclude)
    expected = explode_features(encode_rows(bills, roles)).collect()
    monkeypatch.setattr(encoding, "MAX_VOCABULARY_BYTES", 0)
    assert_rows(explode_features(encode_rows(bills, roles)), expected)


def test_feature_layout_for_populated_and_empty_input(bills):
    roles = assign_roles(
        bills.schema, "id", "bill", predictors=["usage", "region", "plan"]
    )
    levels = [
        (0, "plan", "basic", 3),
        (1, "plan", "plus", 2),
        (2, "region", "north", 3),
        (3, "region", "south", 2),
    ]
    assert_rows(feature_layout(bills, roles), [*levels, (4, "usage", None, 6)])
    assert_rows(feature_layout(bills.limit(0), roles), [(0, "usage", None, 0)])


def test_levels_are_indexed_across_partitions(spark, uncoalesced):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 7, id) AS account", "string(id % 2) AS half", "'x' AS brand"
    )
    expected = [
        ("account", level, i)
        for i, level in enumerate(["7", *map(str, range(1000, 3000))])
    ]
    expected += [("half", "0", 0), ("half", "1", 1), ("brand", "x", 0)]
    index_df = index_levels(df, df.columns)
    assert_rows(index_df.select("column_name", "column_value", "level_index"), expected)
    assert (
        index_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )


def test_one_hot_assigns_no_slot_to_rarest_or_only_level(spark):
    df = create_local_dataframe(
        spark,
        [(1, 10, "x"), (2, 9, None), (3, None, "x")],
        "key int, code int, brand string",
    )
    expected = [
        (1, "code", 1, 0),
        (2, "code", 1, None),
        (1, "brand", 0, None),
        (3, "brand", 0, None),
    ]
    assert_rows(one_hot(df, ["code", "brand"], ["key"]), expected)


def test_one_hot_preserves_duplicate_rows_and_null_keys(spark):
    rows = [(1, "b"), (1, "b"), (1, ""), (None, "a"), (2, None), (None, None)]
    df = create_local_dataframe(spark, rows, "key int, `the.code` string")
    slots = [(1, "b", 0), (1, "b", 0), (1, "", 1), (None, "a", None)]
    expected = [(key, code, "the.code", 2, slot) for key, code, slot in slots]
    assert_rows(one_hot(df, ["the.code"], df.columns), expected)
    assert_rows(one_hot(df.limit(0), ["the.code"], ["key"]), [])
    assert_rows(one_hot(df.withColumn("void", F.lit(None)), ["void"], ["key"]), [])
    assert_rows(one_hot(df, [], ["key"]), [])


def test_lookup_too_large_to_broadcast_distributes_hot_key(spark, uncoalesced):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, nullif(id, 1)) AS key")
    lookup_df = (
        df.filter("key < 8000")
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"), F.expr("key * 2 AS twice"))
    )
    joined_df = look_up(df, lookup_df, ["key"], budget=4096)
    assert_rows(
        joined_df.select("id", "key", "twice"),
        df.selectExpr("*", "if(key < 8000, key * 2, NULL)"),
    )
    assert (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("twice").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 1500
    )


def test_lookup_distributes_long_hot_key_with_duplicate_rows(spark, uncoalesced):
    df = spark.range(0, 9000, 1, 30).selectExpr(
        "if(id % 3 = 0, repeat('x', 2000), string(id)) AS key"
    )
    lookup_df = df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.length("key").alias("length")
    )
    joined_rows = (
        look_up(df, lookup_df, ["key"], budget=8192)
        .select(F.spark_partition_id(), "length")
        .collect()
    )
    partition_counts = Counter(
        partition_id for partition_id, length in joined_rows if length == 2000
    )
    assert partition_counts.total() == 3000
    assert max(partition_counts.values()) < 1500


@pytest.mark.parametrize("budget", [1, 4096])
def test_lookup_with_reread_preserves_duplicates_and_null_or_unmatched_keys(
    spark, budget
):
    df = spark.range(9000).selectExpr(
        "id div 6 AS id", "if(id % 3 = 0, -1, nullif(id, 1)) AS key"
    )
    agg_exprs = F.count("*").alias("n_rows"), F.expr(
        "if(key > 9, key * 2, NULL) AS twice"
    )
    lookup_df = df.filter("key < 8000").groupBy("key").agg(*agg_exprs)
    expected = df.selectExpr("*", "if(key > 9 AND key < 8000, key * 2, NULL)")
    assert_rows(look_up(df, lookup_df, ["key"], budget, reread=True), expected)


def test_one_hot_over_broadcast_limit_shuffles_only_rare_levels(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id, 1)) AS account", "id % 2 AS half"
    )
    expected = one_hot(df, ["account", "half"], ["id"]).collect()
    monkeypatch.setattr(
        "tabreg.operators.levels.look_up", partial(look_up, budget=4096)
    )
    encoded_df = one_hot(df, ["account", "half"], ["id"])
    before_shuffle, _ = re.split(
        r"\) Exchange\nInput .*\bid#", get_physical_plan(encoded_df)
    )
    assert "Condition : isnull(_frequent" in before_shuffle
    assert_rows(encoded_df, expected)
