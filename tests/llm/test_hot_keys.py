"""Test that hot keys are spread across tasks without adaptive query execution, and salted joins lose no rows."""

import pytest
from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm import hot_keys, jobs
from tabreg.llm.components import connected_components
from tabreg.llm.exact_copies import find_exact_duplicates
from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.near_copies import find_near_duplicates
from tabreg.llm.quality import score_quality
from tests.llm.samples import generate_text, sort_rows

N_ROWS = 60_000
SHUFFLE_JOIN_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def shuffled_joins(spark):
    original_conf = {name: spark.conf.get(name) for name in SHUFFLE_JOIN_CONFIG}
    for name, value in SHUFFLE_JOIN_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def skewed_documents(spark):
    """Build a documents DataFrame in which a third of the rows share the same text and source."""
    key_expr = "IF(id % 3 = 0, 'common', concat('rare ', id))"
    return spark.range(N_ROWS).selectExpr(
        "id AS doc_id", f"{key_expr} AS text", f"{key_expr} AS source", "'en' AS lang"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    return max(partition_sizes) / N_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_rows", [0, 10, 6000])
def test_salted_join_matches_unsalted_join(spark, how, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", "IF(id < 30, id, nullif(id % 4, 3)) AS a", "string(id % 2) AS b"
    )
    lookup_rows = [
        (0, "0", "hot"),
        (1, "1", "twice"),
        (1, "1", "twice"),
        (7, "1", "rare"),
        (None, "1", "null"),
    ]
    lookup_df = create_local_dataframe(
        spark, lookup_rows, "a long, b string, found string"
    )
    salted_df = HotKeys(df.groupBy("a", "b").count()).join(
        df, lookup_df, ["a", "b"], "id", how
    )
    unsalted_df = df.join(lookup_df, ["a", "b"], how)
    assert salted_df.dtypes == unsalted_df.dtypes
    assert sort_rows(salted_df.collect()) == sort_rows(unsalted_df.collect())


def test_hot_key_count_does_not_grow_with_table_size(spark):
    key_counts_df = spark.range(2 * hot_keys.MAX_SALTS).selectExpr(
        "id", "IF(id < 3, 1e11, 1e6) AS n"
    )
    assert len(HotKeys(key_counts_df)) == 3


def test_quality_scoring_spreads_large_site_across_partitions(spark, shuffled_joins):
    labels_df = create_local_dataframe(spark, [], "doc_id long, quality int")
    assert (
        largest_task_share(
            score_quality(
                skewed_documents(spark), labels_df, *jobs.document_site_columns()
            )
        )
        < 0.12
    )


def test_exact_deduplication_spreads_large_group_across_partitions(
    spark, shuffled_joins
):
    result_df = find_exact_duplicates(skewed_documents(spark))
    assert largest_task_share(result_df) < 0.12
    hot_group_df = (
        result_df.filter("doc_id % 3 = 0").select("keep_id", "group_size").distinct()
    )
    assert sort_rows(hot_group_df.collect()) == [(N_ROWS - 3, N_ROWS // 3)]


def test_connected_components_handles_high_degree_node(spark):
    roots_df = connected_components(
        spark.range(6000).selectExpr("id", "3000L AS centre")
    )
    assert sorted(map(tuple, roots_df.collect())) == [
        (node, 0) for node in range(1, 6000)
    ]


def test_large_group_of_exact_and_near_duplicates_forms_one_component(spark):
    suffix = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(-1).cast("string")
    text = F.when(
        F.col("id") < 3000, F.concat_ws(" ", F.lit(generate_text(0, 60)), suffix)
    ).otherwise(F.expr("string(id)"))
    result_df = find_near_duplicates(
        spark.range(3100).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    expected = [(doc_id, 0 if doc_id < 3000 else doc_id) for doc_id in range(3100)]
    assert (
        sorted((row.doc_id, row.component_id) for row in result_df.collect())
        == expected
    )
