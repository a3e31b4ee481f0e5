"""Test joins and rankings with null and skewed keys."""

from collections import Counter
from random import Random

from pyspark.sql.functions import desc, spark_partition_id

from preyweb.operators.relational import (
    top_n_per_group,
    null_safe_join,
    add_row_numbers,
)
from preyweb.operators.salting import SaltedTable, join_salted
from preyweb.session import changed_settings
from tests.support import create_df, collect_rows


def generate_keyed_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = Random(seed)
    keys = rng.choices(["hot", None, "", "cold"], weights=[6, 3, 1, 1], k=n_rows)
    return list(zip(keys, rng.sample(range(n_rows), n_rows)))


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    left_df = create_df(spark, "key, a int", [(None, 1), ("", 2), ("x", 3)])
    right_df = create_df(spark, "key, b int", [(None, 4)])
    assert list(collect_rows(null_safe_join(left_df, right_df, ["key"]))) == [
        (None, 1, 4)
    ]
    assert set(
        collect_rows(null_safe_join(left_df, right_df, ["key"], "left_anti"))
    ) == {("", 2), ("x", 3)}


def test_salted_join_matches_unsalted_join(spark):
    left_rows = generate_keyed_rows(1, 200)
    right_rows = generate_keyed_rows(2, 30)
    joined_df = join_salted(
        create_df(spark, "key, a int", left_rows),
        create_df(spark, "key, b int", right_rows),
        ["key"],
        16,
    )
    expected = Counter(
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key == right_key
    )
    assert collect_rows(joined_df) == expected


def test_salted_table_spreads_skewed_key_across_partitions(spark):
    left_df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "id AS a"
    )
    right_df = create_df(
        spark, "key bigint, b int", [(None, 1), (None, 2), (7, 3), (8, 4)]
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with changed_settings(spark, shuffle_join_conf):
        joined_df = SaltedTable(left_df, ["key"], "left").join(right_df)
        rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row[:-1] for row in rows.elements()) == collect_rows(
        null_safe_join(left_df, right_df, ["key"])
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < rows.total() / 3
    )


def test_rows_are_numbered_across_partitions(spark):
    rows = generate_keyed_rows(3, 500)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = add_row_numbers(
            create_df(spark, "key, n int", rows), [desc("n")], "place", ["key"]
        )
    assert collect_rows(numbered_df) == Counter(
        (key, n, sum(other_key == key and m >= n for other_key, m in rows))
        for key, n in rows
    )


def test_top_n_per_group_keeps_all_rows_of_groups_smaller_than_n(spark):
    df = create_df(spark, "key, n int", [(None, 3), (None, 1), (None, 2), ("x", 9)])
    top_n_df = top_n_per_group(df, ["key"], ["n"], 2)
    assert set(collect_rows(top_n_df)) == {(None, 1, 1), (None, 2, 2), ("x", 9, 1)}
