"""Tests that broadcast and salted lookup joins return the same rows."""

from pyspark.sql import functions as F

from homeworth.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from homeworth.operators.reshape import create_local_dataframe
from tests.helpers import assert_same_rows, get_physical_plan, settings

LOOKUP_VALUES = {"hot": "first", "cold": "second", "unused": "third"}
ROWS = list(enumerate(["hot"] * 60 + [None] * 20 + ["cold", "unknown"]))


def run_lookup_join(spark):
    lookup_df = create_local_dataframe(
        spark, "key string, name string", LOOKUP_VALUES.items()
    )
    return join_lookup(
        create_local_dataframe(spark, "id int, key string", ROWS), lookup_df, ["key"]
    )


def test_small_lookup_is_broadcast(spark):
    assert "SortMergeJoin" not in get_physical_plan(run_lookup_join(spark))
    assert_same_rows(
        run_lookup_join(spark).collect(),
        [(row_id, key, LOOKUP_VALUES.get(key)) for row_id, key in ROWS],
    )


def test_string_length_counts_toward_broadcast_threshold(spark):
    lookup_df = create_local_dataframe(
        spark, "key string, name string", [("hot", "x" * 2000)]
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        plan = get_physical_plan(
            join_lookup(
                create_local_dataframe(spark, "id int, key string", ROWS),
                lookup_df,
                ["key"],
            )
        )
    assert "SortMergeJoin" in plan


def test_salted_join_spreads_hot_keys_across_partitions(spark, as_if_large):
    rows = run_lookup_join(spark).withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(row_id, key, LOOKUP_VALUES.get(key)) for row_id, key in ROWS],
    )
    for hot_key in ("hot", None):
        assert len({row.task for row in rows if row.key == hot_key}) > 1
