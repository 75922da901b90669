"""Tests that the task count scales with the number of groups."""

from logloom.llm.tasks import map_cogroups, map_groups
from tests.support import assert_same_rows


def test_map_groups_scales_partitions_beyond_session_default(spark):
    df = spark.range(4000).selectExpr("id % 2000 AS key")
    sizes_df = map_groups(
        df, "key", lambda group: [[[len(group)]]], "size int", groups=2000
    )
    assert sizes_df.rdd.getNumPartitions() == 125


def test_map_cogroups_scales_partitions_and_colocates_matching_keys(spark):
    def count_rows(left, right):
        yield [len(left)], [len(right)]

    left_df = spark.range(2000)
    right_df = spark.range(0, 2000, 2)
    sizes_df = map_cogroups(
        left_df, right_df, ["id"], count_rows, "left int, right int", groups=2000
    )
    assert sizes_df.rdd.getNumPartitions() == 125
    assert_same_rows(sizes_df, [(1, 0), (1, 1)] * 1000)
