"""Weighted sampling of table rows using only equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import ceil_divide, integer_divide
from logloom.operators.expansion import repeat_rows
from logloom.operators.joins import LookupTable
from logloom.scratch import checkpoint

# Independent of cluster size, so a given seed samples the same rows on any cluster.
_NUM_BUCKETS = 4096


def _get_cell_index(weight_offset: Column) -> Column:
    return integer_divide(weight_offset, F.col("_cell_tickets"))


def _compute_bucket_bounds(bucketed: DataFrame) -> DataFrame:
    """Compute each bucket's cumulative weight, plus its group's total weight and cell width."""
    group_window = Window.partitionBy("_group")
    total_weight = F.sum("_lane_tickets").over(group_window)
    return (
        bucketed.groupBy("_group", "_lane")
        .agg(F.sum("weight").alias("_lane_tickets"), F.count("*").alias("_lane_rows"))
        .select(
            "_group",
            "_lane",
            F.sum("_lane_tickets")
            .over(group_window.orderBy("_lane"))
            .alias("_lane_end"),
            total_weight.alias("_tickets"),
            ceil_divide(total_weight, F.sum("_lane_rows").over(group_window)).alias(
                "_cell_tickets"
            ),
        )
    )


def _guide(
    bucketed: DataFrame, bucket_bounds: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Build the guide table: one row per choice and cell overlapping its ``[_first, _last]``."""
    bucket_window = Window.partitionBy("_group", "_lane").orderBy(*value_cols)
    intervals = (
        bucketed.join(bucket_bounds, ["_group", "_lane"])
        .withColumn("_first", F.col("_lane_end") - F.sum("weight").over(bucket_window))
        .withColumn("_last", F.col("_first") + F.col("weight") - 1)
    )
    first_cell = _get_cell_index(F.col("_first"))
    last_cell = _get_cell_index(F.col("_last"))
    cell = (first_cell + F.col("_offset")).alias("_cell")
    exploded = repeat_rows(intervals, last_cell - first_cell + 1, "_offset")
    return exploded.select("_group", cell, "_first", "_last", *value_cols)


class WeightedChoices:
    """Sampler over distinct rows with a positive integer ``weight``, grouped by ``group_cols``.

    Each row gets an interval of the cumulative weight range, sized by its weight. Intervals are
    computed in parallel across hash buckets. A guide table splits each group's range into as many
    equal-width cells as the group has rows, so a lookup joins to about two candidates and load is
    balanced across cells even when the weights are skewed.
    """

    def __init__(self, choices: DataFrame, group_cols: Sequence[str] = ()):
        self._given = list(group_cols)
        self._values = choices.drop("weight", *group_cols).columns
        self._group = F.struct(*group_cols) if group_cols else F.lit(0)
        bucket_id = F.pmod(F.xxhash64(*self._values), _NUM_BUCKETS)
        bucketed = checkpoint(
            choices.withColumns({"_group": self._group, "_lane": bucket_id})
        )
        bucket_bounds = checkpoint(_compute_bucket_bounds(bucketed))
        guide_table = checkpoint(_guide(bucketed, bucket_bounds, self._values))
        self._guide = LookupTable(guide_table, ["_group", "_cell"])
        last_buckets = bucket_bounds.filter(F.col("_lane_end") == F.col("_tickets"))
        self._sizes = last_buckets.select("_group", "_tickets", "_cell_tickets")

    def _with_sizes(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_group", self._group)
        if self._given:
            return LookupTable(self._sizes, ["_group"]).attach(keyed)
        _, total_weight, cell_width = self._sizes.first() or (0, None, None)
        sizes = {"_tickets": total_weight, "_cell_tickets": cell_width}
        return keyed.withColumns(
            {name: F.lit(n).cast("bigint") for name, n in sizes.items()}
        )

    def draw(self, df: DataFrame, quantile: Column) -> DataFrame:
        """Add the columns of the choice at ``quantile``, in ``[0, 1)``, of the cumulative weight.

        The added columns are null for rows whose group has no choices.
        """
        offset = F.least(F.floor(quantile * F.col("_tickets")), F.col("_tickets") - 1)
        keyed = self._with_sizes(df).withColumns(
            {"_ticket": offset, "_cell": _get_cell_index(offset)}
        )
        in_interval = F.col("_ticket").between(F.col("_first"), F.col("_last"))
        sampled = self._guide.attach(keyed).filter(F.isnull("_ticket") | in_interval)
        return sampled.select(*df.columns, *self._values)
