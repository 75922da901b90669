"""Model the joint distribution of log fields to generate realistic synthetic records."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.draws import (
    DEFAULT_SEED,
    row_seed,
    derive_seed,
    uniform_fraction,
)
from logloom.operators.generation import with_shuffled_cell
from logloom.operators.joins import LookupTable
from logloom.operators.shards import generate_row_numbers
from logloom.operators.weighted_choices import WeightedChoices
from logloom.scratch import checkpoint


@dataclass(frozen=True)
class FieldModel:
    """Two histograms, stored as DataFrames so they can scale to any size.

    ``categories`` counts the combinations of the categorical fields and assigns a ``profile`` to
    each. ``measures`` counts the values of a numeric field within each profile.
    """

    categories: DataFrame
    measures: DataFrame

    @classmethod
    def learn(
        cls,
        records: DataFrame,
        category_cols: Sequence[str],
        measure_col: str,
        group_col: str,
    ) -> FieldModel:
        """Fit ``category_cols`` jointly, and ``measure_col`` conditional on ``group_col``.

        ``group_col`` is one of the categorical columns. Groups whose measure is always null fall
        back to the global histogram.
        """
        weight = F.sum("weight").alias("weight")
        counts = checkpoint(
            records.groupBy(*category_cols, measure_col).agg(
                F.count("*").alias("weight")
            )
        )
        group_profile = F.struct(F.lit(False).alias("borrowed"), group_col)
        fallback_profile = F.struct(
            F.lit(True).alias("borrowed"),
            F.nullif(group_col, group_col).alias(group_col),
        )
        non_null_counts = counts.filter(F.isnotnull(measure_col))
        measures = (
            non_null_counts.withColumn(
                "profile", F.explode(F.array(group_profile, fallback_profile))
            )
            .groupBy("profile", measure_col)
            .agg(weight)
        )
        measured_groups = non_null_counts.select(
            group_col, F.lit(True).alias("_measured")
        ).distinct()
        profile = F.when(F.col("_measured"), group_profile).otherwise(fallback_profile)
        combinations = LookupTable(measured_groups, [group_col], null_safe=True).attach(
            counts.groupBy(*category_cols).agg(weight)
        )
        return cls(
            combinations.select(*category_cols, profile.alias("profile"), "weight"),
            measures,
        )

    def save(self, path: str) -> None:
        self.categories.write.parquet(f"{path}/categories")
        self.measures.write.parquet(f"{path}/measures")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FieldModel:
        return cls(
            spark.read.parquet(f"{path}/categories"),
            spark.read.parquet(f"{path}/measures"),
        )

    def source_size(self) -> int:
        """Return the number of training records."""
        return self.categories.agg(F.sum("weight")).first()[0] or 0

    def generate(self, num_records: int, seed: int = DEFAULT_SEED) -> DataFrame:
        """Generate ``num_records`` records, numbered by ``row_no``.

        Categories use stratified sampling: each row draws from its own randomly assigned stratum
        of the histogram, which preserves proportions even at high cardinality.
        """
        grid_size = math.isqrt(num_records) + 1
        rows = with_shuffled_cell(
            generate_row_numbers(
                self.categories.sparkSession, range(num_records), "row_no"
            ),
            F.col("row_no"),
            {"_fine": grid_size, "_coarse": grid_size},
            seed,
        )
        stratum_offset, measure_draw = (
            uniform_fraction(derive_seed(row_seed(seed, "row_no"), label))
            for label in ("categories", "measure")
        )
        category_draw = (
            F.col("_coarse") * grid_size + F.col("_fine") + stratum_offset
        ) / grid_size**2
        categorized = WeightedChoices(self.categories).draw(rows, category_draw)
        records = WeightedChoices(self.measures, ["profile"]).draw(
            categorized, measure_draw
        )
        return records.drop("_fine", "_coarse", "profile")
