"""Naive Bayes classifier that distinguishes uniformly generated records from real ones.

Generated fields are independent by construction, which matches the model's assumption. Training
takes a single aggregation, and the few hundred resulting weights score rows without a join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.domains import Choice
from logloom.functions.draws import DEFAULT_SEED
from logloom.functions.log_fields import FIELD_DOMAINS
from logloom.operators.generation import generate_columns
from logloom.sources.tables import create_literal_df

FEATURES = (
    "duration_ms",
    "response_bytes",
    "bytes_received",
    "status",
    "request_method",
)

_BINS_PER_DOUBLING = 4
_OUT_OF_DOMAIN_BIN = -1


def add_synthetic_records(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a copy of each record with uniformly sampled features, labelled by ``is_synthetic``."""
    domains = {field: FIELD_DOMAINS[field] for field in FEATURES}
    synthetic_records = generate_columns(
        records.drop(*FEATURES), ["record_id"], domains, seed=seed
    )
    return records.withColumn("is_synthetic", F.lit(False)).unionByName(
        synthetic_records.withColumn("is_synthetic", F.lit(True))
    )


def _bin_feature(field: str) -> Column:
    """Bin by category index or on a log scale. Null and out-of-domain values share one bin."""
    domain, value = FIELD_DOMAINS[field], F.col(field)
    if isinstance(domain, Choice):
        bin_index = F.array_position(F.lit(list(domain.texts)), value)
    else:
        bin_index = F.floor(F.log2(value - domain.lower + 1) * _BINS_PER_DOUBLING)
    return (
        F.when(domain.contains(value), bin_index)
        .otherwise(_OUT_OF_DOMAIN_BIN)
        .cast("int")
    )


@dataclass(frozen=True)
class SyntheticDetector:
    """Classifier holding the synthetic-to-real log-likelihood ratio for each field and bin."""

    log_odds: Mapping[tuple[str, int], float]

    @classmethod
    def train(cls, examples: DataFrame) -> SyntheticDetector:
        """Train on the output of ``add_synthetic_records``, which has balanced classes."""
        counts = (
            examples.select(
                "is_synthetic",
                *(_bin_feature(field).alias(field) for field in FEATURES),
            )
            .unpivot("is_synthetic", None, "field", "bin")
            .groupBy("field", "bin")
            .agg(F.count_if("is_synthetic"), F.count_if(~F.col("is_synthetic")))
        )
        return cls(
            {
                (field, bin_index): math.log((synthetic_count + 1) / (real_count + 1))
                for field, bin_index, synthetic_count, real_count in counts.collect()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(*key, weight) for key, weight in self.log_odds.items()]
        create_literal_df(
            spark, rows, "field string, bin int, log_odds double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SyntheticDetector:
        rows = spark.read.parquet(path).collect()
        return cls({(field, bin_index): weight for field, bin_index, weight in rows})

    def score(self) -> Column:
        """Return the probability that a row is synthetic. Bins unseen in training are ignored."""
        logit = F.lit(0.0)
        for field in FEATURES:
            bin_weights = {
                bin_index: weight
                for (name, bin_index), weight in self.log_odds.items()
                if name == field
            }
            if bin_weights:
                weight_map = F.map_from_arrays(
                    F.lit(list(bin_weights)), F.lit(list(bin_weights.values()))
                )
                logit += F.zeroifnull(weight_map[_bin_feature(field)])
        return 1 / (1 + F.exp(-logit))
