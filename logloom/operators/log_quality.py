"""Data quality checks for logs: value domains, uniformity, independence and clock consistency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.clock import key_time
from logloom.functions.domains import Domain, IntegerRange
from logloom.functions.numbers import widen_to_decimal
from logloom.operators.joins import LookupTable
from logloom.scratch import checkpoint
from logloom.sources.tables import create_literal_df


def audit_domains(records: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Count null, in-domain and out-of-domain values per field in a single scan."""
    counts = []
    for field, domain in domains.items():
        non_null_count = F.count(field)
        inside_count = F.count_if(domain.contains(F.col(field)))
        counts.append(
            F.struct(
                F.lit(field).alias("field_name"),
                (F.count("*") - non_null_count).alias("null_count"),
                inside_count.alias("inside_count"),
                (non_null_count - inside_count).alias("outside_count"),
            )
        )
    return records.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))


def measure_uniformity(
    records: DataFrame, ranges: Mapping[str, IntegerRange]
) -> DataFrame:
    """Compute chi-square for each field's in-range values against a uniform distribution.

    For K possible values the statistic is (K * sum(observed ** 2) - n ** 2) / n, so unobserved
    values need no rows.
    """
    in_range_df = records.select(
        *(
            F.when(domain.contains(F.col(field)), F.col(field).cast("bigint")).alias(
                field
            )
            for field, domain in ranges.items()
        )
    )
    observed = widen_to_decimal(F.col("count"))
    observed_stats = (
        in_range_df.unpivot([], None, "field_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field_name", "value")
        .count()
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("values_seen"),
            F.sum(observed * observed).alias("squares"),
        )
    )
    sizes = [(field, domain.size) for field, domain in ranges.items()]
    fields_df = create_literal_df(
        records.sparkSession, sizes, "field_name string, value_count bigint"
    )
    n = F.col("n")
    numerator = F.col("squares") * F.col("value_count") - widen_to_decimal(
        n
    ) * widen_to_decimal(n)
    return (
        fields_df.join(observed_stats, "field_name", "left")
        .withColumn("chi_square", numerator.cast("double") / n)
        .fillna(0, ["n", "values_seen"])
        .drop("squares")
    )


def measure_independence(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute chi-square and Cramer's V for each field pair, over rows where both are non-null.

    The contingency table is sparse. Each empty cell contributes just its expected count,
    and those sum to n minus the expected counts of the non-empty cells.
    """
    pairs = [
        (pair_no, *pair) for pair_no, pair in enumerate(combinations(sorted(fields), 2))
    ]
    strings = {field: F.col(field).cast("string") for field in fields}
    stack_args = [
        arg
        for pair_no, a, b in pairs
        for arg in (F.lit(pair_no), strings[a], strings[b])
    ]
    contingency_df = checkpoint(
        records.select(
            F.stack(F.lit(len(pairs)), *stack_args).alias("pair_no", "a", "b")
        )
        .dropna()
        .groupBy("pair_no", "a", "b")
        .agg(F.count("*").alias("observed"))
    )
    a_counts, b_counts = (
        checkpoint(
            contingency_df.groupBy("pair_no", side).agg(
                F.sum("observed").alias(f"{side}_count")
            )
        )
        for side in "ab"
    )
    # Safe to broadcast: one row per field pair, regardless of the log's size.
    totals = (
        a_counts.groupBy("pair_no")
        .agg(F.sum("a_count").alias("n"), F.count("*").alias("levels_a"))
        .join(
            b_counts.groupBy("pair_no").agg(F.count("*").alias("levels_b")), "pair_no"
        )
    )

    n = F.col("n")
    product = widen_to_decimal(F.col("a_count")) * widen_to_decimal(F.col("b_count"))
    expected = product.cast("double") / n
    non_empty_term = F.sum((F.col("observed") - expected) ** 2 / expected)
    empty_term = (widen_to_decimal(n) * widen_to_decimal(n) - F.sum(product)).cast(
        "double"
    ) / n
    min_dof = F.nullifzero(F.least("levels_a", "levels_b") - 1)
    with_a_counts = LookupTable(a_counts, ["pair_no", "a"]).attach(contingency_df)
    pair_stats = (
        LookupTable(b_counts, ["pair_no", "b"])
        .attach(with_a_counts)
        .join(F.broadcast(totals), "pair_no")
        .groupBy(*totals.columns)
        .agg(F.when(min_dof > 0, non_empty_term + empty_term).alias("chi_square"))
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / n / min_dof))
    )
    pairs_df = create_literal_df(
        records.sparkSession, pairs, "pair_no int, field_a string, field_b string"
    )
    return (
        pairs_df.join(pair_stats, "pair_no", "left")
        .fillna(0, ["n", "levels_a", "levels_b"])
        .drop("pair_no")
    )


def audit_shard_clocks(records: DataFrame) -> DataFrame:
    """Report duplicate and missing sequence numbers, invalid keys and clock consistency per shard.

    A record's clock origin is its timestamp minus ``seq``. A consistent clock has a single origin.
    """
    seq, ts = F.col("seq"), F.col("ts")
    distinct_seqs = F.count_distinct(seq)
    return (
        records.withColumn("ts", key_time(F.col("log_key")))
        .groupBy("shard_id")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - distinct_seqs).alias("repeated_seqs"),
            (F.max(seq) - (distinct_seqs - 1) - F.min(seq)).alias("missing_seqs"),
            (F.count("*") - F.count(ts)).alias("bad_keys"),
            F.count_distinct(F.unix_seconds(ts) - widen_to_decimal(seq)).alias(
                "clock_origins"
            ),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
    )
