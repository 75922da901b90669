"""Sample and look up values from the ranges, patterns and choice lists in a domain table.

Each domain is parsed once and joined to its requests. Invalid domains are flagged in the output
instead of failing the job. Each operator drops requests for domain kinds it does not handle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import DEFAULT_SEED, one_of, row_seed, wide_uniform_index
from logloom.functions.numbers import (
    format_address,
    parse_address,
    parse_integer,
    integer_divide,
)
from logloom.functions.patterns import (
    TOO_LONG_MESSAGE,
    fits_max_string_length,
    parse_pattern,
    generate_matching_string,
)
from logloom.operators.joins import LookupTable


def _with_definition(
    requests: DataFrame, domains: DataFrame, kinds: list[str], definition: Column
) -> DataFrame:
    """Add each request's domain ``kind`` and ``definition`` (null if the domain is invalid)."""
    matching_domains = domains.filter(F.col("kind").isin(kinds))
    definitions = matching_domains.select(
        "domain_id", "kind", definition.alias("definition")
    )
    return LookupTable(definitions, ["domain_id"]).attach(requests, "inner")


def _build_range_definition() -> Column:
    lower, upper = (
        F.when(F.col("kind") == "ipv4", parse_address(bound)).otherwise(
            parse_integer(bound, "-")
        )
        for bound in (F.col("lower_bound"), F.col("upper_bound"))
    )
    stride = F.col("stride")
    size = integer_divide(upper - lower, F.greatest(stride, F.lit(1))) + 1
    definition = F.struct(lower.alias("lower"), stride, size.alias("size"))
    return F.when((lower <= upper) & (stride >= 1), definition)


def _get_range_value(definition: Column, index: Column) -> Column:
    return definition["lower"] + index * definition["stride"]


def _sample_range(seed: Column, definition: Column) -> Column:
    return _get_range_value(definition, wide_uniform_index(seed, definition["size"]))


def _sample_pattern(seed: Column, definition: Column) -> Column:
    sample = F.when(
        fits_max_string_length(definition["atoms"]),
        generate_matching_string(seed, definition["atoms"]),
    )
    return sample.otherwise(
        F.raise_error(F.concat(F.lit(TOO_LONG_MESSAGE), definition["regex"]))
    )


def _sample_for_requests(
    enriched: DataFrame, sampler: Callable[[Column, Column], Column], seed: int
) -> DataFrame:
    is_valid = F.isnotnull("definition")
    sample = F.when(
        is_valid, sampler(row_seed(seed, "request_id"), F.col("definition"))
    )
    return enriched.select(
        "request_id", "domain_id", is_valid.alias("valid"), sample.alias("drawn")
    )


def sample_integers(
    requests: DataFrame, domains: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a value from the strided range for each request to an ``integer`` domain."""
    enriched = _with_definition(
        requests, domains, ["integer"], _build_range_definition()
    )
    return _sample_for_requests(enriched, _sample_range, seed)


def sample_addresses(
    requests: DataFrame, domains: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an address from the strided range for each request to an ``ipv4`` domain."""
    enriched = _with_definition(requests, domains, ["ipv4"], _build_range_definition())
    samples = _sample_for_requests(enriched, _sample_range, seed)
    return samples.withColumn("drawn", format_address(F.col("drawn")))


def draw_strings(
    requests: DataFrame, domains: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a string matching the bounded ``regex`` for each request to a ``pattern`` domain."""
    atoms = parse_pattern(F.col("regex"))
    definition = F.when(atoms.isNotNull(), F.struct("regex", atoms.alias("atoms")))
    enriched = _with_definition(requests, domains, ["pattern"], definition)
    return _sample_for_requests(enriched, _sample_pattern, seed)


def sample_choices(
    requests: DataFrame, domains: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an element of ``choices`` for each request to a ``choice`` domain."""
    choices = F.when(F.size("choices") > 0, F.col("choices"))
    return _sample_for_requests(
        _with_definition(requests, domains, ["choice"], choices), one_of, seed
    )


def look_up_ranges(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Return each request's range size and the value at its ``value_index`` as a string."""
    definition = F.col("definition")
    index = F.col("value_index")
    in_range = index.between(0, definition["size"] - 1)
    value = _get_range_value(definition, F.when(in_range, index))
    text = F.when(F.col("kind") == "ipv4", format_address(value)).otherwise(
        value.cast("string")
    )
    outcome = (
        F.when(definition.isNull(), "invalid")
        .when(in_range, "ok")
        .otherwise("out_of_range")
    )
    return _with_definition(
        requests, domains, ["integer", "ipv4"], _build_range_definition()
    ).select(
        "request_id",
        outcome.alias("outcome"),
        definition["size"].alias("value_count"),
        text.alias("value_text"),
    )
