"""Sample numeric values from dictionaries that the catalog declares as ``Integer``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.domains import Domain, NumberRange, WordRange
from logloom.functions.draws import DEFAULT_SEED, row_seed, derive_seed
from logloom.functions.numbers import parse_integer
from logloom.operators.generation import build_word_pool
from logloom.sources.dictionary_store import Dictionaries


class Bounds(NamedTuple):
    """Bounds and stride for a ``NumberRange``. The defaults select the entire dictionary."""

    lower: str | None = None
    upper: str | None = None
    stride: int = 1


class IntegerDictionaries:
    """The dictionaries whose ``vtype`` is exactly ``Integer``."""

    def __init__(self, dictionaries: Dictionaries):
        integer_dicts = dictionaries.catalog.filter(F.col("vtype") == "Integer").select(
            "dict_name"
        )
        self.names = sorted({name for (name,) in integer_dicts.collect()})
        self._words = dictionaries.words.filter(F.col("dict_name").isin(self.names))

    def as_declared(self, domains: Mapping[str, Domain]) -> dict[str, Domain]:
        """Convert each ``WordRange`` over an integer dictionary to a ``NumberRange``."""
        return {
            column: (
                NumberRange(*astuple(domain))
                if isinstance(domain, WordRange) and domain.dictionary in self.names
                else domain
            )
            for column, domain in domains.items()
        }

    def set_aside(self) -> DataFrame:
        """Return ``dict_name, word`` for non-integer words, which are excluded from sampling."""
        return self._words.filter(
            parse_integer(F.col("word"), NumberRange.SIGNS).isNull()
        )

    def draw_from_each(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column_bounds: Mapping[str, Bounds],
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Repeat each row per ``dict_name`` and sample each column in ``column_bounds``.

        Columns are sampled independently and are null where no entry falls within their bounds.
        Each column needs one lookup, regardless of the number of dictionaries.
        """
        ranges = {
            column: {name: NumberRange(name, *bounds) for name in self.names}
            for column, bounds in column_bounds.items()
        }
        pool = build_word_pool(
            self._words,
            [
                number_range
                for by_name in ranges.values()
                for number_range in by_name.values()
            ],
        )
        base_seed = row_seed(seed, *keys, "dict_name")
        word_lookups = {
            column: pool.draw_by(
                F.col("dict_name"),
                {name: str(number_range) for name, number_range in by_name.items()},
                derive_seed(base_seed, column),
            )
            for column, by_name in ranges.items()
        }
        exploded = df.withColumn(
            "dict_name", F.explode(F.lit(self.names).cast("array<string>"))
        )
        integer_cols = {
            column: F.col(column).cast("bigint") for column in column_bounds
        }
        return (
            pool.attach(exploded, word_lookups)
            .withColumns(integer_cols)
            .select(*exploded.columns, *column_bounds)
        )
