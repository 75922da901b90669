"""Dictionary domains: strided dictionary ranges, each defined by a row in a table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.domains import NumberRange, WordRange
from logloom.functions.draws import DEFAULT_SEED, row_seed, uniform_index
from logloom.functions.numbers import ceil_divide, parse_integer, integer_divide
from logloom.operators.dictionaries import collation_key
from logloom.operators.joins import LookupTable
from logloom.operators.ordering import number_rows
from logloom.scratch import checkpoint
from logloom.sources.dictionary_store import Dictionaries
from logloom.sources.tables import create_literal_df

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def _key(column: str) -> Column:
    return collation_key(F.col(column), F.col("case_sensitive"))


def _filter_by_stride(numbered: DataFrame) -> DataFrame:
    ordinal = F.col("ordinal")
    stride = F.col("stride")
    return numbered.filter(ordinal % stride == 0).select(
        "domain_id", integer_divide(ordinal, stride).alias("value_index"), "word"
    )


def _find_matching_words(domains: DataFrame, words: DataFrame) -> DataFrame:
    """Return the words within each domain's length limit and bounds, with their ``sort_key``."""
    sort_key = _key("word")
    lower, upper = (
        F.coalesce(_key(bound), sort_key) for bound in ("lower_bound", "upper_bound")
    )
    return (
        LookupTable(domains, ["dict_name"])
        .attach(words, "inner")
        .filter(
            (F.length("word") <= F.col("max_length")) & sort_key.between(lower, upper)
        )
        .select("domain_id", "stride", sort_key.alias("sort_key"), "word")
    )


def _build_slices(matches: DataFrame) -> DataFrame:
    return _filter_by_stride(
        number_rows(matches, ["sort_key", "word"], "ordinal", by=["domain_id"])
    )


def select_range_words(words: DataFrame, ranges: Iterable[WordRange]) -> DataFrame:
    """Return ``dict_name, word, ordinal`` for each range, using its string form as the name."""
    ranges = set(ranges)
    domains = create_literal_df(
        words.sparkSession,
        [(str(word_range), *astuple(word_range)) for word_range in ranges],
        "domain_id string, dict_name string, lower_bound string, upper_bound string,"
        " stride int, max_length int, case_sensitive boolean",
    )
    numeric_ids = [
        str(word_range) for word_range in ranges if isinstance(word_range, NumberRange)
    ]
    is_number = parse_integer(F.col("word"), NumberRange.SIGNS).isNotNull()
    matches = _find_matching_words(domains, words)
    entries = _build_slices(
        matches.filter(~F.col("domain_id").isin(numeric_ids) | is_number)
    )
    return entries.select("domain_id", "word", "value_index").toDF(
        "dict_name", "word", "ordinal"
    )


class DictionarySlices:
    """Slices for all domains whose ``kind`` is ``dictionary``.

    A slice contains the words of ``dict_name`` that have at most ``max_length`` characters and
    fall within the inclusive bounds (null means unbounded). Words are sorted using the domain's
    case sensitivity, and every ``stride``-th word is kept, starting with the first.
    """

    def __init__(self, value_domains: DataFrame, dictionaries: Dictionaries):
        validation_error = (
            F.when(F.isnull("dict_id"), "unknown dictionary")
            .when(_key("lower_bound") > _key("upper_bound"), "reversed bounds")
            .when(F.col("stride") < 1, "stride below 1")
        )
        self._domains = checkpoint(
            value_domains.filter(F.col("kind") == "dictionary")
            .join(
                dictionaries.catalog.select("dict_name", "dict_id"), "dict_name", "left"
            )
            .withColumn("problem", validation_error)
        )
        self._matches = _find_matching_words(
            self._domains.filter(F.isnull("problem")), dictionaries.words
        )

    def invalid_domains(self) -> DataFrame:
        """Return ``domain_id, problem`` for domains that failed validation and have no slice."""
        return self._domains.filter(F.isnotnull("problem")).select(
            "domain_id", "problem"
        )

    def sizes(self) -> DataFrame:
        """Return ``domain_id, valid, value_count``, computed without sorting the words."""
        size = ceil_divide(F.count("*"), F.max("stride")).alias("size")
        is_valid = F.isnull("problem")
        return self._domains.join(
            self._matches.groupBy("domain_id").agg(size), "domain_id", "left"
        ).select(
            "domain_id",
            is_valid.alias("valid"),
            F.when(is_valid, F.zeroifnull("size")).alias("value_count"),
        )

    @cached_property
    def entries(self) -> DataFrame:
        """``domain_id, value_index, word`` for every word of every slice."""
        return _build_slices(self._matches)

    def _first_entries(self, limit: int) -> DataFrame:
        """Return the first ``limit`` entries of each slice.

        Spark avoids a full sort for ranks up to its window group limit threshold.
        """
        max_rank = (limit - 1) * (
            self._domains.agg(F.max("stride")).first()[0] or 1
        ) + 1
        if max_rank > int(
            self._domains.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
        ):
            return self.entries.filter(F.col("value_index") < limit)
        rank = F.row_number().over(
            Window.partitionBy("domain_id").orderBy("sort_key", "word")
        )
        top_matches = self._matches.withColumn("rank", rank).filter(
            F.col("rank") <= max_rank
        )
        entries = _filter_by_stride(
            top_matches.withColumn("ordinal", F.col("rank") - 1)
        )
        return entries.filter(F.col("value_index") < limit)

    def preview(self, limit: int) -> DataFrame:
        """Return ``sizes`` with the ``first_values`` of each valid domain."""
        sorted_words = F.sort_array(F.collect_list(F.struct("value_index", "word")))[
            "word"
        ]
        previews = (
            self._first_entries(limit)
            .groupBy("domain_id")
            .agg(sorted_words.alias("first_values"))
        )
        first_values = F.when(F.col("valid"), F.coalesce("first_values", F.array()))
        return (
            self.sizes()
            .join(previews, "domain_id", "left")
            .withColumn("first_values", first_values)
        )

    @cached_property
    def _tables(self) -> tuple[LookupTable, LookupTable]:
        return (
            LookupTable(checkpoint(self.sizes()), ["domain_id"]),
            LookupTable(self.entries, ["domain_id", "value_index"]),
        )

    def _answer(
        self, requests: DataFrame, index: Column, unmatched_outcome: str
    ) -> DataFrame:
        sizes, entries = self._tables
        joined = entries.attach(
            sizes.attach(requests, "inner").withColumn("value_index", index)
        )
        outcome = (
            F.when(~F.col("valid"), "invalid")
            .when(F.isnull("word"), unmatched_outcome)
            .otherwise("ok")
        )
        return joined.select(
            "request_id", "domain_id", outcome.alias("outcome"), "word"
        )

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Look up the ``word`` at each request's ``value_index``.

        The ``outcome`` is ``ok``, ``out_of_range`` or ``invalid``.
        """
        return self._answer(requests, F.col("value_index"), "out_of_range")

    def draw(self, requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample a random ``word`` for each request.

        The ``outcome`` is ``ok``, ``empty`` or ``invalid``.
        """
        index = uniform_index(row_seed(seed, "request_id"), F.nullifzero("value_count"))
        return self._answer(requests, index, "empty")
