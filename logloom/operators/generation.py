"""Generate synthetic columns for DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.domains import Domain, Joined, Letters
from logloom.functions.draws import DEFAULT_SEED, row_seed, derive_seed, uniform_index
from logloom.functions.evaluation import limit_codegen_method_size
from logloom.functions.numbers import integer_divide
from logloom.functions.patterns import parse_pattern
from logloom.operators.joins import LookupTable
from logloom.operators.ordering import number_rows
from logloom.operators.shards import generate_row_numbers
from logloom.operators.word_pool import MAX_WORD_LENGTH, WordPool, Words
from logloom.sources.tables import evaluate_constant
from logloom.sources.word_index import index_words

_SHUFFLE_PASSES = 6
# When words are looked up with a shuffle join, each task sorts one row per sampled word.
_JOINED_WORDS_PER_TASK = 1 << 20


def build_pattern_domain(spark: SparkSession, pattern: str) -> Domain:
    """Build a domain of strings matching a bounded pattern such as ``[A-Z]{2}-[0-9]{1,4}``."""
    atoms = evaluate_constant(spark, parse_pattern(F.lit(pattern)))
    if atoms is None:
        raise ValueError(f"Not a bounded pattern: {pattern!r}")
    return Joined(*(Letters(*atom) for atom in atoms))


def get_dictionary_names(domains: Iterable[Domain]) -> list[str]:
    """Return the sorted names of all dictionaries referenced by the domains."""
    return sorted(
        {name for domain in domains for names in domain.word_sources for name in names}
    )


def build_word_pool(words: Words, domains: Collection[Domain]) -> WordPool:
    """Build the word pool for ``domains``. An empty dictionary or range yields nulls."""
    names = get_dictionary_names(domains)
    ranges = [word_range for domain in domains for word_range in domain.word_ranges]
    if not ranges:
        return WordPool(words, names)
    unsliced_names = set(names).difference(map(str, ranges))
    return WordPool(index_words(words, unsliced_names, MAX_WORD_LENGTH, ranges), names)


def build_required_word_pool(
    words: Words | None, domains: Collection[Domain]
) -> WordPool | None:
    """Build the word pool for ``domains``, or return None if they do not need one.

    Raises ``ValueError`` if a required dictionary or range is unknown or empty.
    """
    names = get_dictionary_names(domains)
    pool = build_word_pool(words, domains) if names and words is not None else None
    missing = [name for name in names if pool is None or not pool.size(name)]
    if missing:
        raise ValueError(f"Unknown or empty dictionaries: {', '.join(missing)}")
    return pool


def get_max_rows_per_task(
    domains: Iterable[Domain], pool: WordPool | None
) -> int | None:
    """Return the partition row limit for ``generate_columns``, or None if rows are streamed."""
    words_per_row = sum(len(domain.word_sources) for domain in domains)
    if not words_per_row or pool.keeps_order:
        return None
    return -(-_JOINED_WORDS_PER_TASK // words_per_row)


def generate_columns(
    df: DataFrame,
    keys: Sequence[str],
    domains: Mapping[str, Domain],
    pool: WordPool | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one independently sampled column per domain.

    A value depends only on the seed, the row's ``keys`` and the column name, so adding rows
    or columns never changes existing values. Dictionary-backed domains require a ``pool``.
    """
    base_seed = F.col("_seed")
    word_lookups, values = {}, []
    for column, domain in domains.items():
        column_seed = derive_seed(base_seed, column)
        column_lookups = {
            f"_{column}_word_{word_no}": pool.draw(
                names, derive_seed(column_seed, f"word {word_no}")
            )
            for word_no, names in enumerate(domain.word_sources)
        }
        word_lookups.update(column_lookups)
        values.append(domain.draw(column_seed, map(F.col, column_lookups)))
    seeded = df.withColumn("_seed", row_seed(seed, *keys))
    generated_cols = (
        value.alias(column)
        for value, column in zip(limit_codegen_method_size(values), domains)
    )
    return (pool.attach(seeded, word_lookups) if word_lookups else seeded).select(
        *df.columns, *generated_cols
    )


def with_shuffled_cell(
    df: DataFrame, index: Column, dimensions: Mapping[str, int], seed: int
) -> DataFrame:
    """Map each ``index`` below a grid's cell count to a unique pseudorandom cell.

    ``dimensions`` maps the two coordinate columns to their sizes. The permutation is a Feistel
    network: each round shifts one coordinate by a hash of the other. Rounds are invertible, so
    there are no collisions. The grid, which may have trillions of cells, is never materialized.
    """
    shifted_col, fixed_col = dimensions
    df = df.withColumns(
        {
            shifted_col: index % dimensions[shifted_col],
            fixed_col: integer_divide(index, dimensions[shifted_col]),
        }
    )
    for round_no in range(_SHUFFLE_PASSES):
        shift = uniform_index(
            row_seed(seed, F.lit(round_no), fixed_col), dimensions[shifted_col]
        )
        df = df.withColumn(
            shifted_col, F.pmod(F.col(shifted_col) + shift, dimensions[shifted_col])
        )
        shifted_col, fixed_col = fixed_col, shifted_col
    return df


def sample_unique_pairs(
    df: DataFrame,
    key: str,
    words: DataFrame,
    dictionaries: Mapping[str, str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a word pair per row without replacement, yielding nulls once pairs are exhausted.

    ``dictionaries`` maps the two new columns to their source dictionaries. Only distinct,
    non-empty words are sampled. ``key`` must be unique.
    """
    pool = WordPool(words.filter(F.col("word") != "").distinct(), dictionaries.values())
    width, height = (pool.size(name) for name in dictionaries.values())
    dimensions = {"_across": max(width, 1), "_down": max(height, 1)}
    has_pair = integer_divide(F.col("_turn"), dimensions["_across"]) < (
        height if width else 0
    )
    numbered = number_rows(df, [key], "_turn")
    cells = with_shuffled_cell(
        numbered, F.when(has_pair, F.col("_turn")), dimensions, seed
    )
    word_lookups = {
        column: pool.at(name, F.col(coord_col))
        for (column, name), coord_col in zip(
            dictionaries.items(), dimensions, strict=True
        )
    }
    return pool.attach(cells, word_lookups).select(*df.columns, *dictionaries)


def resample(
    records: DataFrame, key: str, factor: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``factor`` times the input row count with replacement, numbered by ``draw_no``."""
    population = LookupTable(number_rows(records, [key], "_ticket"), ["_ticket"])
    samples = generate_row_numbers(
        records.sparkSession, range(int(population.row_count * factor)), "draw_no"
    )
    row_index = uniform_index(row_seed(seed, "draw_no"), max(population.row_count, 1))
    return population.attach(samples.withColumn("_ticket", row_index), "inner").drop(
        "_ticket"
    )
