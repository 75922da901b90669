"""Group rare spelling variants under frequent words at edit distance 1.

One edit leaves either the first or the second half of a word intact. The vocabulary is therefore
split into ranges of words that share a half, and each range is sorted and scanned independently;
see ``sorted_scan``. Ranges too large for one task are bisected again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.documents import document_id, document_text
from logloom.llm.sorted_scan import SortedWordList
from logloom.llm.tasks import Columns, map_groups
from logloom.operators.joins import LookupTable
from logloom.scratch import limit_partitions, materialize
from logloom.session import get_task_count

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_ENTRIES_PER_WORD = 4
_SHARDS_PER_TASK = 4
# A shard that exceeds its target entry count by this factor has its ranges bisected.
_OVERSIZE_FACTOR = 4
_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_letter_words(
    docs: DataFrame, min_length: int = 7, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` letters.

    A to Z are lower-cased, and texts are read in full. Null texts yield no words, duplicate rows
    each count, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        document_text(), F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    token = F.col("run")
    # Most tokens have no uppercase letters, and checking is much cheaper than translating them.
    lowercased = F.when(
        token.rlike("[A-Z]"), F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select(document_id(), F.explode(tokens).alias("run")).select(
        "doc_id", lowercased.otherwise(token).alias("word")
    )


def count_vocabulary(
    words: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return ``word, n`` for each distinct word that meets ``min_length`` and ``min_count``."""
    word_counts = words.filter(F.length("word") >= min_length).groupBy("word").count()
    return word_counts.toDF("word", "n").filter(F.col("n") >= min_count)


def _build_range_key() -> Column:
    """Build the blocking key for words that share their first ``head`` and last ``tail`` letters.

    The words have length ``size`` or ``size + 1``, and the edit must lie between prefix and suffix.
    """
    affixes = F.concat(F.left("word", "head"), F.right("word", "tail"))
    return F.concat_ws(":", "size", "head", affixes)


def _count_unmatched_letters() -> Column:
    return F.col("size") - F.col("head") - F.col("tail")


def _bisect_ranges(entries: DataFrame, should_split: Column) -> DataFrame:
    """Assign selected entries to two ranges, one for edits in each half of the unmatched letters."""
    head = F.col("head")
    tail = F.col("tail")
    half = F.shiftright(_count_unmatched_letters(), 1)
    prefix_range = F.struct((head + half).alias("head"), tail)
    suffix_range = F.struct(
        head, (tail + _count_unmatched_letters() - half).alias("tail")
    )
    ranges = F.when(should_split & (half > 0), F.array(prefix_range, suffix_range))
    return entries.select(
        "word", "n", "size", F.inline(ranges.otherwise(F.array(F.struct(head, tail))))
    )


def _build_sharded_entries(vocabulary: DataFrame, shard_entries: int) -> DataFrame:
    """Return one row per word and range it belongs to, with the range's ``shard``."""
    num_words, min_length = vocabulary.agg(
        F.count("*"), F.min(F.length("word"))
    ).first()
    min_shards = get_task_count(vocabulary.sparkSession) * _SHARDS_PER_TASK
    num_shards = max(num_words * _ENTRIES_PER_WORD // shard_entries, min_shards)
    length, zero = F.length("word"), F.lit(0)
    sizes = F.explode(
        F.sequence(F.greatest(length - 1, F.lit(min_length or 0)), length)
    )
    entries = vocabulary.withColumn("size", sizes).withColumns(
        {"head": zero, "tail": zero}
    )
    entries = _bisect_ranges(entries, F.lit(True))
    while True:
        entries = entries.withColumn(
            "shard", F.pmod(F.xxhash64(_build_range_key()), num_shards)
        )
        shard_counts = (
            entries.filter(_count_unmatched_letters() > 1).groupBy("shard").count()
        )
        oversized = limit_partitions(
            shard_counts.filter(F.col("count") > _OVERSIZE_FACTOR * shard_entries),
            num_shards,
        )
        oversized_lookup = LookupTable(materialize(oversized), ["shard"])
        if not oversized_lookup.row_count:
            return entries
        entries = _bisect_ranges(oversized_lookup.attach(entries), F.isnotnull("count"))


def _scan_shard(shard: pa.Table) -> Iterator[Columns]:
    shard = shard.sort_by([("range", "ascending"), ("core", "ascending")])
    cores = shard["core"].combine_chunks()
    ranges = shard["range"]
    is_range_start = np.append(True, pc.not_equal(ranges[1:], ranges[:-1]))
    first, second = (
        shard.take(indices)
        for indices in SortedWordList(cores, is_range_start).near_pairs()
    )
    # Deduplicate: emit a pair only from the range of its shorter word and first differing letter.
    both_longer = pc.and_(first["is_longer"], second["is_longer"])
    is_prefix = pc.equal(first["core"], pc.utf8_slice_codeunits(second["core"], 0, -1))
    should_emit = pc.invert(pc.or_(both_longer, pc.and_(is_prefix, first["has_tail"])))
    columns = first["word"], first["n"], second["word"], second["n"]
    yield [column.filter(should_emit).combine_chunks() for column in columns]


def _find_one_edit_pairs(vocabulary: DataFrame, shard_entries: int) -> DataFrame:
    if shard_entries < 1:
        raise ValueError(
            f"A shard needs room for at least one entry, not {shard_entries}"
        )
    length = F.length("word")
    head = F.col("head")
    tail = F.col("tail")
    entries = _build_sharded_entries(vocabulary, shard_entries).select(
        "shard",
        "word",
        "n",
        _build_range_key().alias("range"),
        F.substr("word", head + 1, length - head - tail).alias("core"),
        (length > F.col("size")).alias("is_longer"),
        (tail > 0).alias("has_tail"),
    )
    return map_groups(entries, "shard", _scan_shard, _PAIR_SCHEMA)


def _aggregate_word_counts(vocabulary: DataFrame) -> DataFrame:
    valid_rows = vocabulary.filter(F.isnotnull("word") & (F.col("n") > 0))
    return materialize(
        valid_rows.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    )


def find_similar_words(
    vocabulary: DataFrame, *, shard_entries: int = 1 << 15
) -> DataFrame:
    """Return one ``word, n, other, other_n`` row per pair of words at edit distance exactly 1.

    An edit inserts, deletes or replaces a code point. Rows without a word or a positive ``n`` are
    dropped, and ``n`` is summed per word. ``shard_entries`` is the approximate number of words a
    task sorts at once, and does not affect the result.
    """
    return _find_one_edit_pairs(_aggregate_word_counts(vocabulary), shard_entries)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve ``word, form`` to ``word, root`` by pointer jumping, doubling the hops each pass."""
    roots = forms.toDF("word", "root")
    while True:
        ancestor_lookup = LookupTable(roots.toDF("root", "further"), ["root"])
        joined = materialize(
            limit_partitions(ancestor_lookup.attach(roots), ancestor_lookup.row_count)
        )
        if joined.filter(F.isnotnull("further")).isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(
    vocabulary: DataFrame, *, ratio: int = 10, shard_entries: int = 1 << 15
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word in a ``word, n`` vocabulary.

    ``form`` is the most frequent similar word (see ``find_similar_words``), with ties broken by
    code point order. It is null unless it is at least ``ratio`` times as frequent as the word.
    ``root`` is the end of the chain of forms. An empty vocabulary yields no rows.
    """
    if ratio <= 1:
        raise ValueError(
            f"Forms must be more frequent than their words, but the ratio is {ratio}"
        )
    vocabulary = _aggregate_word_counts(vocabulary)

    def build_candidate(
        word_col: str, count_col: str, other_col: str, other_count_col: str
    ) -> Column:
        sort_key = F.struct(
            (-F.col(other_count_col)).alias("rarity"), F.col(other_col).alias("form")
        )
        eligible = F.when(F.col(other_count_col) >= F.col(count_col) * ratio, sort_key)
        return F.struct(F.col(word_col).alias("word"), eligible.alias("offer"))

    candidates = build_candidate("word", "n", "other", "other_n"), build_candidate(
        "other", "other_n", "word", "n"
    )
    best_matches = materialize(
        _find_one_edit_pairs(vocabulary, shard_entries)
        .select(F.inline(F.array(*candidates)))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("offer").alias("best"))
    )
    roots = _resolve_roots(
        best_matches.filter(F.isnotnull("best")).select("word", "best.form")
    )
    return (
        vocabulary.join(best_matches, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "best.form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            (-F.col("best.rarity")).alias("form_n"),
        )
    )
