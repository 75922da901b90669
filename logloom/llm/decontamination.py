"""Detect benchmark passages in a corpus with spaced seeds, using only built-in Spark functions.

A mask such as ``1101111`` hashes the words at its 1 positions and ignores the rest, so it can still
match when a word was substituted. Corpus seeds are joined to benchmark seeds, and the words around
each hit are compared. See Kucherov et al., "Multiseed lossless filtration", 2005.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.documents import (
    KEY_COLUMNS,
    nest_rows,
    document_id,
    document_key,
    unnest_rows,
    document_text,
)
from logloom.operators.joins import LookupTable
from logloom.scratch import materialize

# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"[a-z[{_LETTER}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_LETTER}]"
_CHUNK_WORDS = 256
_MAX_BROADCAST_WORDS = 1_000_000
_SKEW_THRESHOLD = 64


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    The masks must be lossless: at least one must match wherever the substitutions occur.
    Increase ``min_words`` to ignore items short enough to appear in clean documents by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 1

    def __post_init__(self) -> None:
        if not all("1" in mask and set(mask) <= {"0", "1"} for mask in self.masks):
            raise ValueError(f"Masks are made of ones and zeros, unlike {self.masks}")
        if not self._is_lossless(self.window, self.substitutions):
            raise ValueError(f"The masks of {self} would miss some overlaps")

    def _is_lossless(self, length: int, substitutions: int) -> bool:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in combinations(range(length), substitutions)
        )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` words, up to one window."""
        candidates = range(self.substitutions * length // self.window + 1)
        return max((n for n in candidates if self._is_lossless(length, n)), default=0)

    def for_length(self, length: int) -> OverlapRule:
        """Return the rule for items of ``length`` words, using exact matching if no mask fits."""
        return (
            self
            if self._is_lossless(length, 0)
            else OverlapRule(length, 0, ("1" * length,))
        )

    def hole_patterns(self, length: int) -> list[int]:
        """Return a bitmask for each allowed set of mismatch positions in ``length`` words."""
        return [
            sum(1 << position for position in positions)
            for count in range(self.tolerance(length) + 1)
            for positions in combinations(range(length), count)
        ]


class Overlaps(NamedTuple):
    """All overlaps, stored without a row for every document-item pair that shares a template.

    ``direct`` has one row per document, item and alignment. Documents with the same pattern of
    matches against frequent benchmark windows share a ``profile``. ``profiles`` maps each document
    to its profile and the word offset where it starts, ``origin``. ``shared`` has one row per
    profile, item and alignment, with word offsets relative to the origin. ``profiles`` and
    ``shared`` are None if no seed exceeds the skew threshold.
    """

    direct: DataFrame
    profiles: DataFrame | None = None
    shared: DataFrame | None = None


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


def _words() -> Column:
    return F.regexp_extract_all(F.lower(document_text()), F.lit(_WORD_PATTERN), 0)


def _explode_range(first: Column, last: Column, step: int = 1) -> Column:
    """Explode an inclusive range into one row per value. An empty range produces no rows."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))))


def _with_seeds(
    texts: DataFrame, words_col: str, position_col: str, rule: OverlapRule
) -> DataFrame:
    """Return one row per mask and word position; ``seed`` is null if the mask runs past the end."""
    num_words = F.size(words_col)
    position = F.col(position_col)
    seeds = [
        F.when(
            position + len(mask) <= num_words,
            F.xxhash64(
                F.lit(mask_id),
                *(
                    F.get(words_col, position + offset)
                    for offset in _mask_offsets(mask)
                ),
            ),
        )
        for mask_id, mask in enumerate(rule.masks)
    ]
    exploded = texts.withColumn(
        position_col, _explode_range(F.lit(0), num_words - min(map(len, rule.masks)))
    )
    return exploded.withColumn("seed", F.explode(F.array(*seeds)))


def _chunk_benchmark(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Deduplicate items and split long ones into overlapping chunks to keep rows small."""
    items = (
        benchmark.groupBy(_words().alias("words"))
        .agg(F.min(F.col("item_id").cast("bigint")).alias("item_id"))
        .filter(F.size("words") >= max(rule.min_words, 1))
        .withColumn("window", F.least(F.size("words"), F.lit(rule.window)))
    )
    tolerances = F.lit([rule.tolerance(length) for length in range(rule.window + 1)])
    chunk_start = _explode_range(
        F.lit(0), F.size("words") - F.col("window"), _CHUNK_WORDS
    )
    chunk = F.slice("words", F.col("piece_start") + 1, _CHUNK_WORDS + rule.window - 1)
    return materialize(
        items.withColumn("piece_start", chunk_start).select(
            F.monotonically_increasing_id().alias("piece"),
            "item_id",
            "piece_start",
            chunk.alias("item_words"),
            "window",
            F.get(tolerances, "window").alias("tolerance"),
        )
    )


def _split_for_broadcast(chunks: DataFrame, max_words: int) -> Iterator[DataFrame]:
    """Hash-partition chunks until each block has at most ``max_words`` words or a single chunk."""
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("piece"), num_blocks)
        sizes = chunks.groupBy(block_id).agg(
            F.sum(F.size("item_words")).alias("words"), F.count("*").alias("pieces")
        )
        largest_size = sizes.filter("pieces > 1").agg(F.max("words")).first()[0] or 0
        if largest_size <= max_words:
            return (chunks.filter(block_id == i) for i in range(num_blocks))
        num_blocks = num_blocks * largest_size // max_words + 1


def _blocks_by_rule(
    benchmark: DataFrame, rule: OverlapRule, max_words: int
) -> Iterator[tuple[DataFrame, OverlapRule]]:
    """Yield blocks of benchmark chunks, each with the rule used to match it."""
    chunks = _chunk_benchmark(benchmark, rule)
    lengths_by_rule = {rule: []}
    for (window,) in chunks.select("window").distinct().collect():
        lengths_by_rule.setdefault(rule.for_length(window), []).append(window)
    for block_rule, lengths in lengths_by_rule.items():
        blocks = _split_for_broadcast(
            chunks.filter(F.col("window").isin(lengths)), max_words
        )
        yield from ((block, block_rule) for block in blocks)


def _window_start_bounds(rule: OverlapRule) -> tuple[Column, Column]:
    """Return the first and last start offsets in ``words`` of windows that can contain a hit."""
    position, window = F.col("place"), F.col("window")
    min_start = F.greatest(position - window + min(map(len, rule.masks)), F.lit(0))
    return min_start, F.least(position, F.size("words") - window)


def _alignments_by_seed(
    texts: DataFrame, chunks: DataFrame, seed_index: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compare each window around a hit with every benchmark occurrence of the same seed."""
    hits = (
        _with_seeds(texts, "words", "place", rule)
        .join(F.broadcast(seed_index.select("seed", "piece", "item_place")), "seed")
        .join(F.broadcast(chunks), "piece")
    )
    shift = F.col("place") - F.col("item_place")
    min_start, max_start = _window_start_bounds(rule)
    max_start = F.least(max_start, F.size("item_words") + shift - F.col("window"))
    aligned = hits.withColumn(
        "start", _explode_range(F.greatest(min_start, shift), max_start)
    )
    return _verify_alignments(
        aligned.withColumn("item_start", F.col("start") - shift), rule
    )


def _extract_passages(
    texts: DataFrame, seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the distinct windows around hits on ``seeds``, with ``start`` and ``passage`` text."""
    text_seeds = _with_seeds(texts, "words", "place", rule)
    join_keys = [name for name in seeds.columns if name in text_seeds.columns]
    return (
        text_seeds.join(F.broadcast(seeds), join_keys)
        .withColumn("start", _explode_range(*_window_start_bounds(rule)))
        .withColumn(
            "passage", F.array_join(F.slice("words", F.col("start") + 1, "window"), " ")
        )
        .drop("seed", "place", "words")
        .distinct()
    )


def _with_variants(passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each ``passage`` into one ``variant`` per allowed set of wildcard positions."""
    wildcard_patterns = F.lit(
        [rule.hole_patterns(length) for length in range(rule.window + 1)]
    )
    masked_words = (
        F.when(F.bit_get("holes", F.lit(n)) == 0, F.get("words", n)).otherwise("?")
        for n in range(rule.window)
    )
    tokenized = passages.withColumn("words", F.split("passage", " "))
    exploded = tokenized.withColumn(
        "holes", F.explode(F.get(wildcard_patterns, "window"))
    )
    return exploded.withColumn("variant", F.concat_ws(" ", *masked_words))


def _join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    return LookupTable(lookup_df, [key]).attach(df, "inner")


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge word ranges into one per ``group_cols``, item and alignment."""
    return ranges.groupBy(*group_cols, "item_id", "alignment").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("substitutions").alias("substitutions"),
    )


def _merge_windows(
    windows: DataFrame, item_start: Column, *group_cols: str
) -> DataFrame:
    start = F.col("start")
    bounds = {"first_word": start, "end_word": start + F.col("window")}
    return _merge_ranges(
        windows.withColumns({"alignment": start - item_start, **bounds}), *group_cols
    )


def _item_windows(links: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the distinct benchmark windows in the classes linked to each ``key``."""
    return materialize(
        _join_lookup(links.select(key, "class"), members, "class")
        .groupBy(key, "item_id", "item_start")
        .agg(F.min("substitutions").alias("substitutions"))
    )


def _digest(values: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(F.sort_array(values)), 256))


def _overlaps_by_profile(
    passages: DataFrame, links: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build ``Overlaps.profiles`` and ``Overlaps.shared``.

    Passages that belong to the same classes share a signature, stored in the ``kind`` column.
    """
    grouped = links.groupBy("passage").agg(F.collect_list("class").alias("classes"))
    signatures = materialize(grouped.withColumn("kind", _digest(F.col("classes"))))
    relative_steps = F.transform(
        "steps", lambda step: step.withField("start", step["start"] - F.col("origin"))
    )
    profiles = materialize(
        _join_lookup(passages, signatures.select("passage", "kind"), "passage")
        .groupBy(*KEY_COLUMNS, "doc_id")
        .agg(
            F.min("start").alias("origin"),
            F.collect_list(F.struct("start", "window", "kind")).alias("steps"),
        )
        .withColumn("steps", relative_steps)
        .withColumn("profile", _digest(F.col("steps")))
    )
    classes = signatures.dropDuplicates(["kind"]).select(
        "kind", F.explode("classes").alias("class")
    )
    windows = profiles.dropDuplicates(["profile"]).select("profile", F.inline("steps"))
    aligned = _join_lookup(windows, _item_windows(classes, members, "kind"), "kind")
    shared = _merge_windows(aligned, F.col("item_start"), "profile")
    return profiles.drop("steps"), materialize(shared)


def _overlaps_by_variant(
    passages: DataFrame, item_passages: DataFrame, rule: OverlapRule, crowded_above: int
) -> Overlaps:
    """Match each window around a skewed seed hit to all benchmark windows within tolerance.

    Two windows match if and only if they share a variant, so benchmark windows are grouped into
    one class per variant. Small classes are joined to documents, and large ones to profiles.
    """
    variants = _with_variants(item_passages, rule).select(
        "variant",
        "item_id",
        (F.col("piece_start") + F.col("start")).alias("item_start"),
        F.bit_count("holes").alias("substitutions"),
    )
    grouped = variants.groupBy("variant").agg(
        (F.count("*") > crowded_above).alias("is_large")
    )
    classes = materialize(grouped.withColumn("class", F.monotonically_increasing_id()))
    class_lookup = LookupTable(classes, ["variant"])
    members = materialize(
        class_lookup.attach(variants, "inner").drop("variant", "is_large")
    )
    doc_variants = _with_variants(passages.select("passage", "window").distinct(), rule)
    links = materialize(
        class_lookup.attach(doc_variants.select("passage", "variant"), "inner").drop(
            "variant"
        )
    )
    small_class_windows = _item_windows(
        links.filter("NOT is_large"), members, "passage"
    )
    aligned = _join_lookup(passages, small_class_windows, "passage")
    direct = materialize(
        _merge_windows(aligned, F.col("item_start"), *KEY_COLUMNS, "doc_id")
    )
    return Overlaps(
        direct, *_overlaps_by_profile(passages, links.filter("is_large"), members)
    )


def _verify_alignments(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare aligned document and item words, and merge the windows within tolerance."""
    window = F.col("window")
    start = F.col("start")
    item_start = F.col("item_start")
    mismatches = (
        (window > n)
        & (F.get("words", start + n) != F.get("item_words", item_start + n))
        for n in range(rule.window)
    )
    scored = aligned.withColumn(
        "substitutions", sum(mismatch.cast("int") for mismatch in mismatches)
    )
    matches = scored.filter(F.col("substitutions") <= F.col("tolerance"))
    return _merge_windows(
        matches, item_start + F.col("piece_start"), *KEY_COLUMNS, "doc_id"
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    broadcast_words: int = _MAX_BROADCAST_WORDS,
    crowded_above: int = _SKEW_THRESHOLD,
) -> Overlaps:
    """Return the same matches as ``find_overlaps`` in a compact form for reporting and filtering."""
    texts = docs.select(*document_key(), document_id(), _words().alias("words"))
    matches, passages, item_passages = [], [], []
    for chunks, block_rule in _blocks_by_rule(benchmark, rule, broadcast_words):
        seed_index = _with_seeds(chunks, "item_words", "item_place", block_rule).dropna(
            subset="seed"
        )
        skewed_seeds = materialize(
            seed_index.groupBy("seed")
            .agg(F.count("*").alias("places"), F.collect_set("window").alias("windows"))
            .filter(F.col("places") > crowded_above)
            .select("seed", F.explode("windows").alias("window"))
        )
        if not skewed_seeds.isEmpty():
            seed_index = seed_index.join(skewed_seeds, "seed", "left_anti")
            passages.append(
                materialize(_extract_passages(texts, skewed_seeds, block_rule))
            )
            item_texts = chunks.withColumnRenamed("item_words", "words")
            item_passages.append(
                materialize(_extract_passages(item_texts, skewed_seeds, block_rule))
            )
        matches.append(
            materialize(_alignments_by_seed(texts, chunks, seed_index, block_rule))
        )
    if not passages:
        return Overlaps(_merge_ranges(_union_all(matches), *KEY_COLUMNS, "doc_id"))
    overlaps = _overlaps_by_variant(
        _union_all(passages), _union_all(item_passages), rule, crowded_above
    )
    return overlaps._replace(
        direct=_merge_ranges(
            _union_all([*matches, overlaps.direct]), *KEY_COLUMNS, "doc_id"
        )
    )


def _merge_shared_overlaps(direct: DataFrame, shared: DataFrame) -> DataFrame:
    """Merge direct overlaps with shared overlaps already joined to a document and its origin."""
    offset_cols = ("alignment", "first_word", "end_word")
    shifted = shared.withColumns(
        {name: F.col(name) + F.col("origin") for name in offset_cols}
    )
    return _merge_ranges(
        direct.unionByName(shifted.select(*direct.columns)), *KEY_COLUMNS, "doc_id"
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    broadcast_words: int = _MAX_BROADCAST_WORDS,
    crowded_above: int = _SKEW_THRESHOLD,
) -> DataFrame:
    """Return one row per overlap between a document and a ``benchmark`` item (item_id, text).

    The output has the document key, ``doc_id``, ``item_id``, the document word range ``first_word``
    to ``end_word``, and the minimum ``substitutions`` of any window in that range. Words are runs
    of letters and digits, compared in lowercase. In scripts without spaces, such as Chinese, each
    character is a word.

    An item shorter than the window must match in full, within ``rule.tolerance``. An item shorter
    than every mask must match exactly, and each such length costs an extra scan. Null items and
    items without words match nothing. Items with identical words are deduplicated, keeping the
    lowest id. See ``logloom.llm.documents`` for document edge cases.

    The corpus is scanned but never shuffled. A benchmark with more than ``broadcast_words`` words
    is matched in blocks of that size, each requiring its own scans. A skewed seed, one that occurs
    more than ``crowded_above`` times in a block (e.g. in a preamble shared by many items), is
    matched through window classes. Neither limit affects the result. A shared preamble produces a
    row for every document-item pair that contains it; ``match_benchmark`` avoids this expansion.
    """
    direct, profiles, shared = match_benchmark(
        docs,
        benchmark,
        rule,
        broadcast_words=broadcast_words,
        crowded_above=crowded_above,
    )
    if profiles is None:
        return direct.drop("alignment")
    return _merge_shared_overlaps(
        direct, _join_lookup(profiles, shared, "profile")
    ).drop("alignment")


def _aggregate_overlap_stats(ranges: DataFrame, *group_cols: str) -> DataFrame:
    return ranges.groupBy(*group_cols).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.col("end_word") - F.col("first_word"))
        .cast("bigint")
        .alias("longest_overlap"),
    )


def _overlap_stats_by_document(overlaps: Overlaps) -> DataFrame:
    """Aggregate direct and profile overlaps per document, counting items found in both once."""
    direct, profiles, shared = overlaps
    if profiles is None:
        return _aggregate_overlap_stats(direct, *KEY_COLUMNS)
    direct_with_profile = materialize(
        direct.select(*KEY_COLUMNS, "item_id", "alignment")
        .join(profiles, KEY_COLUMNS)
        .withColumn("alignment", F.col("alignment") - F.col("origin"))
    )
    range_lookup = LookupTable(
        shared, ["profile", "item_id", "alignment"], null_safe=True
    )
    merged = _merge_shared_overlaps(
        direct, range_lookup.attach(direct_with_profile, "inner")
    )
    shared_items = shared.select("profile", "item_id").distinct()
    direct_items = direct_with_profile.select(
        *KEY_COLUMNS, *shared_items.columns
    ).distinct()
    double_counted = LookupTable(
        shared_items, shared_items.columns, null_safe=True
    ).attach(direct_items, "inner")
    profile_stats = _join_lookup(
        profiles, materialize(_aggregate_overlap_stats(shared, "profile")), "profile"
    )
    partial_stats = [
        _aggregate_overlap_stats(merged, *KEY_COLUMNS),
        double_counted.select(
            *KEY_COLUMNS, F.lit(-1).alias("n_items"), F.lit(0).alias("longest_overlap")
        ),
        profile_stats.select(*KEY_COLUMNS, "n_items", "longest_overlap"),
    ]
    agg_exprs = F.sum("n_items").alias("n_items"), F.max("longest_overlap").alias(
        "longest_overlap"
    )
    return _union_all(partial_stats).groupBy(*KEY_COLUMNS).agg(*agg_exprs)


def _as_overlaps(overlaps: DataFrame | Overlaps) -> Overlaps:
    return overlaps if isinstance(overlaps, Overlaps) else Overlaps(overlaps)


def contamination_report(docs: DataFrame, overlaps: DataFrame | Overlaps) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap`` (in words) per row of ``docs``."""
    doc_stats = _overlap_stats_by_document(_as_overlaps(overlaps))
    return (
        docs.select(*document_key(), document_id())
        .join(doc_stats, KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            *doc_stats.columns[2:],
        )
        .fillna(0, ["n_items", "longest_overlap"])
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame | Overlaps) -> DataFrame:
    """Return the rows of ``docs`` that have no overlaps, preserving all columns."""
    direct, profiles, _ = _as_overlaps(overlaps)
    contaminated_keys = _union_all(
        [df.select(*KEY_COLUMNS) for df in (direct, profiles) if df is not None]
    )
    return unnest_rows(
        nest_rows(docs).join(contaminated_keys.distinct(), KEY_COLUMNS, "left_anti")
    )
