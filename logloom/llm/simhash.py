"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming search.

Two fingerprints within Hamming distance ``r`` share a variant that is within ``floor(r / 2)`` bits
of one and ``ceil(r / 2)`` bits of the other. Each distinct fingerprint therefore emits the variants
in its Hamming ball, and fingerprints with a matching variant are connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import group_indices_by_value
from logloom.llm.documents import (
    KEY_COLUMNS,
    nest_rows,
    document_id,
    document_key,
    unnest_rows,
    document_text,
)
from logloom.llm.tasks import Columns, map_groups, map_values
from logloom.operators.components import connected_components
from logloom.operators.joins import LookupTable
from logloom.scratch import limit_partitions, materialize
from logloom.session import get_task_count

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_VARIANTS_PER_SHARD = 1 << 20
_SHARDS_PER_TASK = 8


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. Repeated shingles all count.
    A text shorter than ``shingle_words`` is one shingle. Nulls and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def hash_batch(texts: pa.Array) -> list[int]:
        return [_simhash(text.as_py() or b"", shingle_words) for text in texts]

    return map_values(text.cast("binary"), hash_batch, "bigint")


def _compute_shard_id(bits: Column, shard_bits: int) -> Column:
    """XOR-fold a 64-bit value down to ``shard_bits`` bits."""
    chunks = (
        F.shiftrightunsigned(bits, shift) for shift in range(0, _BITS, shard_bits)
    )
    return reduce(Column.bitwiseXOR, chunks).bitwiseAND((1 << shard_bits) - 1)


@cache
def _group_flip_masks_by_shard_delta(
    radius: int, shard_bits: int
) -> dict[int, np.ndarray]:
    """Group all masks that flip up to ``radius`` bits by their XOR delta on the shard id."""
    masks_by_delta: dict[int, list[int]] = {}
    for count in range(radius + 1):
        for bits in combinations(range(_BITS), count):
            delta = reduce(int.__xor__, (1 << (bit % shard_bits) for bit in bits), 0)
            masks_by_delta.setdefault(delta, []).append(sum(1 << bit for bit in bits))
    return {
        delta: np.array(masks, np.uint64) for delta, masks in masks_by_delta.items()
    }


def _find_colliding_pairs(
    shard: pa.Table, max_distance: int, shard_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of fingerprints that share a variant in this shard.

    A fingerprint within ``max_distance // 2`` of a variant (a hub) is within ``max_distance`` of
    all its other sources. Pairing them with one hub suffices, so pairs grow linearly with variants.
    """
    masks_by_delta = _group_flip_masks_by_shard_delta(
        (max_distance + 1) // 2, shard_bits
    )
    fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
    groups = list(group_indices_by_value(shard["move"].to_numpy()))
    sources = np.concatenate(
        [
            fingerprints[rows].repeat(len(masks_by_delta[delta]))
            for delta, rows in groups
        ]
    )
    masks = np.concatenate(
        [np.tile(masks_by_delta[delta], len(rows)) for delta, rows in groups]
    )
    variants = sources ^ masks
    is_hub = np.bitwise_count(masks) <= max_distance // 2
    hub_indices = (
        pc.index_in(variants, pa.array(variants[is_hub])).fill_null(-1).to_numpy()
    )
    return sources[hub_indices >= 0], sources[is_hub][hub_indices[hub_indices >= 0]]


def build_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each node to its connected component's minimum, omitting self-loops."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Build edges giving distinct ``fingerprint`` values the same components as all near pairs.

    The shuffle key is a linear hash of the variant, so all variants of a fingerprint with the same
    key are shuffled as one row and expanded afterwards. At distance 3, a few dozen rows represent
    2,081 variants.
    """
    if max_distance < 0:
        raise ValueError(f"The distance cannot be negative, but is {max_distance}")
    radius = (max_distance + 1) // 2
    num_variants = fingerprints.count() * sum(
        math.comb(_BITS, n) for n in range(radius + 1)
    )
    min_shards = get_task_count(fingerprints.sparkSession) * _SHARDS_PER_TASK
    shard_bits = max(num_variants // _VARIANTS_PER_SHARD, min_shards).bit_length()

    def build_shard_edges(shard: pa.Table) -> Iterator[Columns]:
        left, right = _find_colliding_pairs(shard, max_distance, shard_bits)
        is_match = (left != right) & (np.bitwise_count(left ^ right) <= max_distance)
        yield build_spanning_edges(
            left[is_match].view(np.int64), right[is_match].view(np.int64)
        )

    deltas = F.explode(
        F.lit(sorted(_group_flip_masks_by_shard_delta(radius, shard_bits)))
    )
    shard_id = _compute_shard_id(F.col("fingerprint"), shard_bits).bitwiseXOR(
        F.col("move")
    )
    sharded = fingerprints.select("fingerprint", deltas.alias("move")).withColumn(
        "shard", shard_id
    )
    return map_groups(
        sharded, "shard", build_shard_edges, "fingerprint bigint, other bigint"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and its group's first document."""
    fingerprint_col = fingerprint(document_text(), shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(*document_key(), document_id(), fingerprint_col)
    )
    row_count = hashed_docs.count()

    def compact_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(limit_partitions(df, row_count))

    first_doc = F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
    fingerprints = compact_and_materialize(
        hashed_docs.groupBy("fingerprint").agg(first_doc)
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    grouped = compact_and_materialize(
        fingerprints.join(
            components, F.col("fingerprint") == F.col("member"), "left"
        ).select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = compact_and_materialize(
        grouped.groupBy("component").agg(F.min("first").alias("leader"))
    )
    lookup = (
        LookupTable(representatives, ["component"])
        .attach(grouped)
        .select("fingerprint", "leader")
    )
    return limit_partitions(
        LookupTable(compact_and_materialize(lookup), ["fingerprint"]).attach(
            hashed_docs
        ),
        row_count,
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row.

    Fingerprints at most ``max_distance`` bits apart are connected. ``component_id`` is the smallest
    id in the connected component, and is null only if none of its documents has an id. Texts without
    words share the fingerprint 0. See ``logloom.llm.documents`` for other edge cases.
    """
    labeled_docs = _with_group_representatives(docs, shingle_words, max_distance)
    return labeled_docs.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row with the smallest id from each ``find_near_duplicate_groups`` group."""
    labeled_docs = _with_group_representatives(docs, shingle_words, max_distance)
    representatives = labeled_docs.select("leader.*").select(*KEY_COLUMNS).distinct()
    return unnest_rows(
        nest_rows(docs)
        .dropDuplicates(KEY_COLUMNS)
        .join(representatives, KEY_COLUMNS, "left_semi")
    )
