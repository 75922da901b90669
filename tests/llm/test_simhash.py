"""Test SimHash fingerprints against a reference, and groups against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from logloom.llm import queries
from logloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, evaluate_column_function, collect_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "One",
        "one TWO",
        "É a\vb\fc\rd",
        "a b a b a b",
    ]
    actual = evaluate_column_function(spark, fingerprint, texts)
    assert {text: bits % 2**64 for text, bits in actual.items()} == {
        text: reference_fingerprint(text) for text in texts
    }


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values) ^ flip_mask)
    signed = {value - 2**63 for value in values}
    edges = build_fingerprint_edges(
        create_literal_df(spark, zip(signed), "fingerprint bigint"), distance
    )
    assert find_connected_components(
        signed, collect_rows(edges)
    ) == find_connected_components(signed, find_hamming_pairs(signed, distance))


def test_stored_documents_match_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in read_documents(data_dir)
    }
    components = find_connected_components(
        fingerprints.values(), find_hamming_pairs(set(fingerprints.values()), 3)
    )
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min(n for n, other in fingerprints.items() if other in components[bits]),
        )
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, either_scale):
    near_duplicates = [
        (9100, f"{generate_text(9004, 30_000)} more"),
        (None, generate_text(9006, 60)),
    ]
    docs = create_corpus_df(spark, EDGE_CASE_ROWS + near_duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    dropped_rows = [(9002, ""), (9003, " \t\n"), (None, None)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(EDGE_CASE_ROWS) - set(dropped_rows),
    )
    null_id_groups = (
        find_near_duplicate_groups(docs).filter("doc_id IS NULL").select("component_id")
    )
    assert_same_rows(null_id_groups, [(None,), (9001,), (9006,)])


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).isEmpty()
