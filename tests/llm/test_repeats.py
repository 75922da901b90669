"""Test the distributed suffix array and repeat detection against brute-force references."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import exchange, queries
from logloom.llm.anchors import AnchoredTexts, max_anchor_gap
from logloom.llm.arrays import compress_array, decompress_array
from logloom.llm.documents import document_key, document_text
from logloom.llm.exchange import Blocks
from logloom.llm.repeat_candidates import build_candidate_blocks
from logloom.llm.repeats import find_repeats, remove_repeats, build_repeat_report
from logloom.llm.sample_sort import SampleSort
from logloom.llm.suffix_array import compute_suffix_ranks
from logloom.llm.tasks import sizes_to_offsets
from logloom.scratch import workspace
from logloom.session import session_setting
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, collect_rows


def repeats_by_brute_force(rows, window):
    """Return the expected ``(doc_id, n_bytes, spans, kept)`` for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)
        )
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, retained_bytes)
    return [results[row] for row in rows]


def assert_matches_brute_force(docs, repeats, rows, window):
    actual = [
        (
            doc_id,
            size,
            tuple((span["start"], span["length"]) for span in spans),
            retained_bytes,
        )
        for doc_id, size, spans, retained_bytes in collect_rows(
            build_repeat_report(docs, repeats)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        repeats_by_brute_force(rows, window), key=repr
    )


@pytest.mark.parametrize("depth", [7, 80])
def test_ranks_order_suffixes_across_all_strings(spark, depth):
    rng = random.Random(depth)
    strings = [
        b"mississippi",
        b"a" * 80,
        b"a" * 79,
        b"ab" * 39,
        b"a",
        b"",
        b"mississippi",
    ]
    strings += [bytes(rng.choices(b"ab", k=length)) for length in range(2, 40)]
    compressed = (
        compress_array(np.array(list(string), np.int64)) for string in strings
    )
    blocks_df = create_literal_df(
        spark, enumerate(compressed), "block bigint, symbols binary"
    )
    blocks = Blocks(blocks_df, len(strings), sum(map(len, strings)))
    with workspace(spark) as scratch:
        ranked = collect_rows(
            compute_suffix_ranks(blocks, depth, SampleSort(scratch, 150)).rows
        )
    entries = sorted(
        (rank, strings[block][start : start + depth])
        for block, ranks in ranked
        for start, rank in enumerate(decompress_array(ranks, np.int64))
    )
    assert len(entries) == sum(map(len, strings))
    for (rank, prefix), (next_rank, next_prefix) in pairwise(entries):
        assert prefix == next_prefix or (prefix < next_prefix and rank < next_rank)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=150), max_size=4), st.integers(16, 60))
def test_every_window_belongs_to_exactly_one_anchor(texts, window):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    anchored = AnchoredTexts(data, sizes_to_offsets(list(map(len, texts))), window)
    assert np.diff(anchored.anchors).max() <= max_anchor_gap(window)
    starts = [
        (text_index, anchor_pos - offset)
        for _, text_index, anchor_pos, min_offset, max_offset in zip(*anchored.windows)
        for offset in range(max_offset, min_offset - 1, -1)
    ]
    assert starts == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize(("window", "most_parcels"), [(17, 8), (100, 512)])
def test_repeats_are_exact_across_many_blocks_and_sections(
    spark, monkeypatch, window, most_parcels
):
    monkeypatch.setattr(exchange, "MOST_PARCELS_PER_SENDER", most_parcels)
    rng = random.Random(window)
    source = "".join(rng.choices("ab", k=600))

    def join_random_substrings():
        starts = [rng.randrange(450) for _ in range(3)]
        substrings = (
            source[start : start + window + rng.randint(-3, 40)] for start in starts
        )
        return rng.choice(["", "é", "\0"]).join(substrings)

    rows = [(n, join_random_substrings()) for n in range(60)]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 9)} {generate_text(999, 30)} {generate_text(-n, 9)}",
        )
        for n in range(150)
    ]
    rows += [
        (300, "z" * 1500),
        (301, "be " * 400),
        (302, "\0" * 300),
        (303, "z" * window),
    ]
    docs = create_corpus_df(spark, rows)
    assert_matches_brute_force(
        docs, find_repeats(docs, window, task_records=12_000 // window), rows, window
    )


def test_duplicate_passages_are_colocated_in_few_blocks(spark):
    passages = [generate_text(n, 100) for n in range(20)]
    rows = [(n, passages[n % 20]) for n in range(600)]
    texts = create_corpus_df(spark, rows).select(
        *document_key(), document_text().cast("binary").alias("text")
    )
    total_bytes = sum(len(text.encode()) for _, text in rows)
    with workspace(spark) as scratch:
        blocks = build_candidate_blocks(
            texts, total_bytes, 100, 2000, scratch
        ).rows.select("data")
        contents = [
            decompress_array(data, np.uint8).tobytes()
            for (data,) in collect_rows(blocks)
        ]
    assert len(contents) > 10
    for passage in passages:
        counts_per_block = [content.count(passage.encode()) for content in contents]
        assert sum(counts_per_block) == 30
        assert np.count_nonzero(counts_per_block) <= 3


def test_high_frequency_passage_with_edge_cases_matches_brute_force(
    spark, no_broadcast
):
    boilerplate = generate_text(7, 40)
    rows = [
        (n, f"{generate_text(100 + n, 5)} {boilerplate} {generate_text(500 + n, 5)}")
        for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        rows[9],
        (None, f"? {boilerplate}"),
        (9001, boilerplate),
    ]
    docs = create_corpus_df(spark, rows)
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k"
    ):
        repeats = find_repeats(docs, task_records=1000)
    assert_matches_brute_force(docs, repeats, rows, 100)


def test_handles_edge_cases_boundaries_and_split_multibyte_characters(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"1{passage}é"),
        (2, f"2{passage}è!"),
        (3, f"3{passage[:99]}"),
        (4, passage[:50]),
        (5, passage[50:]),
        (6, passage),
        (None, f"{passage} without id"),
        (9010, f"{generate_text(9004, 30_000)}?"),
    ]
    docs = create_corpus_df(spark, rows)
    repeats = find_repeats(docs)
    assert_matches_brute_force(docs, repeats, rows, 100)
    deduplicated_df = remove_repeats(docs, repeats)
    assert deduplicated_df.dtypes == docs.dtypes
    unchanged_rows = [*EDGE_CASE_ROWS, *(row for row in rows if row[0] in (1, 3, 4, 5))]
    trimmed_rows = [(2, "2!"), (None, " without id"), (9010, "?")]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), unchanged_rows + trimmed_rows
    )


def test_empty_corpus_has_no_repeats(spark):
    docs = create_corpus_df(spark, [])
    assert build_repeat_report(docs, find_repeats(docs)).isEmpty()


def test_stored_documents_match_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in repeats_by_brute_force(
            read_documents(data_dir), 100
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
