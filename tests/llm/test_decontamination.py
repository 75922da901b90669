"""Test spaced-seed overlap detection against a brute-force comparison of all window pairs."""

import re
from itertools import combinations

import pytest
from numpy.lib.stride_tricks import sliding_window_view

from logloom.llm import queries
from logloom.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    match_benchmark,
)
from logloom.sources.tables import create_literal_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table_rows


def generate_latin_text(seed: int, num_words: int) -> str:
    """Generate text without the Chinese character, which would be tokenized as a separate word."""
    return corpora.generate_text(seed, num_words).replace("語", "ж")


RULE = OverlapRule()
BENCHMARK_ITEMS = [
    (1, generate_latin_text(1, 13)),
    (2, generate_latin_text(2, 700)),
    (3, generate_latin_text(3, 8)),
    (4, generate_latin_text(4, 3)),
    (5, None),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


def replace_words(text, positions):
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(text.split())
    )


def overlaps_by_brute_force(text, item):
    doc_hashes, item_hashes = (
        [*map(hash, re.findall(r"\w+", (t or "").lower()))] for t in (text, item)
    )
    window_size = min(len(item_hashes), RULE.window)
    if not 0 < window_size <= len(doc_hashes):
        return False
    doc_windows = sliding_window_view(doc_hashes, window_size)
    return any(
        ((doc_windows != item_window).sum(axis=1) <= RULE.tolerance(window_size)).any()
        for item_window in sliding_window_view(item_hashes, window_size)
    )


@pytest.mark.parametrize("crowded_above", [64, 0])
def test_matches_at_most_two_substitutions_at_any_position(spark, crowded_above):
    position_sets = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = (
        f"{generate_latin_text(50, 5)} {replace_words(BENCHMARK_ITEMS[0][1], positions)} {generate_latin_text(51, 5)}"
        for positions in position_sets
    )
    docs = create_corpus_df(spark, enumerate(texts))
    overlaps = find_overlaps(
        docs, create_benchmark_df(spark), crowded_above=crowded_above
    )
    assert_same_rows(
        overlaps.select("doc_id", "item_id", "first_word", "end_word", "substitutions"),
        [
            (n, 1, 5, 18, len(positions))
            for n, positions in enumerate(position_sets)
            if len(positions) <= 2
        ],
    )


@pytest.mark.parametrize("limits", [{}, {"broadcast_words": 500}, {"crowded_above": 0}])
def test_edge_cases_and_partial_items_match_brute_force(spark, limits):
    long_item = BENCHMARK_ITEMS[1][1].split()
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(long_item[250:263])),
        (2, " ".join(long_item[250:260])),
        (3, ",\n".join(long_item[100:600]).upper()),
        (4, f"{generate_latin_text(9004, 30_000)} {BENCHMARK_ITEMS[2][1]}"),
        (5, f"{generate_latin_text(5, 20)} {BENCHMARK_ITEMS[3][1]}"),
        (9006, BENCHMARK_ITEMS[0][1]),
        (None, BENCHMARK_ITEMS[0][1]),
    ]
    docs = create_corpus_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [*BENCHMARK_ITEMS, (6, BENCHMARK_ITEMS[0][1])]
    )
    overlaps = find_overlaps(docs, benchmark_df, **limits)
    counts = [
        sum(overlaps_by_brute_force(text, item) for _, item in BENCHMARK_ITEMS)
        for _, text in rows
    ]
    assert sum(counts) == 6

    report = contamination_report(docs, overlaps)
    expected = [(doc_id, count > 0, count) for (doc_id, _), count in zip(rows, counts)]
    assert_same_rows(report.drop("longest_overlap"), expected)
    assert report.filter("doc_id = 3").first().longest_overlap == 500
    clean_docs = drop_contaminated(docs, overlaps)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [r for r, n in zip(rows, counts) if not n]
    )


def test_detects_shared_preamble_without_all_pairs_join(spark, either_scale):
    preamble = generate_latin_text(60, 10)
    items = [
        (n, f"{preamble} {generate_latin_text(100 + n, 12)}") for n in range(200)
    ] + [(200, "0 " * 250)]
    rows = [(n, f"{preamble} {generate_latin_text(500 + n, 12)}") for n in range(100)]
    # After these substitutions, only seeds within the preamble can match item 7.
    rows += [
        (100, replace_words(items[7][1], {10, 11, *range(13, 22)})),
        (101, items[9][1]),
    ]
    rows += [(102, "0 " * 3000)]
    overlaps = find_overlaps(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    expected = {
        n
        for n, text in rows
        if any(overlaps_by_brute_force(text, item) for _, item in items)
    }
    assert {row.doc_id for row in overlaps} == expected and {
        100,
        101,
        102,
    } < expected < {*range(103)}
    assert (101, 9, 0, 22) in {
        (r.doc_id, r.item_id, r.first_word, r.end_word) for r in overlaps
    }
    assert max(row.end_word for row in overlaps) == 3000


def test_shared_passage_matches_every_item_containing_it(spark):
    items = [
        (n, f"{generate_latin_text(60, 20)} a{n} b{n} c{n}") for n in range(5, 300)
    ]
    overlaps = find_overlaps(
        create_corpus_df(spark, [(1, generate_latin_text(60, 20))]),
        create_benchmark_df(spark, items),
    )
    assert_same_rows(
        overlaps.select("doc_id", "item_id", "first_word", "end_word"),
        [(1, n, 0, 20) for n in range(5, 300)],
    )


def test_report_is_independent_of_seed_frequency_threshold(spark):
    preamble = generate_latin_text(60, 20)
    items = [(n, f"{preamble} a{n} b{n} c{n}") for n in [*range(69), None]]
    rows = [
        (n, f"{generate_latin_text(n, n)} {preamble} x{n} y{n} z{n}")
        for n in range(10, 40)
    ]
    rows += [
        (1, preamble),
        (2, f"{generate_latin_text(2, 4)} {items[50][1]}"),
        (None, items[-1][1]),
    ]
    rows += [
        (
            3,
            f"{replace_words(items[7][1], {3, 15})} {preamble} a9 {BENCHMARK_ITEMS[2][1]}",
        ),
        (4, None),
    ]
    docs = create_corpus_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, [*items, (70, BENCHMARK_ITEMS[2][1])])
    expected = collect_rows(
        contamination_report(
            docs, find_overlaps(docs, benchmark_df, crowded_above=10**9)
        )
    )
    assert {(1, True, 70, 20), (2, True, 70, 23), (3, True, 71, 23)} < set(expected)
    for threshold in (0, 64):
        matches = match_benchmark(docs, benchmark_df, crowded_above=threshold)
        assert_same_rows(contamination_report(docs, matches), expected)
        assert collect_rows(drop_contaminated(docs, matches).select("doc_id")) == [(4,)]
        assert matches.direct.count() + matches.shared.count() < 10 * len(items)


def test_matches_short_items_and_unsegmented_scripts(spark):
    # Synthetic benchmark items: a short question and a question in Chinese.
    question = "在下列四位科学家当中，哪一位最早提出了自然选择的理论？"
    benchmark_df = create_benchmark_df(
        spark, [(1, "who wrote the origin of species"), (2, question)]
    )
    texts = ["So: Who wrote 'The Origin of Species'?", "who wrote the origin of spices"]
    texts += [f"请回答{question}谢谢", question.replace("四", "五"), "自然选择的理论"]
    docs = create_corpus_df(spark, enumerate(texts))
    overlaps = find_overlaps(docs, benchmark_df).select("doc_id", "item_id")
    assert_same_rows(overlaps, [(0, 1), (2, 2), (3, 2)])
    strict_overlaps = find_overlaps(docs, benchmark_df, OverlapRule(min_words=7))
    assert_same_rows(strict_overlaps.select("doc_id"), [(2,), (3,)])


def test_detects_contamination_from_item_with_null_id(spark):
    docs = create_corpus_df(spark, [(1, BENCHMARK_ITEMS[0][1])])
    overlaps = find_overlaps(
        docs, create_benchmark_df(spark, [(None, BENCHMARK_ITEMS[0][1])])
    )
    assert collect_rows(contamination_report(docs, overlaps)) == [(1, True, 1, 13)]


def test_empty_tables_have_no_overlaps(spark):
    assert find_overlaps(
        create_corpus_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert find_overlaps(
        create_corpus_df(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, [])
    ).isEmpty()


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_flags_dataset_documents_containing_benchmark_items(spark, data_dir):
    items = [row["text"] for row in table_rows(data_dir, "benchmark") if row["text"]]
    documents = read_documents(data_dir)
    exact_match_ids = {
        doc_id
        for doc_id, text in documents
        if any(item in (text or "") for item in items)
    }
    report = collect_rows(queries.benchmark_contamination(spark, data_dir))
    flagged_ids = {doc_id for doc_id, contaminated, *_ in report if contaminated}
    assert (
        len(report) == len(documents)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    for doc_id in flagged_ids - exact_match_ids:
        assert any(
            overlaps_by_brute_force(dict(documents)[doc_id], item) for item in items
        )
