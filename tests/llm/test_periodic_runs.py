"""Test periodic run detection and its run-length grammar against brute-force word comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    most_repeated_run,
)
from logloom.llm.recompression import RunLengthGrammar
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import get_physical_plan


def reference_runs(
    text: str | None, rule: RunRule = RunRule()
) -> tuple[list[tuple], str]:
    """Check every period at every position and return the runs and the collapsed text."""
    words = (text or "").encode().split()
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, ids[period:] == ids[:-period], False])
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            min_period_by_span.setdefault(span, period)
    runs = sorted(
        ((*span, q) for span, q in min_period_by_span.items()), key=lambda run: run[::2]
    )
    dropped = {
        pos for start, length, q in runs for pos in range(start + q, start + length)
    }
    return (
        runs,
        b" ".join(
            word for pos, word in enumerate(words) if pos not in dropped
        ).decode(),
    )


def _generate_nested_repeats(seed: int) -> str:
    """Generate text with nested repeats from a small vocabulary."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 8)):
        words += rng.choices(["a", "A", "é", "b."], k=rng.randint(0, 9))
        words += (words[-rng.randint(1, 40) :] * 30)[: rng.randint(0, 90)]
    return "".join(word + rng.choice([" ", " ", "\n", "\t\x0b "]) for word in words)


def _assert_matches_reference(spark, rows, rule=RunRule()):
    actual = find_runs(create_corpus_df(spark, rows), rule).collect()
    assert [
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed) for row in actual
    ] == [(doc_id, *reference_runs(text, rule)) for doc_id, text in rows]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)),
        max_size=6,
    )
)
def test_grammar_computes_all_longest_common_extensions(repeats):
    text = [3, *(symbol for pattern, count in repeats for symbol in pattern * count), 4]
    pairs = [(i, j) for i in range(1, len(text)) for j in range(1, len(text)) if i != j]

    def common_prefix_length(left: list, right: list) -> int:
        return next(pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)

    grammar = RunLengthGrammar(np.array(text))
    positions = np.array(pairs, int).reshape(-1, 2).T
    assert grammar.agreement_from(positions).tolist() == [
        common_prefix_length(text[i:], text[j:]) for i, j in pairs
    ]
    assert grammar.agreement_before(positions).tolist() == [
        common_prefix_length(text[i - 1 :: -1], text[j - 1 :: -1]) for i, j in pairs
    ]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 2), RunRule(10, 5)])
def test_finds_all_nested_and_overlapping_runs(spark, rule):
    _assert_matches_reference(
        spark, [(seed, _generate_nested_repeats(seed)) for seed in range(300)], rule
    )


def test_runs_at_and_just_below_thresholds(spark):
    pattern = generate_text(1, 11).split()
    texts = [
        "x " * 23,
        "x " * 24,
        " ".join(pattern * 3),
        " ".join((pattern * 3)[:-1]),
        "x " * 12,
    ]
    rows = list(
        enumerate(
            f"{generate_text(offset, offset)} {text}"
            for offset in range(30)
            for text in texts
        )
    )
    _assert_matches_reference(spark, rows + [(900, "x " * 12), (901, "x " * 12)])


def test_handles_edge_case_rows_and_very_long_run(spark):
    _assert_matches_reference(spark, EDGE_CASE_ROWS)
    (row,) = find_runs(
        create_corpus_df(spark, [(1, "start " + "on and on " * 400_000)])
    ).collect()
    assert (list(map(tuple, row.runs)), row.collapsed) == (
        [(1, 1_200_000, 3)],
        "start on and on",
    )


def test_most_repeated_run_breaks_ties_by_position(spark):
    rows = [
        (1, "a b " * 15 + "c d e " * 15),
        (2, "a b " * 15 + "c d e " * 15 + "c"),
        (3, "none"),
    ]
    top_runs = (
        find_runs(create_corpus_df(spark, rows))
        .select(most_repeated_run(F.col("runs")))
        .collect()
    )
    assert [row[0] and tuple(row[0]) for row in top_runs] == [
        (0, 30, 2),
        (30, 46, 3),
        None,
    ]


def test_collapse_runs_changes_only_texts_with_runs_and_avoids_shuffle(spark):
    docs = create_corpus_df(
        spark, [(1, "so\n" + "ha " * 40), (2, "two  spaces\n"), (3, None)]
    )
    collapsed = collapse_runs(docs)
    assert collapsed.drop("text").collect() == docs.drop("text").collect()
    assert [row.text for row in collapsed.collect()] == ["so ha", "two  spaces\n", None]
    assert collapsed.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        collapsed
    )


def test_handles_empty_corpus_and_rejects_invalid_rule(spark):
    assert (
        find_runs(create_corpus_df(spark, [])).isEmpty()
        and collapse_runs(create_corpus_df(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
