"""Tests for per-group combinations, word pair counts and keypad codes."""

import random
from collections import Counter
from itertools import combinations as all_subsets
from itertools import product

import pytest

from logloom.operators.combinations import BLOCK_ITEMS, combinations, count_word_pairs
from logloom.operators.keypad import expand_codes, match_words
from logloom.sources.tables import create_literal_df
from tests.support import assert_same_rows, stages_run


@pytest.mark.parametrize("size", [1, 2, 3])
def test_combinations_are_exact_for_small_and_large_groups(spark, either_scale, size):
    groups = {
        1: [4, 3, 2, 1, 0, 0, None],
        2: [7],
        3: [1, 2, 3] * BLOCK_ITEMS,
        None: range(BLOCK_ITEMS + 9),
    }
    items_df = create_literal_df(
        spark,
        [(g, item) for g, items in groups.items() for item in items],
        "g int, item int",
    )
    assert_same_rows(
        combinations(items_df, "g", "item", ["a", "b", "c"][:size]),
        [
            (g, *subset)
            for g, items in groups.items()
            for subset in all_subsets(sorted({*items} - {None}), size)
        ],
    )


def test_word_pair_counts_are_exact_for_short_long_and_duplicate_lines(
    spark, either_scale
):
    rng = random.Random(5)

    def make_line(num_words: int) -> str:
        return " ".join(f"w{rng.randrange(400)}" for _ in range(num_words))

    lines = [make_line(rng.choice([0, 1, 8, 30])) for _ in range(60)]
    lines += [make_line(300), make_line(200)] + [make_line(150)] * 2
    counts = Counter(
        pair for line in lines for pair in all_subsets(sorted(set(line.split())), 2)
    )
    assert_same_rows(
        count_word_pairs(
            create_literal_df(spark, zip([*lines, None]), "line string"), "line", 3
        ),
        [(*pair, count) for pair, count in counts.items() if count >= 3],
    )


def test_count_word_pairs_shuffles_rows_per_word_not_per_pair(spark):
    rng = random.Random(1)
    lines = [sorted(f"w{n}" for n in rng.sample(range(2000), 40)) for _ in range(500)]
    counts = Counter(pair for words in lines for pair in all_subsets(words, 2))
    lines_df = create_literal_df(spark, zip(map(" ".join, lines)), "line string")
    with stages_run(spark) as stages:
        pairs_df = count_word_pairs(lines_df, "line", 3)
        assert_same_rows(
            pairs_df, [(*pair, count) for pair, count in counts.items() if count >= 3]
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 3 * 500 * 40


def test_skewed_word_pair_counts_are_aggregated_across_tasks_and_batches(spark):
    padding = "x" * 200
    line_expr = f"concat('a b', id % 7, ' c', id % 50000, '{padding}') AS line"
    counts = Counter()
    for n in range(150_001):
        counts.update(all_subsets(["a", f"b{n % 7}", f"c{n % 50000}{padding}"], 2))
    assert_same_rows(
        count_word_pairs(spark.range(150_001).selectExpr(line_expr), "line", 4),
        [(*pair, count) for pair, count in counts.items() if count >= 4],
    )


def test_expand_codes_returns_spellings_or_failure_reason(spark):
    codes_df = create_literal_df(
        spark,
        enumerate(["23", "", "21", None, "٢", "7" * 10, "9" * 600]),
        "id int, code string",
    )
    assert_same_rows(
        expand_codes(codes_df, "code"),
        [(0, a + b, "ok") for a, b in product("abc", "def")]
        + [(1, "", "ok"), (5, None, "too_many"), (6, None, "too_many")]
        + [(code_id, None, "invalid") for code_id in (2, 3, 4)],
    )


def test_expand_codes_accepts_custom_keypad_and_max_spellings(spark):
    codes_df = create_literal_df(
        spark, [(1, "😀]😀"), (2, "😀😀😀")], "id int, code string"
    )
    assert_same_rows(
        expand_codes(codes_df, "code", {"😀": "xé", "]": "-"}, max_spellings=4),
        [(1, f"{a}-{b}", "ok") for a, b in product("xé", repeat=2)]
        + [(2, None, "too_many")],
    )


def test_words_match_codes_of_any_length(spark):
    codes_df = create_literal_df(spark, zip(["228", "2" * 40, "", None]), "code string")
    words_df = create_literal_df(
        spark, zip(["cat", "Cat", "BAT", "cät", "", "a" * 40]), "word string"
    )
    assert_same_rows(
        match_words(codes_df, "code", words_df).select("code", "match_count", "words"),
        [
            ("228", 2, ["bat", "cat"]),
            ("2" * 40, 1, ["a" * 40]),
            ("", 0, []),
            (None, 0, []),
        ],
    )
