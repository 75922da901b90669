"""Tests for pattern domains as sorted lists of matches, checked against brute-force enumeration."""

import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest

from logloom.operators.pattern_domains import (
    SortedMatches,
    describe_patterns,
    look_up_patterns,
)
from logloom.operators.value_domains import draw_strings
from logloom.plans.generation import pattern_domain_lookup
from logloom.sources.tables import create_literal_df
from tests.support import assert_same_rows, assert_uniform, collect_rows, table_rows


def listed(atoms: list[dict], lower: str = "", upper: str | None = None) -> list[str]:
    strings = {""}
    for atom in atoms:
        lengths = range(atom["shortest"], atom["longest"] + 1)
        suffixes = [
            "".join(chars)
            for length in lengths
            for chars in product(atom["alphabet"], repeat=length)
        ]
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return sorted(
        text for text in strings if lower <= text and (upper is None or text <= upper)
    )


def make_domains(spark, *patterns: tuple):
    rows = [
        (domain_id, "pattern", *pattern) for domain_id, pattern in enumerate(patterns)
    ]
    schema = "domain_id bigint, kind string, regex string, lower_bound string, upper_bound string"
    return create_literal_df(spark, rows, schema)


def make_requests(spark, requests: list[tuple]):
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return create_literal_df(
        spark, rows, "request_id bigint, domain_id bigint, value_index bigint"
    )


def test_sorted_matches_agree_with_brute_force_even_for_ambiguous_patterns():
    rng = random.Random(1)
    for _ in range(2000):
        length_ranges = (
            sorted(rng.choices(range(3), k=2)) for _ in range(rng.randint(0, 4))
        )
        atoms = [
            dict(
                alphabet="".join(rng.sample("bcd😀", rng.randint(1, 3))),
                shortest=m,
                longest=n,
            )
            for m, n in length_ranges
        ]
        lower, upper = sorted(
            "".join(rng.choices("abcdｚ😀", k=rng.randint(0, 4))) for _ in "lu"
        )
        bounds = rng.choice([lower, ""]), rng.choice([upper, None])
        matches = SortedMatches("", atoms, *bounds)
        values = [matches.at(index) for index in range(-1, matches.size + 1)]
        assert values == [None, *listed(atoms, *bounds), None], (atoms, bounds)


def test_describe_patterns_returns_exact_size_and_min_max_matches(spark):
    domains_df = make_domains(
        spark,
        ("[a-f0-9]{32}", None, None),
        ("[a-z]{4000}", None, None),
        ("x{300000}", None, None),
        ("a{0,2}a{0,2}", None, None),
        ("a{0,99999999999999999999}", "a", "aaa"),
        ("[a-z]{2,3}", "b", "bb"),
        ("[a-z]", "0", "9"),
        ("[a-z]", "c", "b"),
        ("[a-z]+", None, None),
        (None, None, None),
    )
    assert [row[1:] for row in sorted(collect_rows(describe_patterns(domains_df)))] == [
        (str(16**32), "0" * 32, "f" * 32),
        (str(Decimal(26**4000)), "a" * 4000, "z" * 4000),
        ("1", "x" * 300000, "x" * 300000),
        ("5", "", "aaaa"),
        ("3", "a", "aaa"),
        ("28", "ba", "bb"),
        ("0", None, None),
        *[(None, None, None)] * 3,
    ]


def test_look_up_patterns_returns_value_or_failure_reason(spark, either_scale):
    domains_df = make_domains(
        spark, ("[xy]{0,1}", None, "x"), ("[xy]", "z", None), ("x*", None, None)
    )
    requests = [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, -1),
        (0, None),
        (1, 0),
        (2, 0),
        (3, 0),
        (None, 0),
    ]
    result_df = look_up_patterns(make_requests(spark, requests), domains_df).drop(
        "domain_id"
    )
    assert_same_rows(
        result_df.withColumn("drawn", result_df.drawn.isin("", "x")),
        [(0, "ok", "2", "", True), (1, "ok", "2", "x", True)]
        + [(request_id, "out_of_range", "2", None, True) for request_id in (2, 3, 4)]
        + [(5, "out_of_range", "0", None, None), (6, "invalid", None, None, None)],
    )


def test_samples_are_uniform_over_distinct_matches_and_deterministic(spark):
    domains_df = make_domains(
        spark, ("[xy]{0,2}x{0,1}", None, "yx"), ("[ab]{200}", None, None)
    )
    requests_df = make_requests(spark, [(0, 0), (1, 0)] * 3000)
    results = collect_rows(look_up_patterns(requests_df, domains_df))
    short_samples, long_samples = (
        [row[-1] for row in results if row[1] == domain_id] for domain_id in (0, 1)
    )
    assert_uniform(short_samples, ["", "x", "xx", "xxx", "xy", "xyx", "y", "yx"])
    assert_uniform(
        (text[0] + text[-1] for text in long_samples), ["aa", "ab", "ba", "bb"]
    )
    assert_same_rows(look_up_patterns(requests_df.repartition(3), domains_df), results)


@pytest.mark.parametrize("answer", [look_up_patterns, draw_strings])
@pytest.mark.parametrize("pattern", ["a{9999999999}", "a{99999999999999999999}"])
def test_oversized_value_error_includes_pattern(spark, answer, pattern):
    domains_df = make_domains(spark, (pattern, None, None), ("b", None, None))
    assert answer(make_requests(spark, [(1, 0)]), domains_df).first().drawn == "b"
    with pytest.raises(Exception, match=f"too long for a string: {re.escape(pattern)}"):
        answer(make_requests(spark, [(0, 0)]), domains_df).collect()


def test_pattern_domain_lookup_returns_matching_values_in_index_order(spark, data_dir):
    domains = (
        row for row in table_rows(data_dir, "value_domains") if row["kind"] == "pattern"
    )
    regexes = {domain["domain_id"]: domain["regex"] for domain in domains}
    requests = table_rows(data_dir, "domain_requests")
    requests_by_id = {
        row["request_id"]: row for row in requests if row["domain_id"] in regexes
    }
    results = collect_rows(pattern_domain_lookup(spark, data_dir))
    values_by_range = defaultdict(set)
    assert sorted(row[:2] for row in results) == list(
        product(sorted(requests_by_id), ["narrow", "own"])
    )
    for request_id, range_name, outcome, count, value, sample in results:
        regex = regexes[requests_by_id[request_id]["domain_id"]]
        index = requests_by_id[request_id]["value_index"]
        assert (outcome == "ok") == (index is not None and 0 <= index < int(count or 0))
        assert (sample is None) == (count in (None, "0"))
        for text in {value, sample} - {None}:
            assert re.fullmatch(regex, text) and (
                range_name == "own" or "Dr" <= text <= "node_m"
            )
        if outcome == "ok":
            values_by_range[regex, range_name].add((index, value))
    assert values_by_range
    for indexed_values in values_by_range.values():
        assert [text for _, text in sorted(indexed_values)] == sorted(
            {text for _, text in indexed_values}
        )
