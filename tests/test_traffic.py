"""Tests for sessionization, frequent URL sets, visitor groups and connected components."""

import random
from collections import defaultdict
from datetime import timedelta

from logloom.operators import traffic
from logloom.operators.components import connected_components
from logloom.sources.tables import read_table, create_literal_df
from tests.expected import START
from tests.support import assert_same_rows, collect_rows


def test_gap_of_exactly_30_minutes_continues_session(spark):
    session_gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    next_session_start = START + 2 * session_gap + epsilon
    rows = [
        (2, START, "/b", 1),
        (1, START, None, 2),
        (1, START, None, 2),
        (3, START + session_gap, "/c", 4),
    ]
    rows += [(4, next_session_start, "/d", None), (5, None, "/e", 8)]
    records_df = create_literal_df(
        spark, rows, "record_id bigint, ts timestamp, url string, bytes_sent bigint"
    )
    assert_same_rows(
        traffic.sessionize_requests(records_df.selectExpr("*", "'' AS remote_ip")),
        [
            ("", START, START + session_gap, 3, None, 7),
            ("", next_session_start, next_session_start, 1, "/d", 0),
        ],
    )


def test_empty_log_has_grand_total_but_no_url_sets(spark, data_dir):
    empty_df = read_table(spark, data_dir, "access_records").limit(0)
    assert_same_rows(
        traffic.roll_up_traffic(empty_df), [("all", None, None, 0, 0, 0, 0)]
    )
    assert_same_rows(traffic.find_frequent_url_sets(empty_df), [])
    assert_same_rows(traffic.find_visitor_groups(empty_df), [])


def test_frequent_url_sets_require_min_support_over_all_baskets(spark):
    baskets = ["abc"] * 3 + ["abd", "a"] + [[f"rare-{n}"] for n in range(26)]
    rows = [
        (f"cookie-{n}", START, url)
        for n, basket in enumerate(baskets)
        for url in basket
    ]
    records_df = create_literal_df(
        spark, rows * 2, "cookie string, ts timestamp, url string"
    )
    assert_same_rows(
        traffic.find_frequent_url_sets(records_df, one_in=10),
        [(["a"], 1, 5), (["b"], 1, 4), (["a", "b"], 2, 4)],
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, either_scale):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(101, 400)),
        (500, 501),
        (600, 600),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_literal_df(spark, edges * 2, "a int, b int"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(60)),
        set(range(100, 400)),
        {500, 501},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_cookie_and_user_with_same_value_are_not_linked(spark):
    cookie_user_pairs = [
        ("b", "u"),
        ("c", "u"),
        ("c", "v"),
        ("a", "v"),
        ("u", "a"),
        ("x", ""),
        ("y", ""),
        ("", "u"),
    ]
    assert_same_rows(
        traffic.find_visitor_groups(
            create_literal_df(
                spark, cookie_user_pairs, "cookie string, remote_user string"
            )
        ),
        [(cookie, "a", 3, 2) for cookie in "abc"]
        + [("u", "u", 1, 1), ("x", "x", 1, 0), ("y", "y", 1, 0)],
    )
