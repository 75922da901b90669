"""Generated values are within their domains, uniform, independent and deterministic per seed."""

import re
from collections import Counter, defaultdict
from ipaddress import IPv4Address
from itertools import product
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from logloom.functions.domains import AddressRange, Choice, IntegerRange, Joined, Word
from logloom.functions.patterns import parse_pattern
from logloom.operators import value_domains
from logloom.operators.generation import (
    generate_columns,
    sample_unique_pairs,
    build_pattern_domain,
)
from logloom.operators.word_pool import WordPool
from logloom.plans import generation
from logloom.session import session_setting
from logloom.sources.tables import create_literal_df
from tests import expected
from tests.support import (
    assert_frequencies,
    assert_same_rows,
    assert_uniform,
    get_physical_plan,
    evaluate_column_function,
    collect_rows,
    table_rows,
)

WORD_SCHEMA = "dict_name string, word string"
RANGE_SCHEMA = (
    "domain_id bigint, kind string, lower_bound string, upper_bound string, stride int"
)


def make_requests(spark, domain_count: int, requests_per_domain: int):
    return spark.range(domain_count * requests_per_domain).select(
        F.col("id").alias("request_id"), (F.col("id") % domain_count).alias("domain_id")
    )


def collect_samples_by_domain(result_df) -> dict[int, list | None]:
    """Map each domain ID to its sampled values, or to None if the domain is invalid."""
    samples = defaultdict(list)
    for _, domain_id, is_valid, value in collect_rows(result_df):
        assert is_valid or value is None
        if is_valid:
            samples[domain_id].append(value)
        else:
            samples[domain_id] = None
    return samples


def test_declared_domains_are_uniform_and_independent(spark):
    domains = {
        "number": IntegerRange(-5, 6, step=5),
        "twin": IntegerRange(-5, 6, step=5),
        "address": AddressRange("10.0.0.254", "10.0.1.1", step=2),
        "text": Joined(
            Choice("on", "on", "off"), "-", build_pattern_domain(spark, "[xy]")
        ),
    }
    rows = collect_rows(
        generate_columns(spark.range(60_000), ["id"], domains).drop("id")
    )
    texts = ["on-x", "on-y"] * 2 + ["off-x", "off-y"]
    assert_uniform(
        rows, product([-5, 0, 5], [-5, 0, 5], ["10.0.0.254", "10.0.1.0"], texts)
    )
    assert_uniform(
        ((a[0], b[0]) for a, b in zip(rows, rows[1:])), product([-5, 0, 5], repeat=2)
    )


def test_rejects_invalid_domain_definitions(spark):
    for make_domain in (
        lambda: IntegerRange(2, 1),
        lambda: IntegerRange(1, 2, step=0),
        lambda: AddressRange("11.0.0.0", "191.167.255.555"),
        lambda: build_pattern_domain(spark, "[a-z]+"),
        Choice,
    ):
        with pytest.raises(ValueError):
            make_domain()


def test_word_sampling_is_independent_of_broadcast_threshold_and_partitioning(spark):
    word_rows = [("few", "a"), ("few", "a"), ("few", ""), ("few", "x" * 201)]
    words_df = create_literal_df(
        spark, word_rows + [("many", f"w{n}") for n in range(300)], WORD_SCHEMA
    )
    domains = {
        "few": Word("few"),
        "either": Word("few", "many"),
        "unknown": Word("Few"),
    }
    input_df = spark.range(6000).union(spark.range(3))
    results = []
    for threshold, num_partitions in (("10MB", 1), ("1KB", 3), ("-1", 7)):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            pool = WordPool(
                words_df.repartition(num_partitions), ["few", "many", "Few"]
            )
            result_df = generate_columns(
                input_df.repartition(num_partitions), ["id"], domains, pool
            )
            results.append(sorted(collect_rows(result_df)))
    assert results[0] == results[1] == results[2]
    _, few, either, unknown = zip(*results[0])
    assert_uniform(few, ["a", "a", ""])
    assert_frequencies(either, {"a": 200, "": 100} | {f"w{n}": 1 for n in range(300)})
    assert unknown == (None,) * 6003


def test_word_sampling_above_broadcast_threshold_avoids_shuffle(spark):
    words_df = spark.range(300).selectExpr(
        "'many' AS dict_name", "concat('w', id) AS word"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1KB"):
        pool = WordPool(words_df, ["many"])
        result_df = generate_columns(
            spark.range(3000), ["id"], {"word": Word("many")}, pool
        )
        assert "Exchange" not in get_physical_plan(result_df)
        ids, sampled_words = zip(*collect_rows(result_df))
    assert ids == tuple(range(3000))
    assert_uniform(sampled_words, (f"w{n}" for n in range(300)))


def test_different_seeds_generate_different_values(spark):
    first, second = (
        collect_rows(
            generate_columns(
                spark.range(50), ["id"], {"n": IntegerRange(0, 10**9)}, seed=seed
            )
        )
        for seed in (1, 2)
    )
    assert not {n for _, n in first} & {n for _, n in second}


def test_integer_sampling_is_uniform_up_to_widest_range(spark):
    max_bound = 10**18 - 1
    bounds = [
        ("-10", "011", 7),
        (f"-{max_bound}", f"{max_bound}", 1),
        ("9", "10", 0),
        ("10", "9", 1),
        (None, "1", 1),
    ]
    domains_df = create_literal_df(
        spark, [(n, "integer", *row) for n, row in enumerate(bounds)], RANGE_SCHEMA
    )
    samples = collect_samples_by_domain(
        value_domains.sample_integers(make_requests(spark, 5, 100_000), domains_df)
    )
    assert_uniform(samples[0], [-10, -3, 4, 11])
    assert_uniform(
        ((n + max_bound) * 10 // (2 * max_bound + 1) for n in samples[1]), range(10)
    )
    assert [samples[n] for n in (2, 3, 4)] == [None] * 3


def test_address_sampling_strides_across_octet_boundaries(spark):
    bounds = [("255.255.254.250", "255.255.255.006", 6), ("1.1.1.1", "1.1.1.256", 1)]
    domains_df = create_literal_df(
        spark, [(n, "ipv4", *row) for n, row in enumerate(bounds)], RANGE_SCHEMA
    )
    samples = collect_samples_by_domain(
        value_domains.sample_addresses(make_requests(spark, 3, 2000), domains_df)
    )
    assert_uniform(
        samples.pop(0), ["255.255.254.250", "255.255.255.0", "255.255.255.6"]
    )
    assert samples == {1: None}


def test_large_index_reports_out_of_range_without_overflow(spark):
    domains_df = create_literal_df(
        spark, [(0, "integer", "0", "9" * 18, 1000)], RANGE_SCHEMA
    )
    requests_df = make_requests(spark, 1, 1).withColumn("value_index", F.lit(2**63 - 1))
    assert_same_rows(
        value_domains.look_up_ranges(requests_df, domains_df),
        [(0, "out_of_range", 10**15, None)],
    )


def test_only_bounded_patterns_are_valid(spark):
    valid = [
        "",
        "a",
        "a b-é😀\n",
        r"\.\[\\",
        "[a-c]{0}",
        "[-a]",
        "[a-]",
        r"[\]\-^]",
        "[a^.*]{2,2}",
        r"\^",
    ]
    invalid = [
        None,
        "a+",
        "a|b",
        "(a)",
        ".",
        "^a",
        "[]",
        "[^a]",
        "[b-a]",
        "[a",
        "a]",
        r"\d",
        r"[\d]",
    ]
    invalid += ["a{2,1}", "a{,2}", "a{2,}", "{2}", "a{1}{2}", "a{", "\\"]
    results = evaluate_column_function(
        spark, lambda pattern: parse_pattern(pattern).isNotNull(), valid + invalid
    )
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_pattern_sampling_selects_length_then_characters(spark):
    patterns = ["[xy]{0,2}", r"[a-cb-d😀]\.", r"[\--/]", ""]
    domains_df = create_literal_df(
        spark, enumerate(patterns), "domain_id bigint, regex string"
    )
    result_df = value_domains.draw_strings(
        make_requests(spark, 4, 6000), domains_df.withColumn("kind", F.lit("pattern"))
    )
    samples = collect_samples_by_domain(result_df)
    assert_frequencies(
        samples[0], {"": 4, "x": 2, "y": 2, "xx": 1, "xy": 1, "yx": 1, "yy": 1}
    )
    assert_uniform(samples[1], [f"{char}." for char in "abcd😀"])
    assert_uniform(samples[2], "-./")
    assert set(samples[3]) == {""}


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (generation.generate_integers, "integer"),
        (generation.generate_ipv4_addresses, "ipv4"),
        (generation.generate_pattern_strings, "pattern"),
        (generation.generate_choices, "choice"),
    ],
)
def test_generates_in_domain_value_for_each_request_of_kind(
    spark, data_dir, query, kind
):
    domains = {
        row["domain_id"]: row
        for row in table_rows(data_dir, "value_domains")
        if row["kind"] == kind
    }
    requests = [
        row
        for row in table_rows(data_dir, "domain_requests")
        if row["domain_id"] in domains
    ]
    result_df = query(spark, data_dir)
    assert_same_rows(
        result_df.select("request_id"), [(row["request_id"],) for row in requests]
    )
    samples = {
        domain_id: values
        for domain_id, values in collect_samples_by_domain(result_df).items()
        if values
    }
    assert samples
    for domain_id, values in samples.items():
        domain = domains[domain_id]
        if kind == "choice":
            assert_uniform(values, domain["choices"])
        elif kind == "pattern":
            assert all(re.fullmatch(domain["regex"], text) for text in values)
        else:
            to_int = int if kind == "integer" else lambda text: int(IPv4Address(text))
            value_range = range(
                to_int(domain["lower_bound"]), to_int(domain["upper_bound"]) + 1
            )
            assert all(
                to_int(value) in value_range[:: domain["stride"]] for value in values
            )


def test_first_shard_generates_all_requests_when_fewer_than_shards(
    spark, data_dir, tmp_path
):
    for table in ("dictionary_catalog.parquet", "dictionary_words.parquet"):
        (tmp_path / table).symlink_to(f"{data_dir}/{table}")
    spark.range(3).write.parquet(str(tmp_path / "access_records.parquet"))
    requests_df = generation.generate_access_fields(spark, str(tmp_path))
    assert_same_rows(requests_df.select("shard", "seq"), [(0, 0), (0, 1), (0, 2)])


def test_generated_access_fields_are_within_their_domains(spark, data_dir):
    fields = generation.generate_access_fields(spark, data_dir).toArrow().to_pydict()
    sizes = expected.shard_sizes(len(table_rows(data_dir, "access_records")), 4, "last")
    elapsed_seconds = [(ts - expected.START).total_seconds() for ts in fields.pop("ts")]
    assert elapsed_seconds == fields["seq"]
    assert sorted(zip(fields.pop("shard"), fields.pop("seq"))) == [
        (shard, seq) for shard, size in enumerate(sizes) for seq in range(size)
    ]

    def assert_uniform_in_range(values, lower, upper):
        assert lower <= min(values) and max(values) <= upper
        size = upper - lower + 1
        num_bins = min(size, 20)
        assert_uniform(
            ((value - lower) * num_bins // size for value in values), range(num_bins)
        )

    ranges = dict.fromkeys(
        ["response_bytes", "response_bytes_clf", "bytes_received", "bytes_sent"],
        (0, 65535),
    )
    ranges |= {
        "duration_ms": (10, 30000),
        "keepalives": (0, 10000),
        "port": (20, 5000),
        "pid": (1000, 65535),
    }
    ranges |= {"status": (200, 206), "first_status": (400, 417), "serve_time": (0, 600)}
    for name, bounds in ranges.items():
        assert_uniform_in_range(fields.pop(name), *bounds)
    address_ranges = dict.fromkeys(
        ["remote_ip", "remote_host", "url"], (184549376, 3215458303)
    )
    for name, bounds in (
        address_ranges | {"local_ip": (3232235520, 3232301055)}
    ).items():
        assert_uniform_in_range(
            [int(IPv4Address(text)) for text in fields.pop(name)], *bounds
        )

    assert_uniform(map(len, fields["cookie"]), range(1, 16))
    assert_uniform("".join(fields.pop("cookie")), ascii_uppercase)
    assert_uniform(fields.pop("protocol"), ["http", "https", "ftp"])
    assert_uniform(
        fields.pop("request_method"),
        "OPTIONS GET HEAD POST PUT DELETE TRACE CONNECT".split(),
    )
    assert_uniform(fields.pop("connection_status"), "X+-")
    assert_uniform(fields.pop("env_value"), ["UTF-8"])
    host_pattern = r"www\.[a-z]{3,8}\.(com|edu\.cn|org|xyz|net)"
    assert all(re.fullmatch(host_pattern, name) for name in fields.pop("server_name"))
    assert all(
        re.fullmatch(host_pattern + ":80", name)
        for name in fields.pop("server_authority")
    )

    words = expected.count_stored_words(data_dir, 200)
    stems, extensions = zip(*(name.rsplit(".", 1) for name in fields.pop("file_name")))
    assert set(stems) <= {*words["Englishwords"], *words["Englishwords_lower"]}
    assert_uniform(extensions, ["txt", "html", "css", "js", "docx", "java"])
    full_names = {
        f"{last} {first}"
        for last in words["Lastnames"]
        for first in words["Firstnames"]
    }
    assert {*fields.pop("logname"), *fields.pop("remote_user")} <= full_names
    assert len({tuple(sentences) for sentences in fields.values()}) == 8
    for sentences in fields.values():
        assert_frequencies(sentences, words["Sentence"])


def test_person_columns_are_sampled_from_their_dictionaries(spark, data_dir):
    people = generation.generate_person_rows(spark, data_dir).toArrow().to_pydict()
    assert sorted(people["c_custkey"]) == sorted(
        row["c_custkey"] for row in table_rows(data_dir, "customer")
    )
    words = expected.count_stored_words(data_dir, 200)
    for column, dict_name in generation.PERSON_DICTIONARIES.items():
        assert_frequencies(people[column], words[dict_name])


def test_generates_unique_name_per_customer(spark, data_dir):
    _, last_names, first_names = zip(
        *collect_rows(generation.generate_unique_names(spark, data_dir))
    )
    assert len(set(zip(last_names, first_names))) == len(
        table_rows(data_dir, "customer")
    )
    words = expected.count_stored_words(data_dir, 200)
    assert_uniform(last_names, words["Lastnames"].keys() - {""})
    assert_uniform(first_names, words["Firstnames"].keys() - {""})


@pytest.mark.parametrize(
    ("lasts", "firsts"), [("aabcA", "xyz"), ("a", "xy"), ("", "x"), ("a", "")]
)
def test_unique_pairs_are_null_only_after_combinations_are_exhausted(
    spark, no_broadcast, lasts, firsts
):
    word_rows = [
        ("last", ""),
        *(("last", word) for word in lasts),
        *(("first", word) for word in firsts),
    ]
    result_df = sample_unique_pairs(
        spark.range(15),
        "id",
        create_literal_df(spark, word_rows, WORD_SCHEMA),
        {"a": "last", "b": "first"},
    )
    pairs = set(product(lasts, firsts))
    assert_same_rows(
        result_df.drop("id"), [*pairs, *[(None, None)] * (15 - len(pairs))]
    )


def test_resamples_whole_records_with_replacement(spark, data_dir, either_scale):
    sampled_df = generation.log_resample(spark, data_dir)
    records = {
        tuple(row[name] for name in sampled_df.columns[2:])
        for row in table_rows(data_dir, "access_records")
    }
    rows = sorted(collect_rows(sampled_df))
    assert [(row[0], (row[1] - expected.START).total_seconds()) for row in rows] == [
        (draw_no, draw_no // 4) for draw_no in range(2 * len(records))
    ]
    assert_uniform((row[2:] for row in rows), records)
    assert len(Counter(row[2] for row in rows)) / len(records) == pytest.approx(
        0.865, abs=0.025
    )
