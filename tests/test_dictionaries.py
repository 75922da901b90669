"""Tests for preparing, slicing, sampling, syncing and exporting dictionaries."""

from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from logloom.jobs.dictionary_export import export_dictionaries
from logloom.jobs.dictionary_sync import load_word_lists, sync_from_folder
from logloom.operators.dictionaries import prepare_dictionaries
from logloom.operators.dictionary_slices import DictionarySlices
from logloom.plans import dictionaries as plans
from logloom.plans.corpus import vocabulary_to_dictionaries
from logloom.plans.dictionaries_sql import WORD_LOOKUPS, SLICE_WORDS
from logloom.sources.dictionary_store import (
    CATALOG_ATTRIBUTES,
    Dictionaries,
    DictionaryStore,
)
from logloom.sources.manifests import parse_entries, read_manifest
from logloom.sources.tables import create_literal_df
from logloom.sources.word_lists import read_word_list_names, read_word_lists
from tests import expected
from tests.support import (
    assert_same_rows,
    assert_uniform,
    collect_rows,
    run_sql,
    table_rows,
    read_data_files,
)

CATALOG_SCHEMA = "dict_id bigint, dict_name string, code string, tag string, vtype string, case_flag string"
FRUIT_WORDS = ["pear", "Apple", "fig", "Kiwi", "date", "o'hia", "watermelon"]


def make_dictionaries(spark, words_by_name: dict[str, list[str]]) -> Dictionaries:
    catalog = [
        (n, name, "007", "r&d", "String", "") for n, name in enumerate(words_by_name, 1)
    ]
    rows = [(name, word) for name, words in words_by_name.items() for word in words]
    return Dictionaries(
        create_literal_df(spark, catalog, CATALOG_SCHEMA),
        create_literal_df(spark, rows, "dict_name string, word string"),
    )


def read_store_contents(store: DictionaryStore) -> dict[str, list[str]]:
    catalog_df, words_df = store.read()
    words_by_name = {row.dict_name: [] for row in catalog_df.collect()}
    for name, word in sorted(collect_rows(words_df)):
        words_by_name[name].append(word)
    return words_by_name


@pytest.mark.parametrize(
    ("case_sensitive", "order"),
    [
        (True, "Apple Kiwi date fig o'hia pear"),
        (False, "Apple date fig Kiwi o'hia pear"),
    ],
)
def test_prepare_dictionaries_drops_long_words_and_sorts(spark, case_sensitive, order):
    fruit_df = make_dictionaries(
        spark, {"fruit": FRUIT_WORDS, "other": ["a"]}
    ).words_of("fruit")
    prepared_df = prepare_dictionaries(fruit_df, 5, case_sensitive)
    assert_same_rows(
        prepared_df, [("fruit", word, n, 6) for n, word in enumerate(order.split())]
    )


def test_words_of_raises_for_unknown_dictionary(spark):
    with pytest.raises(ValueError, match="no dictionary 'Fruit'"):
        make_dictionaries(spark, {"fruit": FRUIT_WORDS}).words_of("Fruit")


def test_slices_respect_bounds_stride_and_case_sensitivity(spark, either_scale):
    definitions = [
        (1, "fruit", "b", "PEAR", 2, False),
        (2, "fruit", "b", "pear", 2, True),
        (3, "fruit", "x", None, 1, True),
        (4, "fruit", "b", "PEAR", 1, True),
        (5, "fruit", None, None, 0, True),
        (6, "Fruit", None, None, 1, True),
    ]
    schema = (
        "domain_id bigint, dict_name string, lower_bound string, upper_bound string, "
    )
    domains_df = create_literal_df(
        spark, definitions, schema + "stride int, case_sensitive boolean"
    )
    slices = DictionarySlices(
        domains_df.withColumns({"kind": F.lit("dictionary"), "max_length": F.lit(5)}),
        make_dictionaries(spark, {"fruit": FRUIT_WORDS}),
    )
    assert_same_rows(
        slices.preview(2),
        [
            (1, True, 3, ["date", "Kiwi"]),
            (2, True, 2, ["date", "o'hia"]),
            (3, True, 0, []),
        ]
        + [(domain_id, False, None, None) for domain_id in (4, 5, 6)],
    )
    full_preview_df = slices.preview(5000).filter("domain_id = 1")
    assert_same_rows(full_preview_df, [(1, True, 3, ["date", "Kiwi", "pear"])])
    assert_same_rows(
        slices.invalid_domains(),
        [(4, "reversed bounds"), (5, "stride below 1"), (6, "unknown dictionary")],
    )
    requests = [
        (0, 1, 2),
        (1, 1, 3),
        (2, 1, -1),
        (3, 1, None),
        (4, 4, 0),
        (5, None, 0),
        (6, 9, 0),
    ]
    requests_df = create_literal_df(
        spark, requests, "request_id bigint, domain_id bigint, value_index bigint"
    )
    assert_same_rows(
        slices.look_up(requests_df),
        [
            (0, 1, "ok", "pear"),
            (4, 4, "invalid", None),
            *((n, 1, "out_of_range", None) for n in (1, 2, 3)),
        ],
    )


def test_samples_are_uniform_over_each_slice(spark, data_dir):
    slices = defaultdict(list)
    samples = defaultdict(list)
    for row in run_sql(SLICE_WORDS, data_dir).to_pylist():
        slices[row["domain_id"]].append(row["word"])
    lookup_outcomes = {
        row["request_id"]: row["outcome"]
        for row in run_sql(WORD_LOOKUPS, data_dir).to_pylist()
    }
    for request_id, domain_id, outcome, word in collect_rows(
        plans.dictionary_draw_job(spark, data_dir)
    ):
        is_valid = lookup_outcomes.pop(request_id) != "invalid"
        assert outcome == (
            "ok" if slices[domain_id] else "empty" if is_valid else "invalid"
        )
        samples[domain_id].append(word)
    assert not lookup_outcomes
    for domain_id, words in samples.items():
        assert_uniform(words, slices[domain_id] or [None])


def test_word_lists_are_split_on_any_line_ending_and_trimmed(spark, tmp_path):
    (tmp_path / "Old tunes+.txt").write_bytes(
        "007\r\nDr. \r\n\r\n  \r\nde la\ro'é\n\to'é".encode()
    )
    (tmp_path / "Empty.txt").write_bytes(b"")
    (tmp_path / "notes.md").write_text("not a list")
    words = ["007", "Dr.", "", "de la", "o'é", "o'é"]
    assert_same_rows(
        read_word_lists(spark, str(tmp_path)), [("Old tunes+", word) for word in words]
    )
    assert_same_rows(
        read_word_list_names(spark, str(tmp_path)), [("Old tunes+",), ("Empty",)]
    )


@pytest.fixture
def delivery(spark, tmp_path):
    """Return a populated store, plus the manifest entries and word list folder to sync into it."""
    store = DictionaryStore(spark, str(tmp_path / "store"))
    stored_words = dict.fromkeys(
        ["longer", "edited", "emptied", "unnamed", "unlisted"], ["a", "b"]
    )
    store.load(make_dictionaries(spark, stored_words))
    word_lists = {
        "longer": "a\nb\nc",
        "edited": "a\nx",
        "emptied": "",
        "unnamed": "z",
        "new": "n",
    }
    (tmp_path / "lists").mkdir()
    for name, text in word_lists.items():
        (tmp_path / "lists" / f"{name}.txt").write_text(text)
    xml_entries = [
        f'<DataDictionary name="{name}"><code>c{n}</code><tag/></DataDictionary>'
        for n, name in enumerate(
            ["longer", "edited", "emptied", "unlisted", "new", "longer"]
        )
    ]
    rows = enumerate([*xml_entries, '<DataDictionary name="unnamed"/>'])
    entries_df = parse_entries(
        create_literal_df(spark, rows, "entry_id bigint, entry_xml string")
    )
    return store, entries_df, str(tmp_path / "lists")


@pytest.mark.parametrize(
    ("by_content", "edited"), [(False, ["a", "b"]), (True, ["a", "x"])]
)
def test_sync_reloads_changed_dictionaries_and_is_idempotent(
    delivery, tmp_path, by_content, edited
):
    store = delivery[0]
    report = sync_from_folder(*delivery, by_content=by_content)
    unchanged = dict.fromkeys(["unnamed", "unlisted"], ["a", "b"])
    assert read_store_contents(store) == {
        "longer": [*"abc"],
        "edited": edited,
        "emptied": [],
        "new": ["n"],
        **unchanged,
    }
    assert_same_rows(report.missing_lists, [("unlisted",)])
    assert_same_rows(report.invalid_entries, [(6, '<DataDictionary name="unnamed"/>')])
    assert_same_rows(
        store.read().catalog.filter("dict_name IN ('longer', 'unnamed', 'new')"),
        [
            (1, "longer", "c5", "", None, None),
            (4, "unnamed", "007", "r&d", "String", ""),
        ]
        + [(6, "new", "c4", "", None, None)],
    )
    files_before = read_data_files(tmp_path / "store")
    assert (
        sync_from_folder(*delivery, by_content=by_content)
        .changes.filter("reloaded")
        .isEmpty()
    )
    assert read_data_files(tmp_path / "store") == files_before


def test_failed_update_leaves_no_partially_loaded_dictionary(spark, delivery):
    store, _, word_list_dir = delivery
    contents_before, (catalog_df, words_df) = read_store_contents(store), store.read()
    failing_df = words_df.withColumn(
        "word", F.expr("if(word = 'b', raise_error('stopped'), 'half')")
    )
    with pytest.raises(Exception, match="stopped"):
        store.update(catalog_df, catalog_df, failing_df)
    assert read_store_contents(store) == contents_before
    load_word_lists(spark, store, word_list_dir)
    loaded = {
        "longer": [*"abc"],
        "edited": [*"ax"],
        "emptied": [],
        "unnamed": ["z"],
        "new": ["n"],
    }
    assert read_store_contents(store) == contents_before | loaded


def test_export_round_trips_into_another_store(spark, tmp_path, either_scale):
    words = {
        "Old tunes": ["", "007", "Z", "a&<b>", "a&<b>", "é"],
        "none": [],
        "control": ["a\x01b"],
    }
    words |= {name: ["w"] for name in ("", "_hidden", "../up", "a+b%20*", "tab\tnamé")}
    source = make_dictionaries(spark, {**words, "none": ["line\nbreak"]})
    manifest_path = export_dictionaries(source, str(tmp_path / "export"))

    files = read_data_files(tmp_path / "export")
    assert len(files) == len(words) + 1
    assert (files["Old tunes.txt"], files["none.txt"]) == (
        " \n007\nZ\na&<b>\na&<b>\né\n".encode(),
        b"",
    )
    entry = ElementTree.fromstring(files["manifest.xml"]).find(
        "DataDictionary[@name='Old tunes']"
    )
    assert entry.get("numvalues") == "6"
    assert (entry.findtext("minvalue"), entry.findtext("maxvalue")) == ("007", "é")

    store = DictionaryStore(spark, str(tmp_path / "store"))
    sync_from_folder(
        store, read_manifest(spark, manifest_path), str(tmp_path / "export")
    )
    assert read_store_contents(store) == words
    assert_same_rows(
        store.read().catalog.drop("dict_id"),
        collect_rows(source.catalog.drop("dict_id")),
    )


def test_catalog_upsert_uses_latest_valid_entry_per_name(spark, data_dir, tmp_path):
    stored_entries = {
        row["dict_name"]: row for row in table_rows(data_dir, "dictionary_catalog")
    }
    latest_entries = expected.read_latest_entries(data_dir)
    change_kinds = {
        (True, True): "updated",
        (True, False): "kept",
        (False, True): "inserted",
    }
    merged_df = plans.catalog_upsert(spark, data_dir, str(tmp_path))
    assert_same_rows(
        merged_df.drop("dict_id"),
        [
            (
                name,
                *(row[field] for field in CATALOG_ATTRIBUTES),
                change_kinds[name in stored_entries, name in latest_entries],
            )
            for name, row in (stored_entries | latest_entries).items()
        ],
    )
    ids_by_name = dict(collect_rows(merged_df.select("dict_name", "dict_id")))
    assert len(set(ids_by_name.values()) - {None}) == len(ids_by_name)
    assert all(
        ids_by_name[name] == row["dict_id"] for name, row in stored_entries.items()
    )
    files_before = read_data_files(tmp_path)
    rerun_df = plans.catalog_upsert(spark, data_dir, str(tmp_path))
    assert read_data_files(tmp_path) == files_before
    catalog_df = spark.read.parquet(str(tmp_path / "catalog/*"))
    assert_same_rows(
        catalog_df,
        collect_rows(merged_df.select("dict_id", "dict_name", *CATALOG_ATTRIBUTES)),
    )
    assert_same_rows(
        rerun_df.drop("change_kind"), collect_rows(merged_df.drop("change_kind"))
    )


def test_refresh_by_content_detects_all_changes(spark, data_dir, tmp_path):
    stored_counts = expected.count_stored_words(data_dir)
    latest_entries = expected.read_latest_entries(data_dir)
    incoming_counts = {
        name: words
        for name, words in expected.count_listed_words(data_dir).items()
        if name in latest_entries
    }
    expected_rows = []
    for name, new in incoming_counts.items():
        old = stored_counts[name]
        counts = old.total(), new.total(), (new - old).total(), (old - new).total()
        expected_rows.append(
            (name, *counts, old != new, old != new and old.total() == new.total())
        )
    assert_same_rows(
        plans.words_refresh_by_content(spark, data_dir, str(tmp_path)), expected_rows
    )
    for name, words in read_store_contents(
        DictionaryStore(spark, str(tmp_path))
    ).items():
        assert Counter(words) == incoming_counts.get(name, stored_counts[name])


def test_manifest_audit_validates_declared_sizes_and_bounds(spark, data_dir):
    stored_counts = expected.count_stored_words(data_dir)
    latest_entries = expected.read_latest_entries(data_dir)
    expected_rows = []
    for name in (
        row["dict_name"] for row in table_rows(data_dir, "dictionary_catalog")
    ):
        words, entry = stored_counts[name], latest_entries.get(name, {})
        declared_size, lower, upper = (
            entry.get(field) for field in ("num_values", "min_value", "max_value")
        )
        out_of_bounds = sum(
            not (lower or word) <= word <= (upper or word) for word in words.elements()
        )
        stats = (
            words.total(),
            len(words),
            min(words, default=None),
            max(words, default=None),
        )
        expected_rows.append(
            (
                name,
                *stats,
                declared_size,
                None if declared_size is None else declared_size == stats[0],
                out_of_bounds,
            )
        )
    assert_same_rows(plans.manifest_audit(spark, data_dir), expected_rows)


def test_vocabulary_is_stored_as_string_dictionaries(spark, tmp_path):
    documents = [
        ("en", "The the\tEnd"),
        ("en", None),
        (None, "lost"),
        ("xx", "x" * 201),
    ]
    corpus_df = create_literal_df(spark, documents, "lang string, text string")
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    vocabulary_df = vocabulary_to_dictionaries(
        spark, str(tmp_path), str(tmp_path / "store")
    )
    assert_same_rows(
        vocabulary_df, [("vocab_en", 0, "end", 1), ("vocab_en", 1, "the", 2)]
    )
    store = DictionaryStore(spark, str(tmp_path / "store"))
    assert read_store_contents(store) == {"vocab_en": ["end", "the"]}
    assert_same_rows(store.read().catalog.select("code", "vtype"), [("en", "String")])
