"""Tests that run settings and manifest entry parsing matches a strict XML parser."""

import random

import pytest

from logloom.plans.dictionaries import manifest_scan
from logloom.plans.runs import run_settings_scan
from logloom.sources.manifests import parse_entries, read_manifest
from logloom.sources.settings import (
    SETTING_COLUMNS,
    RunSettings,
    read_settings,
    with_settings,
)
from logloom.sources.tables import create_literal_df
from tests import expected
from tests.support import assert_same_rows, table_rows

ENTRY = '<DataDictionary name="a&amp;b" numvalues="007"><code> x </code><tag/></DataDictionary>'

# Synthetic test data: unusual and deliberately malformed entries.
EDGE_CASE_ENTRIES = [
    None,
    "",
    "text",
    ENTRY,
    f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- note -->{ENTRY}<!-- </x> --> <?end now?>\n',
    f"<!DOCTYPE DataDictionary>{ENTRY}",
    f"\ufeff{ENTRY}",
    f' <?xml version="1.0"?>{ENTRY}',
    f"\n {ENTRY}",
    ENTRY + ENTRY,
    ENTRY + "junk",
    ENTRY + "<more/>",
    ENTRY + "</DataDictionary>",
    ENTRY + "<!-- open",
    f"<DataDictionaries>{ENTRY}</DataDictionaries>",
    ENTRY.replace("DataDictionary", "datadictionary"),
    ENTRY.replace("</DataDictionary>", "</DataDictionary \n>"),
    ENTRY.replace("&amp;", "&"),
    ENTRY.replace("&amp;", "&nbsp;"),
    ENTRY.replace("a&amp;b", ""),
    ENTRY.replace("a&amp;b", " a\n&#10;/>"),
    ENTRY.replace('"007"', "'+7'"),
    ENTRY.replace("<tag/>", "<tag> </tag><tag>second</tag><case>TRUE</case>"),
    ENTRY.replace("<tag/>", "<tag>a<![CDATA[<&>]]>b<!-- c -->&#x1F600;\r\n</tag>"),
    ENTRY.replace(
        "<tag/>", '<tag lang="en">x</tag><vtype kind="a"/><minvalue>null</minvalue>'
    ),
    ENTRY.replace("<tag/>", "loose<extra><deep>1</deep></extra><tag>t</tag> text"),
    ENTRY.replace("<tag/>", "<extra><tag>nested</tag></extra>"),
    ENTRY.replace("<tag/>", "<tag/><extra><deep></extra>"),
    ENTRY.replace(' name="a&amp;b"', ""),
    '<DataDictionary name="a"/>',
    ENTRY.replace(" name=", " NAME="),
    ENTRY.replace(" name=", " Name='other' name="),
    ENTRY.replace("code>", "CODE>"),
    ENTRY.replace("<tag/>", "<Tag>other</Tag><tag>t</tag><TAG/><Case>true</Case>"),
    ENTRY.replace("<tag/>", "<Tag></tag>"),
    ENTRY.replace(
        "<tag/>", """<tag> NAME="a" <![CDATA[<CODE>]]> CODE <!-- <TAG/> --></tag>"""
    ),
    ENTRY.replace("a&amp;b", "a > CODE = TAG /"),
    ENTRY.replace(' name="a&amp;b"', "").replace("<tag/>", "<tag/><_name>a</_name>"),
    ENTRY.replace("<tag/>", "<tag/><_malformed>no</_malformed>"),
    '<DataDictionary name="a+b" escaping="url"><code>50%</code><tag/></DataDictionary>',
]


def make_property_xml(name: str, value: str) -> str:
    return f"<property><name>{name}</name><value>{value}</value></property>"


def make_configuration_xml(*fragments: str) -> str:
    return f"<configuration>{''.join(fragments)}</configuration>"


# Synthetic test data: unusual and deliberately invalid settings.
EDGE_CASE_CONFIGURATIONS = [
    None,
    "<configuration/>",
    '<?xml version="1.0"?><configuration note="a/>b" /> <!-- end -->',
    "<configuration/><configuration/>",
    "<configuration>only text</configuration>",
    make_configuration_xml(),
    make_configuration_xml(
        make_property_xml("totalLines", "5"),
        make_property_xml("totalLines", "6"),
        make_property_xml("totalLines", ""),
    ),
    make_configuration_xml(
        make_property_xml("totalLines", "5"), make_property_xml("totalLines", " ")
    ),
    make_configuration_xml(
        make_property_xml("totalLines", "\t0\n"),
        make_property_xml("isCompress", " tRuE "),
    ),
    make_configuration_xml(make_property_xml("totalLines", "1" * 19)),
    make_configuration_xml(
        make_property_xml(" totalLines", "x"), make_property_xml("maps_num", "00")
    ),
    make_configuration_xml(make_property_xml("parallelism", "-2")),
    make_configuration_xml(
        f"<!-- {make_property_xml('totalLines', '1')} -->",
        make_property_xml("fileName", " r&amp;d "),
    ),
    make_configuration_xml(
        "<property/><property>text</property>",
        make_property_xml("logFormat", '"%&gt;s"'),
    ),
    make_configuration_xml(
        "<property><value>9</value><name>totalLines</name></property>"
    ),
    make_configuration_xml(
        "<property><name>totalLines</name></property><property><value>1</value></property>"
    ),
    make_configuration_xml(make_property_xml("totalLines", "5"))[:-3],
    make_configuration_xml(
        "<PROPERTY><NAME>totalLines</NAME><VALUE>7</VALUE></PROPERTY>"
    ),
    make_configuration_xml(
        "<property><name>totalLines</name><Value>x</Value><value>7</value></property>"
    ),
    make_configuration_xml(make_property_xml("fileName", "a NAME b VALUE=c")),
]


def make_corrupted_copies(text: str, count: int) -> list[str]:
    """Generate fuzzed copies of ``text`` by randomly inserting, deleting or replacing characters."""
    rng, copies = random.Random(7), []
    for _ in range(count):
        start = rng.randrange(len(text))
        replacement = rng.choice(["", "", "<", ">", "&", '"', "/", " ", "x", "<!---->"])
        copies.append(
            text[:start] + replacement + text[start + rng.choice([0, 1, 3, 20]) :]
        )
    return copies


def test_entry_parsing_matches_strict_parser(spark):
    entry_xmls = EDGE_CASE_ENTRIES + make_corrupted_copies(ENTRY, 400)
    parsed_df = parse_entries(
        create_literal_df(
            spark, enumerate(entry_xmls), "entry_id bigint, entry_xml string"
        )
    )
    for row in parsed_df.collect():
        expected_entry = expected.parse_manifest_entry(entry_xmls[row.entry_id])
        assert row.valid == (expected_entry is not None), entry_xmls[row.entry_id]
        assert all(
            row[field] == value for field, value in (expected_entry or {}).items()
        ), row


def test_settings_parsing_matches_strict_parser(spark):
    valid_xml = make_configuration_xml(
        make_property_xml("totalLines", "12"), make_property_xml("logFormat", '"%h" a')
    )
    runs_df = create_literal_df(
        spark,
        zip(EDGE_CASE_CONFIGURATIONS + make_corrupted_copies(valid_xml, 400)),
        "text string",
    )
    for row in with_settings(
        runs_df.selectExpr("text", "text AS config_xml")
    ).collect():
        actual = None if row.problem else tuple(row[name] for name in SETTING_COLUMNS)
        assert actual == expected.settings(row.text), row.text


def test_manifest_scan_casts_fields_and_quarantines_invalid_entries(
    spark, data_dir, tmp_path
):
    actual_df = manifest_scan(spark, data_dir, str(tmp_path / "quarantine"))
    expected_rows, expected_quarantine_rows = [], []
    for row in table_rows(data_dir, "manifest_entries"):
        if entry := expected.parse_manifest_entry(row["entry_xml"]):
            case_flag = {"true": True, "false": False}.get(
                (entry.pop("case_flag") or "").lower()
            )
            expected_rows.append((row["entry_id"], True, *entry.values(), case_flag))
        else:
            expected_rows.append((row["entry_id"], False, *[None] * 8))
            expected_quarantine_rows.append((row["entry_id"], row["entry_xml"]))
    assert_same_rows(actual_df, expected_rows)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), expected_quarantine_rows
    )


def test_run_settings_scan_applies_defaults_and_flags_invalid_runs(spark, data_dir):
    runs = table_rows(data_dir, "run_settings")
    expected_settings = (
        (run["run_id"], expected.settings(run["config_xml"])) for run in runs
    )
    assert_same_rows(
        run_settings_scan(spark, data_dir),
        [
            (run_id, bool(settings), *(settings or [None] * 7))
            for run_id, settings in expected_settings
        ],
    )


def test_read_settings_parses_valid_file_and_reports_invalid_setting(spark, tmp_path):
    (tmp_path / "good.xml").write_text(
        make_configuration_xml(make_property_xml("totalLines", "7"))
    )
    (tmp_path / "bad.xml").write_text(
        make_configuration_xml(make_property_xml("maps_num", "0"))
    )
    assert read_settings(spark, str(tmp_path / "good.xml")) == RunSettings(
        total_lines=7
    )
    with pytest.raises(ValueError, match="maps_num"):
        read_settings(spark, str(tmp_path / "bad.xml"))


def test_read_manifest_preserves_entry_order(spark, tmp_path):
    last_entry = ENTRY.replace(" x ", "00123")
    incomplete_entry = '<DataDictionary name="c"/>'
    entries = f"{ENTRY}<!-- {ENTRY} -->\n{incomplete_entry}{last_entry}"
    (tmp_path / "manifest.xml").write_text(
        f"<DataDictionaries>{entries}</DataDictionaries>"
    )
    rows = (
        read_manifest(spark, str(tmp_path / "manifest.xml"))
        .orderBy("entry_id")
        .collect()
    )
    assert [(row.valid, row.code) for row in rows] == [
        (True, " x "),
        (False, None),
        (True, "00123"),
    ]
    assert 'name="c"' in rows[1].entry_xml


def test_read_manifest_matches_strict_parser(spark, tmp_path):
    entry_xmls = [
        xml for xml in EDGE_CASE_ENTRIES if expected.parse_properties(xml) is not None
    ]
    entry_xmls = [xml for xml in entry_xmls if xml.startswith("<DataDictionary ")]
    (tmp_path / "manifest.xml").write_text(
        f"<all>{''.join(entry_xmls)}</all>", newline=""
    )
    rows = (
        read_manifest(spark, str(tmp_path / "manifest.xml"))
        .orderBy("entry_id")
        .collect()
    )
    for row, xml in zip(rows, entry_xmls, strict=True):
        expected_entry = expected.parse_manifest_entry(xml)
        assert row.valid == (expected_entry is not None), xml
        assert all(
            row[field] == value for field, value in (expected_entry or {}).items()
        ), row


def test_read_manifest_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "manifest.xml").write_text(f"<DataDictionaries>{ENTRY}{ENTRY[:-9]}")
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        read_manifest(spark, str(tmp_path / "manifest.xml")).collect()
