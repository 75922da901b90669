"""Tests that large XML files are read in parallel and validated as strictly as by a single parser."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from logloom.session import session_setting
from logloom.sources.manifests import read_manifest
from logloom.sources.xml_files import read_elements
from tests.support import collect_rows

# Synthetic test data: <item> elements, plus markup that only resembles their start or end tags.
XML_FRAGMENTS = [
    '<item n="#"/>',
    '<item\nn="#" note="a > b"><itemNote>é</itemNote></item >',
    '<item n="#"><![CDATA[</item><item n="x"><item><!-- ]]></item>',
    '<item n="#"><!-- </item><item> ]]> --></item>',
    '<group><item n="#">--></item></group>',
    '<!-- <item n="x"/><item n="x"/> <![CDATA[ <item n="x"/><item/> -->',
    '<?note <item n="x"/> <!-- <item ?>',
    '<items/><Item n="x"/>?>\r\n',
]


def read_item_numbers(spark, path, **options) -> list[str]:
    rows = sorted(collect_rows(read_elements(spark, str(path), "item", **options)))
    assert len(dict(rows)) == len(rows)
    return [ElementTree.fromstring(xml).get("n") for _, xml in rows]


@pytest.mark.parametrize("stretch_elements", [1, 3, 1024])
def test_lookalike_tags_do_not_split_or_create_elements(
    spark, tmp_path, stretch_elements
):
    fragments = random.Random(stretch_elements).choices(XML_FRAGMENTS, k=300)
    body = "".join(
        fragment.replace("#", str(index)) for index, fragment in enumerate(fragments)
    )
    (tmp_path / "a.xml").write_bytes(
        f'\ufeff<?xml version="1.0"?><all>{body}</all>'.encode()
    )
    expected = [
        item.get("n") for item in ElementTree.parse(tmp_path / "a.xml").iter("item")
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        assert (
            read_item_numbers(
                spark, tmp_path / "a.xml", stretch_elements=stretch_elements
            )
            == expected
        )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "<item/><item/><item/>",
        "<all><item/><item/></all><item/>",
        "<all><item/><group><item/><item/></all>",
        "<all><item/><item><a></b></item><item/></all>",
        "<all><item/><item><item/><item/></all>",
        "<all><item/><!-- <item/><item/></all>",
    ],
)
def test_raises_on_malformed_xml_anywhere_in_file(spark, tmp_path, text):
    (tmp_path / "a.xml").write_text(text)
    with pytest.raises(ValueError, match="malformed"):
        read_item_numbers(spark, tmp_path / "a.xml", stretch_elements=2)


def test_file_without_matching_elements_returns_no_rows(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<all/>")
    assert read_item_numbers(spark, tmp_path / "a.xml") == []


def test_large_manifest_is_split_across_partitions_and_preserves_order(
    spark, tmp_path, no_broadcast
):
    entries = (
        f'<DataDictionary name="{n}"><code/><tag/></DataDictionary>'
        for n in range(20_000)
    )
    (tmp_path / "a.xml").write_text(
        f"<DataDictionaries>{''.join(entries)}</DataDictionaries>"
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "200000"):
        manifest_df = read_manifest(spark, str(tmp_path / "a.xml"))
    rows = collect_rows(
        manifest_df.select("entry_id", "dict_name", F.spark_partition_id())
    )
    assert sorted(row[:2] for row in rows) == [(n, str(n)) for n in range(20_000)]
    assert len({partition_id for *_, partition_id in rows}) > 4
