"""Unoptimized pure Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from xml.etree import ElementTree

from tests.support import table_rows

START = datetime(2024, 1, 1, tzinfo=UTC)


def trimmed(text: str) -> str:
    return text.strip("".join(map(chr, range(0x21))))


def format_log_key(seconds: int, start: datetime = START) -> str:
    return f"[{start + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}]"


def shard_sizes(total: int, num_shards: int, remainder_policy: str) -> list[int]:
    if remainder_policy == "drop":
        return [total // num_shards] * num_shards
    if total < num_shards:
        return [total]
    return [total // num_shards] * (num_shards - 1) + [
        total // num_shards + total % num_shards
    ]


def _parse_xml_root(text: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(text)
    except (ElementTree.ParseError, TypeError):
        return None


def _count(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def parse_properties(config_xml: str | None) -> dict[str, str] | None:
    """Return the last non-empty value of each property, or None if the XML is invalid."""
    root = _parse_xml_root(config_xml)
    if root is None:
        return None
    properties = (
        (entry.findtext("name"), entry.findtext("value"))
        for entry in root.findall("property")
    )
    return {name: value for name, value in properties if value}


def settings(config_xml: str | None) -> tuple | None:
    """Parse the seven settings of a run, or return None if the config is invalid."""
    properties = parse_properties(config_xml)
    if properties is None:
        return None
    total_lines, num_maps, parallelism = (
        _count(trimmed(properties.get(name, default)))
        for name, default in (
            ("totalLines", "3000"),
            ("maps_num", "3"),
            ("parallelism", "2"),
        )
    )
    if total_lines is None or not num_maps or not parallelism:
        return None
    is_compressed = trimmed(properties.get("isCompress", "")).lower() == "true"
    string_settings = (
        properties.get(name) for name in ("logFormat", "fileName", "outputPath")
    )
    return total_lines, num_maps, parallelism, is_compressed, *string_settings


def parse_manifest_entry(entry_xml: str | None) -> dict | None:
    """Parse the fields of a manifest entry, or return None if it is invalid."""
    root = _parse_xml_root(entry_xml)
    if root is None or root.tag != "DataDictionary":
        return None
    entry = {
        "dict_name": root.get("name"),
        "num_values": _count(root.get("numvalues")),
        "code": root.findtext("code"),
        "vtype": root.findtext("vtype"),
        "min_value": root.findtext("minvalue"),
        "max_value": root.findtext("maxvalue"),
        "tag": root.findtext("tag"),
        "case_flag": root.findtext("case"),
    }
    return None if None in (entry["dict_name"], entry["code"], entry["tag"]) else entry


def read_latest_entries(data_dir: str) -> dict[str, dict]:
    """Return the latest valid entry per name, with its ``entry_id`` and ``revisions`` count."""
    latest, revisions = {}, Counter()
    for row in sorted(
        table_rows(data_dir, "manifest_entries"), key=lambda row: row["entry_id"]
    ):
        if entry := parse_manifest_entry(row["entry_xml"]):
            name = entry["dict_name"]
            revisions[name] += 1
            latest[name] = {
                **entry,
                "entry_id": row["entry_id"],
                "revisions": revisions[name],
            }
    return latest


def count_stored_words(
    data_dir: str, max_length: float = float("inf")
) -> dict[str, Counter]:
    names = {
        row["dict_id"]: row["dict_name"]
        for row in table_rows(data_dir, "dictionary_catalog")
    }
    word_counts = defaultdict(Counter)
    for row in table_rows(data_dir, "dictionary_words"):
        if row["dict_id"] in names and len(row["word"]) <= max_length:
            word_counts[names[row["dict_id"]]][row["word"]] += 1
    return word_counts


def count_listed_words(data_dir: str) -> dict[str, Counter]:
    word_counts = defaultdict(Counter)
    for row in table_rows(data_dir, "word_list_lines"):
        word_counts[row["dict_name"]].update(
            map(trimmed, re.findall("[^\r\n]+", row["raw_line"]))
        )
    return dict(word_counts)


def tokenize_template(log_format: str | None) -> list[str]:
    body = trimmed(log_format or "").rpartition('"')[0][1:].rstrip(" ")
    return body.split(" ") if body else []


def parse_token(token: str) -> tuple[str, str | None, str, str]:
    """Parse a log format token into ``(directive, modifier, wrapper, argument)``."""
    letter_runs = "".join(
        char if char.isalpha() else " " for char in token
    ).split() or [""]
    modifiers = [b for a, b in zip(token, token[1:]) if a == "%" and b in "-><"] or [
        None
    ]
    wrapper = re.match(r"(\\.)*", token, re.DOTALL)[0][1::2]
    argument, closing_brace, _ = token.partition("{")[2].partition("}")
    return letter_runs[-1], modifiers[0], wrapper, argument if closing_brace else ""
