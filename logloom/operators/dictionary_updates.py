"""Compute changes to stored dictionaries from manifests and incoming word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordering import number_rows
from logloom.sources.dictionary_store import CATALOG_ATTRIBUTES, CATALOG_COLUMNS


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each dictionary's latest valid entry by id, with its count of valid ``revisions``."""
    entry_cols = entries.drop("dict_name", "entry_xml", "valid").columns
    latest_entry = F.max_by(F.struct(*entry_cols), "entry_id").alias("entry")
    return (
        entries.filter("valid")
        .groupBy("dict_name")
        .agg(latest_entry, F.count("*").alias("revisions"))
        .select("dict_name", "entry.*", "revisions")
    )


def upsert_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, one row per ``dict_name``, into the catalog without deleting any rows.

    Existing names keep their id, and new ones get the next available ids in name order.
    ``change_kind`` records whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    changes = changes.select("dict_name", *CATALOG_ATTRIBUTES)
    next_id = catalog.agg(F.zeroifnull(F.max("dict_id")) + 1).scalar()
    new_entries = number_rows(
        changes.join(catalog, "dict_name", "left_anti"), ["dict_name"], "place"
    )
    inserted, updated, unchanged = (
        df.select(*CATALOG_COLUMNS, F.lit(change_kind).alias("change_kind"))
        for change_kind, df in {
            "inserted": new_entries.withColumn("dict_id", F.col("place") + next_id),
            "updated": changes.join(
                catalog.select("dict_name", "dict_id"), "dict_name"
            ),
            "kept": catalog.join(changes, "dict_name", "left_anti"),
        }.items()
    )
    return inserted.unionByName(updated).unionByName(unchanged)


def _count_stored_and_listed(
    stored: DataFrame, listed: DataFrame, group_cols: list[str]
) -> DataFrame:
    combined = stored.withColumn("listed", F.lit(False)).unionByName(
        listed.withColumn("listed", F.lit(True))
    )
    return combined.groupBy(*group_cols).agg(
        F.count_if(~F.col("listed")).alias("stored_count"),
        F.count_if("listed").alias("list_count"),
    )


def compare_counts(stored: DataFrame, listed: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``stored_count, list_count`` per name, setting ``reloaded`` if they differ.

    This avoids shuffling the words, but misses edits that leave the word count unchanged.
    """
    counts = names.join(
        _count_stored_and_listed(stored, listed, ["dict_name"]), "dict_name", "left"
    ).fillna(0)
    return counts.withColumn("reloaded", F.col("stored_count") != F.col("list_count"))


def compare_content(
    stored: DataFrame, listed: DataFrame, names: DataFrame
) -> DataFrame:
    """Compare dictionaries like ``compare_counts``, but using per-word counts.

    ``reloaded`` is set if any occurrence of a word was ``added`` or ``removed``.
    """
    count_diff = F.col("list_count") - F.col("stored_count")
    diff_stats = (
        _count_stored_and_listed(stored, listed, ["dict_name", "word"])
        .groupBy("dict_name")
        .agg(
            F.sum("stored_count").alias("stored_count"),
            F.sum("list_count").alias("list_count"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("added"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("removed"),
        )
    )
    changes = names.join(diff_stats, "dict_name", "left").fillna(0)
    return changes.withColumn("reloaded", F.col("added") + F.col("removed") > 0)
