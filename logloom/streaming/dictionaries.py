"""Streaming jobs that update the dictionary catalog and serve lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.dictionary_slices import DictionarySlices
from logloom.operators.dictionary_updates import get_latest_entries, upsert_catalog
from logloom.scratch import checkpoint
from logloom.sources.manifests import invalid_entries, parse_entries
from logloom.sources.versions import VersionStore
from logloom.streaming.batches import foreach_batch_idempotent, start


class StreamingCatalog:
    """A catalog updated from a possibly out-of-order stream of ``entry_id, entry_xml``.

    Each row tracks its source ``entry_id``, so a late-arriving older entry only increments the
    dictionary's ``revisions``.
    """

    def __init__(self, initial_catalog_df: DataFrame, folder: str):
        self._folder = folder
        self._versions = VersionStore(initial_catalog_df.sparkSession, folder)
        self._initial = initial_catalog_df.withColumns(
            {
                "entry_id": F.lit(None).cast("bigint"),
                "revisions": F.lit(0).cast("bigint"),
            }
        )

    def start(
        self, entries_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        writer = foreach_batch_idempotent(
            parse_entries(entries_df), self._versions, self._apply
        )
        return start(writer, self._folder, interval)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        catalog_df = (
            self._versions.read("catalog", [batch_id - 1])
            if batch_id
            else self._initial
        )
        entries_df = checkpoint(batch_df)
        latest_df = checkpoint(get_latest_entries(entries_df))
        history_df = (
            catalog_df.unionByName(latest_df, allowMissingColumns=True)
            .groupBy("dict_name")
            .agg(
                F.max("entry_id").alias("entry_id"),
                F.sum("revisions").alias("revisions"),
            )
        )
        updates_df = latest_df.join(history_df, ["dict_name", "entry_id"], "left_semi")
        merged_df = (
            upsert_catalog(catalog_df, updates_df)
            .drop("change_kind")
            .join(history_df, "dict_name")
        )
        self._versions.commit(
            batch_id, catalog=merged_df, quarantine=invalid_entries(entries_df)
        )

    def read(self) -> DataFrame:
        """Return the latest committed catalog, including ``entry_id`` and ``revisions``."""
        return (
            self._versions.latest("catalog")
            if self._versions.committed()
            else self._initial
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid entries from all committed batches."""
        return self._versions.read("quarantine")


class LookupService:
    """Serves a stream of index lookups from dictionary slices, which are sorted only once."""

    def __init__(self, slices: DictionarySlices, folder: str):
        self._folder = folder
        self._slices = slices
        self._versions = VersionStore(slices.entries.sparkSession, folder)

    def start(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._versions.commit(batch_id, answers=self._slices.look_up(batch_df))

        return start(
            foreach_batch_idempotent(requests_df, self._versions, commit_batch),
            self._folder,
            interval,
        )

    def answers(self) -> DataFrame:
        """Return the lookup results for all requests processed so far."""
        return self._versions.read("answers")

    def read(self) -> DataFrame:
        """Return the hit count and first request ID for each domain and word."""
        return (
            self.answers()
            .groupBy("domain_id", "word")
            .agg(
                F.count("*").alias("hits"),
                F.min("request_id").alias("first_request_id"),
            )
        )
