"""Dictionary storage: a catalog table with one row per dictionary, and a table of words."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.joins import LookupTable
from logloom.sources.tables import read_table, create_literal_df
from logloom.sources.versions import VersionStore

CATALOG_ATTRIBUTES = ["code", "tag", "vtype", "case_flag"]
CATALOG_COLUMNS = ["dict_id", "dict_name", *CATALOG_ATTRIBUTES]

_CATALOG_SCHEMA = (
    "dict_id bigint, dict_name string, code string, tag string, vtype string, case_flag string, "
    "words_version bigint"
)


class Dictionaries(NamedTuple):
    """A dictionary catalog and its ``dict_name, word`` rows."""

    catalog: DataFrame
    words: DataFrame

    def words_of(self, name: str) -> DataFrame:
        """Return a dictionary's words, raising ``ValueError`` if it is not in the catalog."""
        matches_name = F.col("dict_name") == name
        if self.catalog.filter(matches_name).isEmpty():
            raise ValueError(f"There is no dictionary {name!r}")
        return self.words.filter(matches_name)


def read_dictionaries(spark: SparkSession, data_dir: str) -> Dictionaries:
    """Join ``dictionary_catalog`` and ``dictionary_words``, dropping words with no catalog entry."""
    catalog = read_table(spark, data_dir, "dictionary_catalog")
    words = read_table(spark, data_dir, "dictionary_words").join(catalog, "dict_id")
    return Dictionaries(catalog, words.select("dict_name", "word"))


class DictionaryStore:
    """A versioned, file-based dictionary store with atomic updates.

    An update writes the full catalog but only the words of reloaded dictionaries. Each catalog
    row references the version containing its words, so readers never see a partial load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._versions = VersionStore(spark, path)

    def read(self) -> Dictionaries:
        """Return the current dictionaries; both tables are empty for a new store."""
        catalog = self._catalog()
        active_versions = catalog.agg(F.collect_set("words_version")).first()[0]
        if active_versions:
            stored_words = self._versions.read("words", active_versions)
            words = stored_words.join(
                catalog, ["dict_name", "words_version"], "left_semi"
            )
        else:
            words = create_literal_df(self._spark, [], "dict_name string, word string")
        return Dictionaries(
            catalog.select(*CATALOG_COLUMNS), words.select("dict_name", "word")
        )

    def word_versions(self, names: Iterable[str]) -> dict[str, int]:
        """Map each name to its ``words_version``, omitting dictionaries that were never loaded."""
        matching_entries = self._catalog().filter(F.col("dict_name").isin(list(names)))
        return dict(
            matching_entries.select("dict_name", "words_version").dropna().collect()
        )

    def words_in(self, versions: dict[str, int]) -> DataFrame:
        """Return ``dict_name, word`` as of a ``word_versions`` snapshot, ignoring later updates."""
        version_map = F.map_from_arrays(
            F.lit(list(versions)), F.lit(list(versions.values()))
        )
        stored_words = self._versions.read("words", set(versions.values()))
        matches_version = version_map[F.col("dict_name")] == F.col("words_version")
        return stored_words.filter(matches_version).drop("words_version")

    def load(self, dictionaries: Dictionaries) -> None:
        """Replace the store's entire contents with ``dictionaries``."""
        self.update(dictionaries.catalog, dictionaries.catalog, dictionaries.words)

    def update(
        self, catalog: DataFrame, reloaded_entries: DataFrame, words: DataFrame
    ) -> None:
        """Commit a new catalog, writing ``words`` only for dictionaries in ``reloaded_entries``."""
        version = self._versions.upcoming()
        new_versions = reloaded_entries.select(
            "dict_name", F.lit(version).cast("bigint").alias("fresh_version")
        )
        versioned_catalog = (
            catalog.select(*CATALOG_COLUMNS)
            .join(
                self._catalog().select("dict_name", "words_version"),
                "dict_name",
                "left",
            )
            .join(new_versions, "dict_name", "left")
            .withColumn("words_version", F.coalesce("fresh_version", "words_version"))
        )
        reloaded_words = LookupTable(new_versions, ["dict_name"]).attach(
            words.select("dict_name", "word"), "inner"
        )
        self._versions.commit(
            version,
            catalog=versioned_catalog.select(*CATALOG_COLUMNS, "words_version"),
            words=reloaded_words.withColumnRenamed("fresh_version", "words_version"),
        )

    def _catalog(self) -> DataFrame:
        if self._versions.committed():
            return self._versions.latest("catalog")
        return create_literal_df(self._spark, [], _CATALOG_SCHEMA)
