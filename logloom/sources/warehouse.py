"""Create, scan, alter and analyze partitioned and bucketed catalog tables."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions.text import percent_decode, quote_name
from logloom.scratch import checkpoint
from logloom.session import session_setting
from logloom.sources.tables import create_literal_df

ANY = ...

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"
_PARTITIONS_PER_STATEMENT = 200
_MAX_DUPLICATES_TO_SHUFFLE = 10_000
# Maps each Spark column statistic to its output column name and type.
_PLANNER_STATS = {
    "num_nulls": ("null_count", "bigint"),
    "distinct_count": ("distinct_estimate", "bigint"),
    "min": ("min_value", "string"),
    "max": ("max_value", "string"),
}


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket count, bucket columns and sort columns."""

    count: int
    by: Sequence[str]
    sorted_by: Sequence[str] = ()


def _rebalance(
    rows: DataFrame, partition_keys: Sequence[str], buckets: BucketSpec | None
) -> DataFrame:
    """Rebalance by partition and bucket to avoid small files; Spark splits skewed partitions."""
    if buckets:
        bucketed_df = rows.withColumn(
            "_bucket", F.pmod(F.hash(*buckets.by), buckets.count)
        )
        return bucketed_df.hint("rebalance", *partition_keys, "_bucket").drop("_bucket")
    return rows.hint("rebalance", *partition_keys) if partition_keys else rows


def _can_range_partition(
    rows: DataFrame, partition_keys: Sequence[str], key: str
) -> bool:
    """Check that each key belongs to one partition and has few enough rows for a single task."""
    partition = F.struct(*partition_keys)
    is_unsafe = (F.min(partition) != F.max(partition)) | (
        F.count("*") > _MAX_DUPLICATES_TO_SHUFFLE
    )
    return rows.groupBy(key).agg(is_unsafe.alias("_is_odd")).filter("_is_odd").isEmpty()


def _deduplicate(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    # If the window needs a shuffle, Spark prunes duplicates map-side, faster than dropDuplicates.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return rows.withColumn("_copy_no", row_number).filter(F.col("_copy_no") == 1)


class CatalogTable:
    """A table in the session catalog, identified by name."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.name = name

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        *,
        replace: bool = False,
    ) -> CatalogTable:
        """Save rows as a managed table. Raises if the table exists, unless ``replace`` is set."""
        rebalanced_df = _rebalance(rows, partition_by, buckets)
        writer = rebalanced_df.write.format("parquet").partitionBy(*partition_by)
        if buckets:
            writer = writer.bucketBy(buckets.count, *buckets.by)
        if buckets and buckets.sorted_by:
            writer = writer.sortBy(*buckets.sorted_by)
        writer.saveAsTable(name, mode="overwrite" if replace else "errorifexists")
        return cls(rows.sparkSession, name)

    def _command(self, statement: str, **params: str | None) -> DataFrame:
        return self._spark.sql(statement, {"table": self.name, **params})

    @cached_property
    def _description(self) -> dict:
        return json.loads(
            self._command("DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON").first()[0]
        )

    @property
    def partition_keys(self) -> list[str]:
        return self._description.get("partition_columns", [])

    @property
    def buckets(self) -> BucketSpec | None:
        metadata = self._description
        if "num_buckets" not in metadata:
            return None
        by, sorted_by = (
            metadata.get(name, []) for name in ("bucket_columns", "sort_columns")
        )
        return BucketSpec(metadata["num_buckets"], by, sorted_by)

    def definition(self) -> str:
        """Return the ``CREATE TABLE`` DDL, with columns, partition keys, buckets and sort order."""
        return self._command("SHOW CREATE TABLE IDENTIFIER(:table)").first()[0]

    def read(self) -> DataFrame:
        """Read the full table. Raises if it does not exist."""
        return self._spark.table(self.name)

    def column_at(self, position: int, data_type: str, name: str) -> DataFrame:
        """Select a column by zero-based position and cast it to the given type."""
        df = self.read()
        return df.select(df[position].cast(data_type).alias(name))

    def partitions(self) -> DataFrame:
        """Return the typed key values of each registered partition without reading any data."""
        partitions_df = self._command("SHOW PARTITIONS IDENTIFIER(:table)")
        raw_values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        schema = self.read().schema
        return partitions_df.select(
            *(
                percent_decode(F.nullif(raw_values[key], F.lit(_NULL_PARTITION)))
                .cast(schema[key].dataType)
                .alias(key)
                for key in self.partition_keys
            )
        )

    def scan(self, condition: Column) -> DataFrame:
        """Read the partitions that match a condition, pruning all others."""
        return self.read().filter(condition)

    def scan_by_values(self, *values: object) -> DataFrame:
        """Read the partitions whose leading keys equal ``values``; ``ANY`` is a wildcard."""
        if len(values) > len(self.partition_keys):
            raise ValueError(
                f"{self.name} has only the partition keys {self.partition_keys}"
            )
        predicates = (
            F.col(key).eqNullSafe(F.lit(value))
            for key, value in zip(self.partition_keys, values)
            if value is not ANY
        )
        return self.scan(reduce(and_, predicates, F.lit(True)))

    def scan_by_bucket_key(self, *values: object) -> DataFrame:
        """Read the rows whose single bucket column is in ``values``, pruning all other buckets."""
        if not self.buckets or len(self.buckets.by) != 1:
            raise ValueError(f"{self.name} is not bucketed by a single column")
        key = self.read().schema[self.buckets.by[0]]
        # Literals of a wider type would force a cast on the column and disable bucket pruning.
        return self.scan(
            F.col(key.name).isin([F.lit(value).cast(key.dataType) for value in values])
        )

    def _bucket_layout(self) -> tuple | None:
        buckets = self.buckets
        types = dict(self.read().dtypes)
        return buckets and (buckets.count, [types[name] for name in buckets.by])

    def join_by_buckets(self, other: CatalogTable, how: str = "inner") -> DataFrame:
        """Join two tables on their bucket columns without a shuffle.

        The result keeps its partitioning, so grouping by the same columns also avoids a shuffle.
        Raises if the tables differ in bucket count or bucket column types.
        """
        if not self.buckets or self._bucket_layout() != other._bucket_layout():
            raise ValueError(
                f"The buckets of {self.name} and {other.name} do not line up"
            )
        left = self.read()
        right = other.read().hint("merge")
        if self.buckets.by == other.buckets.by:
            return left.join(right, self.buckets.by, how)
        join_keys = zip(self.buckets.by, other.buckets.by)
        return left.join(
            right, [left[lkey] == right[rkey] for lkey, rkey in join_keys], how
        )

    def analyze(self, columns: Sequence[str] = ()) -> None:
        """Compute the row count and column statistics for the planner, for all columns by default.

        Adding or dropping rows invalidates the statistics. See ``session.cost_based_joins``.
        """
        clause = (
            f"COLUMNS {', '.join(map(quote_name, columns))}"
            if columns
            else "ALL COLUMNS"
        )
        self._command(
            f"ANALYZE TABLE IDENTIFIER(:table) COMPUTE STATISTICS FOR {clause}"
        )

    def planner_statistics(self) -> DataFrame:
        """Return the planner's statistics per ``column_name``, null for unanalyzed columns."""
        rows = []
        for name in self.read().columns:
            describe_df = self._command(
                f"DESCRIBE EXTENDED IDENTIFIER(:table) {quote_name(name)}"
            )
            rows.append((name, *map(dict(describe_df.collect()).get, _PLANNER_STATS)))
        types = dict(_PLANNER_STATS.values())
        schema = ", ".join(f"{name} string" for name in ["column_name", *types])
        stat_cols = {
            name: F.nullif(name, F.lit("NULL")).cast(types[name]) for name in types
        }
        return create_literal_df(self._spark, rows, schema).withColumns(stat_cols)

    def alter(
        self, *, name: str | None = None, add_columns: str | None = None
    ) -> CatalogTable:
        """Add columns from DDL such as ``"port int, note string"`` and/or rename the table.

        No data is rewritten; new columns are null for existing rows. Raises before any change if
        the table is missing, the new name is taken or in another database, or a column exists.
        """
        database = self._description["schema_name"]
        if name and name.rpartition(".")[0].strip("`").lower() not in ("", database):
            raise ValueError(f"{self.name} cannot leave its database to become {name}")
        target = f"{database}.{name.rpartition('.')[2]}" if name else self.name
        if name and self._spark.catalog.tableExists(target):
            raise ValueError(f"There already is a table {target}")
        if add_columns:
            columns_ddl = StructType.fromDDL(add_columns).toDDL()
            self._command(f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({columns_ddl})")
        return self._renamed(target) if name else self

    def _renamed(self, name: str) -> CatalogTable:
        labels = self._stored_labels()
        renamed = CatalogTable(self._spark, name)
        self._command(
            "ALTER TABLE IDENTIFIER(:table) RENAME TO IDENTIFIER(:name)", name=name
        )
        if labels:
            # Spark's built-in catalog moves the directory but leaves partition locations stale.
            renamed._command("REPAIR TABLE IDENTIFIER(:table) DROP PARTITIONS")
            renamed._alter(
                "ADD IF NOT EXISTS", " ", sorted(labels - renamed._stored_labels())
            )
        return renamed

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. ``rows`` must contain all of the table's columns."""
        self._insert(rows)

    def _insert(
        self, rows: DataFrame, *, overwrite: bool = False, balance: bool = True
    ) -> None:
        rows = rows.select(*self.read().columns)
        if balance:
            rows = _rebalance(rows, self.partition_keys, self.buckets)
        rows.write.insertInto(self.name, overwrite)

    def _label(self, keys: Sequence[Column] = ()) -> Column:
        """Encode partition values as a JSON string array. Spark stores empty strings as null."""
        values = keys or map(F.col, self.partition_keys)
        strings = (F.nullif(value.cast("string"), F.lit("")) for value in values)
        return F.to_json(F.array(*strings).cast("array<string>"))

    def _stored_labels(self) -> set[str]:
        if not self.partition_keys:
            return set()
        return {label for (label,) in self.partitions().select(self._label()).collect()}

    def _clause(self, label: str, params: dict[str, str | None]) -> str:
        """Build a parameterized ``PARTITION`` clause and add its values to ``params``."""
        markers = {
            key: f"v{len(params) + n}" for n, key in enumerate(self.partition_keys)
        }
        params.update(zip(markers.values(), json.loads(label)))
        spec = ", ".join(
            f"{quote_name(key)} = :{marker}" for key, marker in markers.items()
        )
        return f"PARTITION ({spec})"

    def _alter(self, action: str, separator: str, labels: Sequence[str]) -> None:
        """Add, drop or rename partitions in the catalog, in batches."""
        for start in range(0, len(labels), _PARTITIONS_PER_STATEMENT):
            batch, params = labels[start : start + _PARTITIONS_PER_STATEMENT], {}
            clauses = [self._clause(label, params) for label in batch]
            statement = (
                f"ALTER TABLE IDENTIFIER(:table) {action} {separator.join(clauses)}"
            )
            self._command(statement, **params)

    def add_partitions(
        self, source_df: DataFrame, *, skip_existing: bool = False
    ) -> DataFrame:
        """Add new partitions and return ``delivered_rows, existed`` for each source partition.

        Existing partitions are never modified. Unless ``skip_existing`` is set, an existing
        partition raises an error and nothing is added.
        """
        keys = self.partition_keys
        source_df = source_df.replace("", None, keys)
        existing_df = self.partitions().select(F.struct(*keys).alias("_existing"))
        same_partition = F.struct(*keys) == F.col("_existing")
        report_df = checkpoint(
            source_df.groupBy(*keys)
            .agg(F.count("*").alias("delivered_rows"))
            .join(existing_df, same_partition, "left")
            .select(*keys, "delivered_rows", F.isnotnull("_existing").alias("existed"))
        )
        if not skip_existing and (
            conflict := report_df.filter("existed").select(*keys).first()
        ):
            raise ValueError(
                f"{self.name} already has the partition {conflict.asDict()}"
            )
        # Overwrite rather than append, to clear any files left by a partial write.
        self.replace_partitions(
            source_df.join(existing_df, same_partition, "left_anti")
        )
        return report_df

    def replace_partitions(self, source_df: DataFrame) -> None:
        """Overwrite only the partitions present in ``source_df`` (dynamic partition overwrite)."""
        for option, value in self._description.get("storage_properties", {}).items():
            if (option.lower(), value.lower()) == ("partitionoverwritemode", "static"):
                raise ValueError(
                    f"{self.name} is set to lose all its partitions when overwritten"
                )
        # The write uses the source's session, which differs from this table's in a streaming query.
        with session_setting(source_df.sparkSession, _OVERWRITE_MODE_CONF, "dynamic"):
            self._insert(source_df, overwrite=True)

    def drop_partitions(self, condition: Column) -> int:
        """Drop the partitions whose keys match a condition and return the number dropped."""
        to_drop = self.partitions().filter(condition).select(self._label()).collect()
        self._alter("DROP IF EXISTS", ", ", [row[0] for row in to_drop])
        return len(to_drop)

    def rename_partitions(self, changes_df: DataFrame) -> DataFrame:
        """Rename partitions without rewriting data and return a ``renamed`` flag for each.

        ``changes_df`` holds the current partition keys, plus ``new_<key>`` for each changed key.
        A rename is skipped if its target exists or is claimed by a partition that sorts earlier.
        Raises before any change if a source partition is duplicated or does not exist.
        """
        types = {key: self.read().schema[key].dataType for key in self.partition_keys}

        def with_label(rows: DataFrame, name: str, prefix: str) -> DataFrame:
            key_cols = {
                key: prefix + key if prefix + key in rows.columns else key
                for key in types
            }
            typed_cols = [
                F.col(key_cols[key]).cast(data_type) for key, data_type in types.items()
            ]
            return rows.withColumn(name, self._label(typed_cols))

        plan_df = checkpoint(
            with_label(with_label(changes_df, "_from", ""), "_to", "new_")
        )
        renames = sorted(plan_df.select("_from", "_to").collect())
        existing = self._stored_labels()
        if invalid := Counter(source for source, _ in renames) - Counter(existing):
            raise ValueError(
                f"{self.name} lacks these partitions, or they come twice: {[*invalid]}"
            )
        skipped = []
        for source, target in renames:
            if target in existing:
                skipped.append(source)
                continue
            existing.add(target)
            self._alter("", " RENAME TO ", [source, target])
        return plan_df.withColumn("renamed", ~F.col("_from").isin(skipped)).drop(
            "_from", "_to"
        )

    def merge_new(self, source_df: DataFrame, key: str) -> None:
        """Deduplicate the source by ``key`` and insert the records not already in the table.

        Records with the same key must be exact duplicates, so they share a partition and only
        keys in the source's partitions are read. No existing file is rewritten. The merge is
        idempotent: rerunning it, even after a failure, inserts only the missing records.
        """
        bounds_df = source_df.groupBy(*self.partition_keys).agg(
            F.min(key).alias("_lowest"), F.max(key).alias("_highest")
        )
        key_ranges = (
            bounds_df.select(self._label(), "_lowest", "_highest").dropna().collect()
        )
        if not key_ranges:
            return
        labels, min_keys, max_keys = zip(*key_ranges)
        if self.partition_keys:
            # Register partitions first so the scan includes files left by a partial write.
            self._alter("ADD IF NOT EXISTS", " ", sorted(set(labels)))
        in_range = self._label().isin(*labels) & F.col(key).between(
            min(min_keys), max(max_keys)
        )
        target_df = self.scan(in_range)
        partition_keys = self.partition_keys
        dedup_keys = list(dict.fromkeys([*partition_keys, key]))
        existing_keys_df = target_df.select(
            *dedup_keys, F.lit(False).alias("_delivered")
        )
        incoming_df = source_df.select(
            *target_df.columns, F.lit(True).alias("_delivered")
        )
        union_df = incoming_df.unionByName(existing_keys_df, allowMissingColumns=True)
        if (
            partition_keys
            and not self.buckets
            and _can_range_partition(union_df, partition_keys, key)
        ):
            # One shuffle co-locates duplicates with existing keys and clusters rows by partition.
            deduped_df = _deduplicate(
                union_df.repartitionByRange(*dedup_keys), dedup_keys, "_delivered"
            )
            self._insert(deduped_df.filter("_delivered"), balance=False)
        else:
            deduped_source_df = _deduplicate(source_df, [key], key)
            self._insert(
                deduped_source_df.join(target_df.select(key), key, "left_anti")
            )
