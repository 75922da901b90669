"""Skew-tolerant lookup joins: broadcast for small tables, salted shuffle joins for large ones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from logloom.operators.sketches import heavy_hitters
from logloom.scratch import checkpoint, limit_partitions
from logloom.session import get_broadcast_threshold, get_task_count

# Keys with at least this fraction of the rows are always salted; keys below half of it never are.
_HOT_KEY_THRESHOLD = 0.001
_MAX_HOT_KEYS = int(2 / _HOT_KEY_THRESHOLD)
_SALTS_PER_TASK = 4
_FIELD_BYTES = 8


def row_salt(df: DataFrame) -> Column:
    """Hash each row's values and partition id, so duplicates in different partitions differ.

    The hash is independent of row order, so a retried task routes each row the same way.
    """
    hashable_cols = [name for name, data_type in df.dtypes if "map<" not in data_type]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _estimate_variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.octet_length(F.to_json(field.name)).cast("bigint") * _FIELD_BYTES
    return None


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed size in bytes, overestimating nested values."""
    variable_sizes = (_estimate_variable_bytes(field) for field in df.schema)
    fixed_size = F.lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("bigint")
    return sum(
        (F.coalesce(size, F.lit(0)) for size in variable_sizes if size is not None),
        fixed_size,
    )


def _key_hash(df: DataFrame, keys: Iterable[str]) -> Column:
    """Hash the join keys, widening integers so equal values of different types hash the same."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return F.xxhash64(
        *(F.col(key).cast("bigint") if key in integer_cols else key for key in keys)
    )


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash of each hot key, with a salt count proportional to its frequency."""
    total_salts = get_task_count(df.sparkSession) * _SALTS_PER_TASK
    salt_count = F.ceil(F.col("estimate") / F.col("total") * total_salts).alias(
        "_salt_count"
    )
    hot_keys = heavy_hitters(df, key_hash, _HOT_KEY_THRESHOLD)
    salts_per_key = hot_keys.select(F.col("item").alias("_hot"), salt_count)
    return checkpoint(limit_partitions(salts_per_key, _MAX_HOT_KEYS))


class LookupTable:
    """A keyed lookup table that chooses its join strategy by size.

    The size is estimated once. A table within the session's broadcast threshold is broadcast to
    avoid a shuffle. Otherwise lookups use a shuffle join that salts each hot key across several
    tasks and replicates only the entries for those keys. The table is read more than once,
    so checkpoint it first if it is expensive to compute.
    """

    def __init__(
        self, entries: DataFrame, join_keys: Sequence[str], *, null_safe: bool = False
    ):
        self.entries = entries
        self._keys = list(join_keys)
        self._null_safe = null_safe
        self.row_count, size_bytes = entries.agg(
            F.count("*"), F.sum(estimate_row_bytes(entries))
        ).first()
        self.fits_broadcast = (size_bytes or 0) <= get_broadcast_threshold(
            entries.sparkSession
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df``, as the left side, to the lookup entries on the join keys."""
        aliases = {key: f"_key_{key}" for key in self._keys}
        entries = self.entries.withColumnsRenamed(aliases)
        join_conditions = [
            F.equal_null(key, alias) if self._null_safe else F.col(key) == F.col(alias)
            for key, alias in aliases.items()
        ]
        if self.fits_broadcast:
            return df.join(F.broadcast(entries), join_conditions, how).drop(
                *aliases.values()
            )

        row_hash = _key_hash(df, self._keys)
        entry_hash = _key_hash(entries, aliases.values())
        hot_keys = F.broadcast(_find_hot_keys(df, row_hash))
        salt_count = F.coalesce("_salt_count", F.lit(1))
        salted_rows = df.join(hot_keys, row_hash == F.col("_hot"), "left").select(
            *df.columns, F.pmod(row_salt(df), salt_count).alias("_salt")
        )
        salted_entries = entries.join(
            hot_keys, entry_hash == F.col("_hot"), "left"
        ).select(
            *entries.columns,
            F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_copy"),
        )
        return salted_rows.join(
            salted_entries.hint("merge"),
            [*join_conditions, F.col("_salt") == F.col("_copy")],
            how,
        ).drop(*aliases.values(), "_salt", "_copy")
