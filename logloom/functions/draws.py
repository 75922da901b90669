"""Deterministic random sampling based only on a seed and a row key.

``rand()`` varies with partitioning and task retries. These functions use hashes instead, so a row
gets the same values on any cluster, in any batch and after any failure.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def row_seed(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` into a 64-bit per-row seed."""
    return F.xxhash64(F.lit(seed), *keys)


def derive_seed(seed: Column, salt: Column | str | int) -> Column:
    """Derive a seed that is statistically independent of ``seed`` and of those for other salts."""
    return F.xxhash64(
        seed, F.lit(zlib.crc32(salt.encode()) if isinstance(salt, str) else salt)
    )


def uniform_index(seed: Column, count: Column | int) -> Column:
    """Sample an integer in ``[0, count)``. For counts near 2**64, use ``wide_uniform_index``."""
    return F.pmod(seed, count)


def wide_uniform_index(seed: Column, count: Column) -> Column:
    """Sample an integer in ``[0, count)`` for counts of up to 19 digits.

    A single hash has noticeable modulo bias over such a large range. Summing three independent
    samples modulo ``count`` reduces the bias to about 1 in 10,000.
    """
    return F.pmod(
        sum(uniform_index(derive_seed(seed, salt), count) for salt in range(3)), count
    )


def uniform_fraction(seed: Column) -> Column:
    """Sample a double in ``[0, 1)``."""
    return F.shiftrightunsigned(seed, 11) / float(1 << 53)


def one_of(seed: Column, choices: Column) -> Column:
    """Return a random element of a non-empty array."""
    return F.get(choices, uniform_index(seed, F.size(choices)).cast("int"))
