"""Look up Hadoop compression codecs by name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Codec(NamedTuple):
    """A codec's ``compression`` option for Spark writers and its file extension."""

    option: str
    extension: str


def find_codec(spark: SparkSession, compression: bool | str) -> Codec:
    """Resolve an installed codec by alias or class name; True or an empty string selects gzip."""
    name = {False: "none", True: "gzip", "": "gzip"}.get(compression, compression)
    if name == "none":
        return Codec(name, "")
    factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = factory(spark._jsc.hadoopConfiguration()).getCodecByName(name)
    # Hadoop registers Zstandard even when the required native library is missing.
    if codec is None or (
        codec.getDefaultExtension() == ".zst" and not codec.isNativeCodeLoaded()
    ):
        raise ValueError(
            f"Unknown codec {name!r}; try gzip, bzip2, deflate, lz4 or snappy"
        )
    return Codec(codec.getClass().getName(), codec.getDefaultExtension())
