"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from itertools import islice

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_THREADS = 32


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def run_in_parallel(
    operation: Callable[..., None], arguments: Iterable[Sequence]
) -> None:
    """Run file system calls concurrently in a thread pool, since they are I/O-bound."""
    args_iter = iter(arguments)
    with ThreadPoolExecutor(_THREADS) as pool:
        while batch := list(islice(args_iter, _THREADS * _THREADS)):
            list(pool.map(operation, *zip(*batch)))


class Folder:
    """A directory on HDFS, an object store or local disk. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size of a file, or the recursive size of a subdirectory, in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def row_groups(self, uri: str) -> int:
        """Return the number of row groups in the Parquet file at ``uri``."""
        path = self._new_path(self._java("java.net.URI")(uri))
        open_parquet = self._java("org.apache.parquet.hadoop.ParquetFileReader").open
        with closing(open_parquet(self._fs.getConf(), path)) as reader:
            return len(reader.getRowGroups())

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is this directory or one of its descendants."""
        return f"{Folder(self._spark, path).path}/".startswith(f"{self.path}/")

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(subdir):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subdir))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str = "") -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def can_link_files(self) -> bool:
        """Return whether files can be concatenated without copying data, as on HDFS."""
        return self._fs.hasPathCapability(self._at(""), "fs.capability.paths.concat")

    def link_files(self, part_paths: Sequence[str], name: str) -> None:
        """Concatenate sibling files under this directory, given as full paths, into ``name``."""
        part_names = [path.removeprefix(f"{self.path}/") for path in part_paths]
        if not part_names:
            self.write_text(name)
            return
        concat_target = part_names[0]
        if len(part_names) > 1:
            # Use an empty target, since not every file system preserves its content on concat.
            concat_target += ".linked"
            self.write_text(concat_target)
            source_paths = self._spark.sparkContext._gateway.new_array(
                self._new_path, len(part_names)
            )
            source_paths[:] = [self._at(part_name) for part_name in part_names]
            self._fs.concat(self._at(concat_target), source_paths)
        if "/" in name:
            self._fs.mkdirs(self._at(name).getParent())
        self.rename(concat_target, name)

    def make_temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return Folder(self._spark, f"{self.path}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.make_temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._at(""), True)
