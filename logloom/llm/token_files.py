"""Binary storage for a tokenized corpus, with random access to individual tokens.

The file layout is little-endian: eight magic bytes, the document count as u64, a document table
(see ``_DOCUMENT_DTYPE``), and all token ids as directly addressable codes. The Parquet table
``_manifest`` in the same folder is written last and records each file's offset in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm import addressable_codes
from logloom.llm.documents import KEY_COLUMNS, document_id, document_key, document_text
from logloom.llm.tasks import (
    Columns,
    sizes_to_offsets,
    slice_by_size,
    map_batches,
    map_rows,
)
from logloom.llm.tokens import DocumentEncoder
from logloom.scratch import workspace
from logloom.session import get_task_count
from logloom.sources.filesystem import Folder
from logloom.sources.task_files import open_file, publish_file

_MAGIC = b"TOKDAC01"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("lacks_id", "?")])
_MANIFEST = "_manifest"
_TOKENS_PER_BATCH = 1 << 19


class TokenFile:
    """Token file reader. Use ``tokens[n]`` for one id and ``document(n)`` for a document's ids."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(16, 0)
        if not header.startswith(_MAGIC):
            raise ValueError("This is not a token file")
        table_size = int.from_bytes(header[8:], "little") * _DOCUMENT_DTYPE.itemsize
        table = np.frombuffer(source.read_at(table_size, len(header)), _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(table["doc_id"].copy(), mask=table["lacks_id"].copy())
        self.bounds = sizes_to_offsets(table["n_tokens"])
        self.tokens = addressable_codes.CodeReader(
            source.read_at, len(header) + table_size
        )

    def document(self, index: int) -> np.ndarray:
        return self.tokens.values(int(self.bounds[index]), int(self.bounds[index + 1]))

    def stretches(self) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
        """Yield all documents in batches of (doc ids, token offsets in the file, token ids)."""
        for doc_slice in slice_by_size(np.diff(self.bounds), _TOKENS_PER_BATCH):
            starts = self.bounds[doc_slice]
            ids = self.tokens.values(int(starts[0]), int(self.bounds[doc_slice.stop]))
            yield self.doc_ids[doc_slice], starts, np.split(ids, starts[1:] - starts[0])


@contextmanager
def open_token_file(path: str) -> Iterator[TokenFile]:
    with open_file(path) as source:
        yield TokenFile(source)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` encoded as little-endian unsigned 32-bit integers."""
    return crc32(np.ascontiguousarray(ids, "<u4"))


def _iter_file_contents(
    encoded_batches: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    file_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each file's document table and ids, rolling over once ``file_tokens`` is reached."""
    tables, id_chunks = [], []
    for batch, ids, offsets in encoded_batches:
        doc_ids = batch["doc_id"]
        fields = [doc_ids.fill_null(0), np.diff(offsets), doc_ids.is_null()]
        table = np.rec.fromarrays(list(map(np.asarray, fields)), _DOCUMENT_DTYPE)
        for doc_slice in slice_by_size(table["n_tokens"], file_tokens):
            tables.append(table[doc_slice])
            id_chunks.append(ids[offsets[doc_slice.start] : offsets[doc_slice.stop]])
            if sum(map(len, id_chunks)) >= file_tokens:
                yield np.concatenate(tables), np.concatenate(id_chunks)
                tables, id_chunks = [], []
    if tables:
        yield np.concatenate(tables), np.concatenate(id_chunks)


def _write_files(
    sorted_df: DataFrame, folder: str, encoder: DocumentEncoder, file_tokens: int
) -> DataFrame:
    """Write token files and return one row per file, with ``start`` relative to its partition."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for file_index, (table, ids) in enumerate(
            _iter_file_contents(encoder.encode(batches), file_tokens)
        ):
            file_name = f"part-{partition_id:06d}-{file_index:05d}.dac"
            with publish_file(folder, file_name) as stream:
                stream.write(
                    _MAGIC + len(table).to_bytes(8, "little") + table.tobytes()
                )
                stream.writelines(addressable_codes.encode(ids))
            yield [partition_id], [file_name], [start], [len(table)], [len(ids)]
            start += len(ids)

    schema = "part int, name string, start bigint, n_documents bigint, n_tokens bigint"
    return map_batches(sorted_df, write_partition, schema)


class TokenStore:
    """A folder of token files that stores a corpus in ascending ``doc_id`` order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs_df: DataFrame,
        encoder: DocumentEncoder,
        *,
        file_tokens: int = 1 << 22,
    ) -> None:
        """Tokenize and write every row, including duplicates. The folder must not exist yet.

        A null or empty text encodes to just the end id, and documents never span files. See
        ``logloom.llm.documents`` for the order of rows with duplicate or null ids.
        """
        if self._folder.exists():
            raise FileExistsError(self._folder.path)
        texts_df = docs_df.select(*document_key(), document_id(), document_text())
        sorted_df = texts_df.repartitionByRange(*KEY_COLUMNS).sortWithinPartitions(
            *KEY_COLUMNS
        )
        with workspace(self._spark) as scratch:
            files_df = scratch.table(
                _write_files(sorted_df, self._folder.path, encoder, file_tokens)
            )
            sizes_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
            partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col(
                "size"
            )
            offsets_df = files_df.join(
                sizes_df.select("part", partition_offset.alias("before")), "part"
            )
            global_start = (F.col("before") + F.col("start")).alias("start")
            manifest_df = offsets_df.select(
                "name", global_start, "n_documents", "n_tokens"
            )
            manifest_df.write.parquet(f"{self._folder.path}/{_MANIFEST}")

    def files(self) -> DataFrame:
        """List files as ``path, start, n_documents, n_tokens``; ``start`` is a global token offset."""
        manifest_df = self._spark.read.parquet(
            f"{self._folder.path}/{_MANIFEST}/*.parquet"
        )
        path = F.concat(F.lit(f"{self._folder.path}/"), "name").alias("path")
        return manifest_df.select(path, "start", "n_documents", "n_tokens")

    def token_at(self, position: int) -> int:
        """Return the token id at a global position in the corpus."""
        offset = position - F.col("start")
        file_row = (
            self.files().filter((offset >= 0) & (offset < F.col("n_tokens"))).first()
        )
        if file_row is None:
            raise IndexError(f"The corpus has no token {position}")
        with open_token_file(file_row.path) as file:
            return file.tokens[position - file_row.start]

    def read(self, *, with_ids: bool = True) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32`` and optionally ``ids`` per document."""

        def decode_file(path: str, file_start: int) -> Iterator[Columns]:
            with open_token_file(path) as file:
                for doc_ids, starts, ids in file.stretches():
                    token_counts, checksums = list(map(len, ids)), list(
                        map(ids_crc32, ids)
                    )
                    extra_columns = (
                        [[tokens.astype(np.int64) for tokens in ids]]
                        if with_ids
                        else []
                    )
                    yield doc_ids, starts + file_start, token_counts, checksums, *extra_columns

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        files_df = (
            self.files()
            .select("path", "start")
            .repartition(get_task_count(self._spark))
        )
        return map_rows(
            files_df,
            decode_file,
            f"{schema}, ids array<bigint>" if with_ids else schema,
        )
