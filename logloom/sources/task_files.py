"""Direct file I/O from tasks, for formats that have no Spark connector.

Uses Arrow's file systems: a mounted disk, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import mmap
import shutil
import tempfile
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_GZIP_FORMAT = zlib.MAX_WBITS | 16


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path (with a scheme, unescaped) to an Arrow file system and path."""
    scheme, _, location = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _locate(path)
    return file_system.open_input_file(fs_path)


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a file. A remote file is first copied to an anonymous temporary file."""
    file_system, fs_path = _locate(path)
    if isinstance(file_system, fs.LocalFileSystem):
        with pa.memory_map(fs_path) as mapped_file:
            return mapped_file.read_buffer()
    with file_system.open_input_file(
        fs_path
    ) as source, tempfile.TemporaryFile() as temp_file:
        shutil.copyfileobj(source, temp_file, 8 << 20)
        temp_file.flush()
        return pa.py_buffer(mmap.mmap(temp_file.fileno(), 0, access=mmap.ACCESS_READ))


def read_parquet(path: str) -> pa.Table:
    """Read an entire Parquet table written by Spark into an Arrow table."""
    file_system, fs_path = _locate(path)
    return parquet.read_table(fs_path, filesystem=file_system)


@contextmanager
def publish_file(folder_path: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``name`` once it is complete.

    A task that fails midway leaves at most a hidden temporary file, and a task that runs twice
    overwrites its own output.
    """
    file_system, fs_path = _locate(folder_path)
    file_system.create_dir(fs_path)
    temp_path = f"{fs_path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{fs_path}/{name}")


def write_chunks(chunks: Iterable[pa.Buffer], path: str, *, gzip: bool) -> None:
    """Publish all chunks as a single file, optionally gzip-compressed."""
    folder_path, _, name = path.rpartition("/")
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT) if gzip else None
    with publish_file(folder_path, name) as stream:
        for chunk in chunks:
            stream.write(compressor.compress(chunk) if compressor else chunk)
        if compressor:
            stream.write(compressor.flush())


def concatenate_files(pieces: Sequence[str], path: str) -> None:
    """Stream part files into one file. A single part is moved, unless a prior attempt moved it."""
    folder_path, _, name = path.rpartition("/")
    if len(pieces) != 1:
        with publish_file(folder_path, name) as output_stream:
            for part_path in pieces:
                with open_file(part_path) as source:
                    shutil.copyfileobj(source, output_stream, 8 << 20)
        return
    (file_system, fs_folder_path), (_, part_path) = _locate(folder_path), _locate(
        pieces[0]
    )
    source, target = file_system.get_file_info([part_path, f"{fs_folder_path}/{name}"])
    if source.is_file or not target.is_file:
        file_system.create_dir(fs_folder_path)
        file_system.move(source.path, target.path)
