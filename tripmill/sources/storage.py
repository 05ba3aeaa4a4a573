"""File-level operations on shared storage that Spark's readers and writers don't cover, such as listing and copying.

Locations use Spark's unescaped URI format, for example ``s3a://bucket/a b.parquet``.
"""

import hashlib
import json
import os
import re
import uuid
from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 8 << 20

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    uri_match = _URI_PATTERN.fullmatch(location)
    scheme, authority, path = (
        uri_match.groups("") if uri_match else ("file", "", os.path.abspath(location))
    )
    if scheme == "file":
        return LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = FileSystem.from_uri(root)
    filesystem, prefix = _filesystem_cache[root]
    return filesystem, prefix.rstrip("/") + path


def list_directory(directory: str) -> list[FileInfo]:
    """List a directory non-recursively, including hidden and empty files. A missing directory is treated as empty."""
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.get_file_info(FileSelector(path, allow_not_found=True))


def exists(location: str) -> bool:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).type != FileType.NotFound


def size(location: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).size


def get_file_version(location: str) -> str:
    """Return a version string that changes on every write, built from the file's location, size and mtime."""
    filesystem, path = _resolve_filesystem(location)
    info = filesystem.get_file_info(path)
    return f"{location} {info.size} {info.mtime_ns}"


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_chunks(location: str) -> Iterator[bytes]:
    with open_file(location) as source:
        while remaining := source.size() - source.tell():
            yield source.read(min(remaining, _CHUNK_BYTES))


def sha256(location: str) -> str:
    digest = hashlib.sha256()
    for chunk in read_chunks(location):
        digest.update(chunk)
    return digest.hexdigest()


def write(location: str, content: Iterable[bytes]) -> str:
    """Write a file and return its SHA-256. A temp file is renamed on completion, so task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        for chunk in content:
            digest.update(chunk)
            sink.write(chunk)
    filesystem.move(temp_path, path)
    return digest.hexdigest()


def read_json(location: str):
    return json.loads(b"".join(read_chunks(location)))


def write_json(location: str, value) -> None:
    write(location, [json.dumps(value).encode()])


@dataclass(frozen=True)
class Journal:
    """An append-only log of small, immutable JSON records in a directory, numbered from 1. Assumes a single writer."""

    folder: str

    def last_number(self) -> int:
        """Return the last record number. Numbers are contiguous, so exponential search avoids listing all records."""
        upper = 1
        while exists(self._location(upper)):
            upper *= 2
        return (
            bisect(
                range(upper),
                False,
                upper // 2 + 1,
                key=lambda number: not exists(self._location(number)),
            )
            - 1
        )

    def read(self, number: int) -> dict:
        return read_json(self._location(number))

    def last(self) -> dict | None:
        number = self.last_number()
        return self.read(number) if number else None

    def write(self, number: int, record: dict) -> None:
        if size(self._location(number)) is not None:
            raise FileExistsError(
                f"Another writer has added record {number} to {self.folder}"
            )
        write_json(self._location(number), record)

    def append(self, record: dict) -> None:
        self.write(self.last_number() + 1, record)

    def _location(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
