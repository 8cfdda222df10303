"""Byte-level access to shared storage from Python workers, for formats that Spark cannot write natively."""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """Return the local path for a URI on a mounted file system, or None for remote storage."""
    match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri)
    return match and match[1]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create(uri: str) -> pa.NativeFile:
    """Open a new file as an uncompressed binary output stream."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def write_atomic(uri: str, content: bytes | pa.Buffer) -> None:
    """Write a file atomically, so that multiple attempts of a task can safely write the same path."""
    suffix = f".draft-{uuid.uuid4().hex}"
    with create(uri + suffix) as temp_file:
        temp_file.write(content)
    filesystem, path = _resolve_filesystem(uri)
    filesystem.move(path + suffix, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
