"""Streams that tasks open themselves, on any file system that Arrow reaches: local, HDFS, S3, GCS or Azure."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem

# Hadoop's names for the stores that Arrow calls otherwise.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(uri: str) -> pa.NativeFile:
    """The bytes of a file as they are stored."""
    system, path = _resolve_uri(uri)
    return system.open_input_stream(path, compression=None)


@contextmanager
def finished_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a hidden draft that takes its name once it is complete.

    A failed task thus leaves nothing that a reader sees, and a repeated one leaves one file.
    """
    system, path = _resolve_uri(uri)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, host, path, _, _ = urlsplit(uri)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path, '/%')}"
    )
