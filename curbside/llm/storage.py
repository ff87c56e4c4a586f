"""Binary files that tasks read and write themselves, on any file system that PyArrow opens."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a hidden draft and then give it its name, so a lost task leaves no partial file."""
    file_system, path = fs.FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(draft, compression=None) as stream:
        yield stream
    file_system.move(draft, path)
