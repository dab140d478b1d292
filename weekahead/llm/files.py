"""Files that tasks write and read themselves, on any file system that PyArrow can reach."""

import os

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or a local path, and the name within it."""
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def create_file(path: str) -> pa.NativeFile:
    """A new file, with the folders above it. Bytes are stored as written, whatever the name's ending."""
    files, name = resolve_filesystem(path)
    files.create_dir(name.rpartition("/")[0])
    return files.open_output_stream(name, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    """The file for reading at any offset."""
    files, name = resolve_filesystem(path)
    return files.open_input_file(name)
