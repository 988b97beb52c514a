"""Reading parts of a file inside a task, on any file system that Arrow can reach."""

import contextlib
import io
from collections.abc import Iterator
from urllib.parse import unquote

from pyarrow import fs

_REQUEST_BYTES = 2**18

# Connecting to an object store takes longer than reading a small archive, so a task does it once per folder tree.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StorageFailure(Exception):
    """The file system failed. This says nothing about the file's content, so the task must fail and be retried."""


def open_ranged(uri: str) -> io.BufferedReader:
    """Open ``<root>/<folder>/<name>`` such that only the byte ranges that are read get fetched."""
    return io.BufferedReader(_RangeReader(uri), _REQUEST_BYTES)


class _RangeReader(io.RawIOBase):
    def __init__(self, uri: str):
        root, folder, name = uri.rsplit("/", 2)
        self._uri, self._position = uri, 0
        with self._reporting_failure():
            if root not in _filesystem_cache:
                _filesystem_cache[root] = fs.FileSystem.from_uri(root)
            system, base = _filesystem_cache[root]
            self._file = system.open_input_file(
                f"{base}/{unquote(folder)}/{unquote(name)}"
            )
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("negative position")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        wanted = min(len(buffer), self._size - self._position)
        with self._reporting_failure():
            data = self._file.read_at(wanted, self._position) if wanted > 0 else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    @contextlib.contextmanager
    def _reporting_failure(self) -> Iterator[None]:
        try:
            yield
        except OSError as error:
            raise StorageFailure(f"cannot read {self._uri}: {error}") from error
