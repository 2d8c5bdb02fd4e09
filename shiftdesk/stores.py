"""File system access for Python tasks: directory listing, range reads and atomic writes.

Spark's built-in file sources skip hidden and empty files, reject names with a colon, and cannot read files over 2 GiB.
A store has none of these limits. Names are relative to its root and are bytes, since they may not be valid text.
"""

from __future__ import annotations

import errno
import io
import os
import re
import stat
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSelector, FileSystem, S3FileSystem

from shiftdesk.files import HadoopDirectory
from shiftdesk.session import register_pickle_by_value

# Minimum size of a range read, so that a parser's many small reads are coalesced into few requests.
RANGE_READ_BYTES = 256 << 10
# Names are listed in bulk, but each size needs its own stat call. This caps the stat calls per directory listing.
MAX_STATS_PER_FOLDER = 10_000

# URI schemes supported by both Hadoop and Arrow, and Hadoop's S3 schemes.
_SHARED_SCHEMES = ("file", "hdfs", "viewfs", "gs", "abfs", "abfss")
_S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps Arrow S3 options to the equivalent Hadoop configuration keys.
_S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}
_TEMP_FILE_PATTERN = re.compile(rb"(.*/)?_draft-[0-9a-f]{32}", re.DOTALL)
# Error codes for an unresolvable path or denied access. Any other code is treated as a storage failure.
_INACCESSIBLE_ERRNOS = (
    errno.ENOENT,
    errno.ENOTDIR,
    errno.ELOOP,
    errno.ENAMETOOLONG,
    errno.EACCES,
    errno.EPERM,
)

# (name, size, mtime in nanoseconds). Size and mtime are None for entries that still need to be listed.
Entry = tuple[bytes, int | None, int | None]
# Positional read function, called with (number of bytes, offset).
ReadAt = Callable[[int, int], bytes]


class StoreError(RuntimeError):
    """A storage failure unrelated to the file's contents. It should fail the task so that Spark retries it."""


@dataclass(frozen=True)
class Store:
    """A directory on any Arrow-supported file system. Connects lazily, in the task that first uses it."""

    connect: Callable[[], tuple[FileSystem, str]]

    def entries(self, folder: bytes) -> Iterator[Entry]:
        """List a subdirectory non-recursively, excluding temporary files written by `save`.

        An entry without a size can be listed in turn by any task. It is a subdirectory, or a file that yields itself.
        """
        return (
            entry
            for entry in self._entries(folder)
            if not _TEMP_FILE_PATTERN.fullmatch(entry[0])
        )

    @contextmanager
    def open(self, name: bytes) -> Iterator[io.BufferedReader]:
        """Open a seekable file backed by range reads. `FileNotFoundError` and `PermissionError` propagate as is."""
        with self._ranges(name) as (read_at, size):
            yield io.BufferedReader(_RangedFile(read_at, size), RANGE_READ_BYTES)

    def has(self, name: str) -> bool:
        """Return whether a file exists."""
        fs, root = self._connection
        return fs.get_file_info(f"{root}/{name}").is_file

    def save(self, name: str, parts: Iterable[bytes]) -> None:
        """Write to a temporary file and rename it, so a failed task never leaves a partial file under `name`."""
        fs, root = self._connection
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for part in parts:
                stream.write(part)
        fs.move(temp_path, f"{root}/{name}")

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        fs, root = self.connect()
        return fs, root.rstrip("/")

    def _entries(self, folder: bytes) -> Iterator[Entry]:
        fs, root = self._connection
        for info in fs.get_file_info(
            FileSelector(f"{root}/{folder.decode()}".rstrip("/"))
        ):
            name = info.path.removeprefix(root).lstrip("/").encode()
            yield (
                (name, info.size, info.mtime_ns or 0)
                if info.is_file
                else (name, None, None)
            )

    @contextmanager
    def _ranges(self, name: bytes) -> Iterator[tuple[ReadAt, int]]:
        with _wrap_store_errors():
            fs, root = self._connection
        with _wrap_store_errors(unless=(FileNotFoundError, PermissionError)):
            file = fs.open_input_file(f"{root}/{name.decode()}")
        with file:
            yield file.read_at, file.size()


@dataclass(frozen=True)
class MountedStore(Store):
    """A directory on a file system mounted on every node, which may contain symlinks, pipes and unreadable directories.

    Broken symlinks and unreadable directories are reported as empty files. Symlinks to an ancestor are skipped.
    """

    sized_per_folder: int = MAX_STATS_PER_FOLDER

    def _entries(self, folder: bytes) -> Iterator[Entry]:
        if folder and (file_entry := self._entry(folder))[1] is not None:
            yield file_entry
            return
        if folder and _is_symlink_cycle(self._path(folder)):
            return
        try:
            dir_entries = os.scandir(self._path(folder))
        except (FileNotFoundError, PermissionError):
            if not folder:
                raise
            yield folder, 0, 0
            return
        with dir_entries:
            for index, entry in enumerate(dir_entries):
                name = os.path.join(folder, entry.name)
                yield (
                    self._entry(name)
                    if index < self.sized_per_folder
                    else (name, None, None)
                )

    def _entry(self, name: bytes) -> Entry:
        try:
            status = os.stat(self._path(name))
        except OSError as error:
            if error.errno not in _INACCESSIBLE_ERRNOS:
                raise StoreError(str(error)) from error
            return name, 0, 0
        return (
            (name, None, None)
            if stat.S_ISDIR(status.st_mode)
            else (name, status.st_size, status.st_mtime_ns)
        )

    @contextmanager
    def _ranges(self, name: bytes) -> Iterator[tuple[ReadAt, int]]:
        with _wrap_store_errors(unless=(FileNotFoundError, PermissionError)):
            file = open(self._path(name), "rb", buffering=0)
        with file:
            yield partial(os.pread, file.fileno()), os.fstat(file.fileno()).st_size

    def _path(self, name: bytes) -> bytes:
        return os.path.join(self._connection[1].encode(), name)


def store_of(folder: HadoopDirectory) -> Store:
    """Create the store that tasks use to access a directory. Fails fast if the URI scheme is unsupported."""
    register_pickle_by_value(__name__)
    store_class = MountedStore if urlsplit(folder.uri).scheme == "file" else Store
    return store_class(make_filesystem_factory(folder.uri, folder.setting))


def make_filesystem_factory(
    uri: str, get_hadoop_conf: Callable[[str], str | None]
) -> Callable[[], tuple[FileSystem, str]]:
    """Return a factory that tasks call to get the Arrow file system and root path for a Hadoop URI.

    S3 uses the session's credentials and endpoint, if set. Other file systems use the executor host's credentials.
    """
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme in _S3_SCHEMES:
        options = {
            option: value
            for option, conf_key in _S3_OPTIONS.items()
            if (value := get_hadoop_conf(conf_key))
        }
        return lambda: (
            S3FileSystem(**options),
            parsed_uri.netloc + unquote(parsed_uri.path),
        )
    if parsed_uri.scheme not in _SHARED_SCHEMES:
        raise ValueError(
            f"Tasks can connect to {', '.join(_SHARED_SCHEMES + _S3_SCHEMES)}, not to {parsed_uri.scheme}."
        )
    return lambda: FileSystem.from_uri(uri)


class _RangedFile(io.RawIOBase):
    """Tracks the position locally, so an invalid offset in a corrupt file is never mistaken for a storage failure."""

    def __init__(self, read_at: ReadAt, size: int):
        self._read_at = read_at
        self._size = size
        self._position = 0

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
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        with _wrap_store_errors():
            content = self._read_at(num_bytes, self._position) if num_bytes > 0 else b""
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


@contextmanager
def _wrap_store_errors(unless: tuple[type[OSError], ...] = ()) -> Iterator[None]:
    try:
        yield
    except unless:
        raise
    except OSError as error:
        raise StoreError(str(error)) from error


def _is_symlink_cycle(path: bytes) -> bool:
    return os.path.islink(path) and any(
        map(partial(os.path.samefile, path), Path(os.fsdecode(path)).parents)
    )
