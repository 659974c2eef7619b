"""Lightweight file operations on any file system that Spark can write to.

Previous output is never deleted. New output is staged next to its final path and renamed into place when complete;
the output it replaces is backed up under `_replaced`, which Spark's readers skip.

Replacement is atomic where the file system can swap two paths. Otherwise, staged output first moves to
`_incoming`. If a crash then leaves the final path missing, the next caller to open it completes the move.
"""

from __future__ import annotations

import ctypes
import json
import os
import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

INCOMING = "_incoming"
REPLACED = "_replaced"
RETIRED = "_retired"
# Arguments for the Linux renameat2 system call.
AT_FDCWD, RENAME_EXCHANGE = -100, 2


def _exchange(one: str, other: str) -> bool:
    """Atomically swap two locally mounted files or directories, and return whether the swap succeeded."""
    rename = (
        getattr(ctypes.CDLL(None), "renameat2", None)
        if sys.platform == "linux"
        else None
    )
    return (
        bool(rename)
        and rename(
            AT_FDCWD, os.fsencode(one), AT_FDCWD, os.fsencode(other), RENAME_EXCHANGE
        )
        == 0
    )


def _try_atomic_replace(staging_path: str, path: str, kept: str) -> bool:
    """Atomically replace a locally mounted path, or return False if the file system does not support it.

    The new output passes through the backup path `kept`, so the old output ends up there and never in a staging
    directory that gets deleted.
    """
    os.makedirs(kept)
    if not _exchange(staging_path, kept):
        os.rmdir(kept)
        return False
    with suppress(FileNotFoundError):
        # Move the old checksum file too, or Hadoop would verify the new file against it.
        os.rename(
            *("{}/.{}.crc".format(*posixpath.split(file)) for file in (path, kept))
        )
    if not _exchange(kept, path):
        raise OSError(f"cannot replace {path}")
    return True


def _sibling_path(path: str, folder: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, folder, name)


def _backup_path(path: str, folder: str = REPLACED) -> str:
    return f"{_sibling_path(path, folder)}.{uuid.uuid4().hex}"


class Storage:
    """A wrapper around the session's Hadoop file systems, addressed by path or URI."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        fs, hadoop_path = self.locate(path)
        return urlsplit(fs.makeQualified(hadoop_path).toUri().toString()).geturl()

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if the path is in remote storage."""
        parsed_uri = urlsplit(self.uri(path))
        return unquote(parsed_uri.path) if parsed_uri.scheme == "file" else None

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """List the sorted entry names of a small directory, such as one of dates or versions.

        A missing directory gives an empty list. Entries whose replacement was interrupted are recovered.
        """
        names = set(self._names(folder))
        pending = self._names(f"{folder}/{INCOMING}") if INCOMING in names else []
        return sorted(
            names.union(name for name in pending if self.recover(f"{folder}/{name}"))
        )

    def _names(self, folder: str) -> list[str]:
        fs, hadoop_path = self.locate(folder)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self.locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        fs, target = self.locate(destination)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(self._path(path), target):
            raise OSError(f"cannot move {path} to {destination}")

    def _abandon_incoming(self, path: str) -> None:
        """Archive stale output from a run that failed before modifying `path`, so that it is never recovered."""
        if self.exists(incoming := _sibling_path(path, INCOMING)):
            self.move(incoming, _backup_path(path))

    def retire(self, path: str) -> None:
        """Soft-delete a path, if it exists, by moving it to the sibling `_retired` directory."""
        if self.recover(path):
            self._abandon_incoming(path)
            self.move(path, _backup_path(path, RETIRED))

    def recover(self, path: str) -> bool:
        """Complete any replacement of `path` or a parent that left it missing, and return whether it now exists.

        This performs the same rename that the writer would do next, so it is safe while the writer is still running.
        """
        if self.exists(path):
            return True
        parent = self._path(path).getParent()
        incoming = _sibling_path(path, INCOMING)
        if (
            parent is not None
            and self.recover(parent.toString() or ".")
            and self.exists(incoming)
        ):
            try:
                self.move(incoming, path)
            except Exception:
                if not self.exists(path):
                    raise
        return self.exists(path)

    def promote(self, staging_path: str, path: str) -> None:
        """Commit staged output to its final path, backing up any previous output under `_replaced`."""
        if not self.recover(path):
            self.move(staging_path, path)
            return
        self._abandon_incoming(path)
        local_path = self.mounted(path)
        if local_path and _try_atomic_replace(
            self.mounted(staging_path), local_path, _backup_path(local_path)
        ):
            return
        self.move(staging_path, _sibling_path(path, INCOMING))
        self.move(path, _backup_path(path))
        self.recover(path)

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory under `parent`, and delete it on exit."""
        temp_dir = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self.locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def staged(self, path: str) -> Iterator[str]:
        """Yield a staging path that is committed to `path` if the block succeeds. Otherwise `path` is untouched."""
        with self.own_folder(
            posixpath.dirname(path.rstrip("/")), "_staging"
        ) as staging_dir:
            yield f"{staging_dir}/output"
            self.promote(f"{staging_dir}/output", path)

    def write_record(self, path: str, record: dict) -> None:
        """Write a small JSON document atomically."""
        with self.staged(path) as staging_path:
            fs, hadoop_path = self.locate(staging_path)
            stream = fs.create(hadoop_path, False)
            try:
                stream.write(json.dumps(record).encode())
            finally:
                stream.close()

    def read_record(self, path: str) -> dict:
        """Read a JSON document written by `write_record`."""
        self.recover(path)
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
