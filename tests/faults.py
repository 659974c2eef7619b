"""Helpers to inject a crash between file renames and to simulate remote storage with a local directory."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strainloom.sources import storage


class SimulatedCrash(BaseException):
    """Simulated process termination, after which no further renames happen."""


@contextmanager
def stopping(monkeypatch: pytest.MonkeyPatch, after: int) -> Iterator[None]:
    """Allow the first `after` renames, then raise `SimulatedCrash` on every subsequent one."""
    call_counter = itertools.count()

    def inject_crash(rename: Callable) -> Callable:
        def wrapper(*args):
            if next(call_counter) >= after:
                raise SimulatedCrash
            return rename(*args)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(storage.Storage, "move", inject_crash(storage.Storage.move))
        patch.setattr(storage, "_exchange", inject_crash(storage._exchange))
        yield


def to_remote_uri(spark: SparkSession, directory: Path) -> str:
    """Mount the directory in ViewFs and return a URI that only the Hadoop FileSystem API can open."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", directory.as_uri()
    )
    return f"viewfs://{mount_table}/store"
