"""Atomic output: each run writes a new version of a directory, then commits it.

    ROOT/version=7/attempt=1f0c9a2b/...    the run's data files
    ROOT/_commits/7/1f0c9a2b.LABEL         an empty commit marker, created last

Readers see committed versions only. If a run fails midway, the previous version stays current
and the next run starts a new attempt. Nothing is renamed, overwritten or deleted, so commits are
also atomic on object stores. Each directory supports one writer at a time.

Versions are immutable and numbered consecutively, so they can be looked up by number without
ever listing the full history.
"""

import logging
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from basinscope.sources.folders import create_empty_file, list_names

logger = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed version: its number, data directory and writer-supplied label."""

    number: int
    path: str
    label: str


class VersionedFolder:
    """An output directory whose contents are replaced or appended to atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._seen: dict[int, Version] = {}
        self._newest = 0

    def version(self, number: int) -> Version | None:
        """Return the version with this number, or None if it is not committed."""
        if number not in self._seen and (
            markers := list_names(self.spark, f"{self.root}/_commits/{number}")
        ):
            attempt_id, _, label = min(markers).partition(".")
            self._seen[number] = Version(
                number, self._path(number, attempt_id), unquote(label)
            )
        return self._seen.get(number)

    def newest_number(self) -> int:
        """Return the latest version number, or 0 if none. Uses exponential search from the last known version."""
        step = 1
        while self.version(self._newest + step):
            self._newest, step = self._newest + step, 2 * step
        search_range = range(self._newest + 1, self._newest + step)
        self._newest += bisect_left(
            search_range, True, key=lambda number: self.version(number) is None
        )
        return self._newest

    def newest_first(self) -> Iterator[Version]:
        """Iterate lazily over the committed versions, newest first."""
        return map(self.version, range(self.newest_number(), 0, -1))

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if latest_version := next(self.newest_first(), None):
            return latest_version.path
        raise FileNotFoundError(f"Nothing has been published in {self.root}")

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error."""
        number = self.newest_number() + 1
        attempt_id = uuid4().hex[:12]
        yield self._path(number, attempt_id)
        if self.version(number):
            raise RuntimeError(
                f"Another run has published in {self.root} meanwhile; this one is not committed"
            )
        create_empty_file(
            self.spark,
            f"{self.root}/_commits/{number}/{attempt_id}.{quote(label, safe='')}",
        )
        logger.info("Committed version %d (%s) of %s", number, label, self.root)

    def _path(self, number: int, attempt_id: str) -> str:
        return f"{self.root}/version={number}/attempt={attempt_id}"
