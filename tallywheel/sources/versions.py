"""Versioned folders with atomic commits.

Plain Parquet and CSV folders have no transactions: an interrupted overwrite loses the old table too. This library
therefore sends every write to a new numbered folder, which becomes visible only once it contains a commit marker.
An interrupted run leaves an uncommitted folder that readers skip. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from tallywheel.sources.files import Files

COMMIT_MARKER = "_COMMIT.json"
VERSION_FOLDER_PATTERN = re.compile(r"v(\d{6,})")


@dataclass(frozen=True)
class Version:
    """A numbered version folder and its commit metadata (``facts``)."""

    number: int
    path: str
    facts: dict[str, Any] = field(default_factory=dict)


class Versions:
    """Manages the versions under one path. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._files = Files(spark, root)

    def path_of(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"

    def begin(self) -> Version:
        """Return the next unused version, for the caller to write to and then commit."""
        return self.begin_many(1)[0]

    def begin_many(self, count: int) -> list[Version]:
        """Return the next ``count`` unused versions, for a single writer to populate concurrently."""
        next_number = max(self.numbers(), default=0) + 1
        return [
            Version(number, self.path_of(number))
            for number in range(next_number, next_number + count)
        ]

    def commit(self, draft: Version, **facts: Any) -> Version:
        """Make a draft version visible by writing its commit marker, with ``facts`` as metadata."""
        self._files.create_json(f"{draft.path}/{COMMIT_MARKER}", facts)
        return replace(draft, facts=facts)

    def get(self, number: int) -> Version | None:
        """Return the given version, or ``None`` if it is not committed."""
        path = self.path_of(number)
        marker = f"{path}/{COMMIT_MARKER}"
        return (
            Version(number, path, self._files.read_json(marker))
            if self._files.exists(marker)
            else None
        )

    def history(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(None, map(self.get, reversed(self.numbers())))

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def numbers(self) -> list[int]:
        """Return all version numbers, committed or not, in ascending order."""
        return sorted(
            int(match[1])
            for match in map(
                VERSION_FOLDER_PATTERN.fullmatch, self._files.names(self.root)
            )
            if match
        )
