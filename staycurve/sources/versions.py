"""Numbered versions of a stored result. A version is visible only after it is committed."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from staycurve.sources.folders import Folder


class VersionStore:
    """Versioned storage with one folder per write attempt and a commit log in ``_commits``.

    A commit file points to the successful attempt. A job that fails midway writes no commit file,
    so readers keep seeing the previous version and the retry starts in a new folder. Nothing is
    ever modified or deleted. Concurrent writers are not supported.
    """

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._commits = root / "_commits"
        self._notes: dict[int, dict] = {}

    def __contains__(self, number: int) -> bool:
        return number in self._notes or (self._commits / f"{number}.json").exists()

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(int(name.removesuffix(".json")) for name in self._commits.names())

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        return max(self.committed(), default=-1) + 1

    @contextmanager
    def attempt(self, number: int) -> Iterator[tuple[Folder, dict]]:
        """Yield a new folder and a metadata dict to populate, and commit both on success."""
        metadata = {"folder": f"version={number}/attempt={uuid.uuid4().hex}"}
        yield self._root / metadata["folder"], metadata
        self.commit(number, metadata)

    def commit(self, number: int, metadata: dict) -> None:
        """Make a version visible by writing ``metadata`` to its commit file."""
        self._commits.publish_text(f"{number}.json", json.dumps(metadata))

    def note(self, number: int) -> dict:
        """Return a version's commit metadata."""
        if number not in self._notes:
            self._notes[number] = json.loads(self._commits.read_text(f"{number}.json"))
        return self._notes[number]

    def folder(self, number: int) -> Folder:
        """Return the data folder of a committed version."""
        return self._root / self.note(number)["folder"]
