"""The warehouse's commit log, which records the finished steps and the folders that make up each table."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from threading import Lock

from portledger.sources.files import Folder

# Some file systems let a rename overwrite an existing file, so serialize writes within the process.
_WRITE_LOCK = Lock()


@dataclass
class JournalEntry:
    """A snapshot of the state after a step. Folders are relative to the warehouse root, or full URIs if external."""

    number: int = 0
    finished: list[str] = field(default_factory=list)
    tables: dict[str, list[str]] = field(default_factory=dict)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


class Journal:
    """A folder of immutable, sequentially numbered entries. The latest entry defines the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._seen = max(
            (int(name.removesuffix(".json")) for name in folder.names()), default=0
        )

    def latest(self) -> JournalEntry:
        version = self._seen
        while self._folder.holds(_file_name(version + 1)):
            version += 1
        self._seen = version
        return (
            JournalEntry(**json.loads(self._folder.read_text(_file_name(version))))
            if version
            else JournalEntry()
        )

    def add(self, update_fn: Callable[[JournalEntry], None]) -> None:
        """Apply ``update_fn`` to the latest entry and commit it as a new one. Retry if another writer commits first."""
        with _WRITE_LOCK:
            while True:
                entry = self.latest()
                update_fn(entry)
                entry.number += 1
                try:
                    return self._folder.publish_text(
                        _file_name(entry.number), json.dumps(asdict(entry))
                    )
                except FileExistsError:
                    continue

    def superseded(self) -> list[str]:
        """Return the paths of all entries except the latest."""
        return [f"{self._folder.path}/{name}" for name in self._folder.names()[:-1]]
