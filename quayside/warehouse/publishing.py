"""Atomic commit protocol for Spark writes. A table directory contains::

    data/[<day column>=<day>/]write_id=<id>/   current data, as plain partitioned Parquet
    drafts/                                    uncommitted writes
    superseded/                                replaced data written by an earlier process

A write is committed once a small commit file lists the directories to add and replace. If the process crashes while
moving them, the next one to open the table rolls the commit forward. Applying a commit never reads older commits.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from threading import RLock
from uuid import uuid4

from quayside.warehouse.folder import Folder

DATA = "data"
DRAFTS = "drafts"
SUPERSEDED = "superseded"
WRITE_ID = "write_id"

_PENDING = "_pending.json"
_LATEST = "_latest"
_LABELS = "_labels"
_MOVE_LOCKS: dict[str, RLock] = defaultdict(RLock)
# A process deletes only its own writes. Other replaced data moves to superseded/ for the warehouse owner to clean up.
_PROCESS_WRITES: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Raised when another process modifies the table during a write. The failed write has no effect."""


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write: its counts, the table's resulting max ID, and added and replaced directories."""

    write_id: str
    counts: dict[str, int]
    last_id: int
    label: str | None
    added: list[str]
    replaced: list[str]


class Publisher:
    """Commits writes to a single table."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @contextmanager
    def at_rest(self) -> Iterator[None]:
        """Roll forward any pending commit and hold the lock so that no other thread can commit during the block."""
        with _MOVE_LOCKS[self._folder.location]:
            if self._folder.exists(_PENDING):
                self._carry_out(Commit(**self._folder.read_json(_PENDING)))
            yield

    def latest(self) -> Commit | None:
        with self.at_rest():
            commit_files = self._folder.children(_LATEST)
            return (
                Commit(**self._folder.read_json(f"{_LATEST}/{commit_files[-1]}"))
                if commit_files
                else None
            )

    def labelled(self, label: str) -> Commit | None:
        with self.at_rest():
            return (
                Commit(**self._folder.read_json(_marker_path(label)))
                if self._folder.exists(_marker_path(label))
                else None
            )

    @contextmanager
    def draft(self, parent_commit: Commit | None) -> Iterator[tuple[str, str]]:
        """Yield a new write ID that sorts after all earlier commits, and a temporary output directory for Spark."""
        version = (
            int(parent_commit.write_id.partition("-")[0]) + 1 if parent_commit else 1
        )
        write_id = f"{version:012d}-{uuid4().hex}"
        draft_path = f"{DRAFTS}/{WRITE_ID}={write_id}"
        _PROCESS_WRITES.add(write_id)
        try:
            yield write_id, f"{self._folder.location}/{draft_path}"
        finally:
            if not self._folder.exists(_PENDING):
                self._folder.remove(draft_path)

    def publish(self, commit: Commit, parent_commit: Commit | None) -> None:
        """Commit a draft, or raise ``ConcurrentWriteError`` if ``parent_commit`` is no longer the latest commit."""
        if parent_commit:
            commit = replace(
                commit,
                replaced=[
                    *commit.replaced,
                    f"{_LATEST}/{WRITE_ID}={parent_commit.write_id}",
                ],
            )
        with self.at_rest():
            if self.latest() != parent_commit or not self._folder.publish_json(
                _PENDING, asdict(commit)
            ):
                raise ConcurrentWriteError(
                    f"{self._folder.location} has another writer"
                )
            self._carry_out(commit)

    def _carry_out(self, commit: Commit) -> None:
        """Apply a commit's file operations. Every step is idempotent."""
        write_name = f"{WRITE_ID}={commit.write_id}"
        self._folder.make(DATA)
        for partition in commit.added:
            self._folder.move(
                f"{DRAFTS}/{write_name}/{partition}", f"{DATA}/{partition}/{write_name}"
            )
        for path in commit.replaced:
            if path.rpartition(f"/{WRITE_ID}=")[2] in _PROCESS_WRITES:
                self._folder.remove(path)
            else:
                self._folder.move(path, f"{SUPERSEDED}/{commit.write_id}/{path}")
        if commit.label is not None:
            self._folder.publish_json(
                _marker_path(commit.label),
                asdict(replace(commit, added=[], replaced=[])),
            )
        self._folder.move(_PENDING, f"{_LATEST}/{write_name}")


def _marker_path(label: str) -> str:
    return f"{_LABELS}/{sha256(label.encode()).hexdigest()}.json"
