"""Checkpoint the completed steps of a run so that it can resume after a restart."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from quayside.warehouse.folder import Folder


class Stopped(Exception):
    """Raised when a run tries to start a new step after completing its ``stop_after`` step."""


class Progress:
    """Tracks the completed steps of one run, storing each step's result in a small JSON file."""

    def __init__(
        self, spark: SparkSession, location: str, stop_after: str | None = None
    ):
        self._folder = Folder(spark, location)
        self._stop_after = stop_after
        self._is_stopping = False

    def is_done(self, name: str) -> bool:
        return self._folder.exists(f"{name}.json")

    def once(self, name: str, step: Callable[[], Any]) -> Any:
        """Run a step and return its result, or return the checkpointed result if it has already completed."""
        if self.is_done(name):
            return self._folder.read_json(f"{name}.json")
        if self._is_stopping:
            raise Stopped(self._stop_after)
        result = step()
        self._folder.publish_json(f"{name}.json", result)
        if name == self._stop_after:
            self._is_stopping = True
        return result
