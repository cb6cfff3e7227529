"""Job progress persisted alongside the data, so a restarted job can resume without in-memory state."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from starmart.storage.files import Location


class Journal:
    """An append-only log, stored as a directory with one small JSON file per completed step."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory

    def __contains__(self, step: str) -> bool:
        return self._entry(step).exists()

    def __getitem__(self, step: str) -> Any:
        return json.loads(self._entry(step).read_text())

    def count(self, prefix: str) -> int:
        """Count the completed steps whose name starts with `prefix`."""
        return Location(self._spark, self._folder).count_entries(f"{prefix}*.json")

    def record(self, step: str, result: Any = None) -> None:
        self._entry(step).create_text(json.dumps(result))

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Return the recorded result of `step`, running `action` and recording its result if there is none yet."""
        if step in self:
            return self[step]
        result = action()
        self.record(step, result)
        return result

    def _entry(self, step: str) -> Location:
        return Location(self._spark, f"{self._folder}/{step}.json")
