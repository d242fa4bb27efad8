"""A durable log of small, sequentially numbered entries that lets a new process resume earlier work."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from recordflow import storage


@dataclass(frozen=True)
class Journal:
    """An append-only log with one JSON file per entry. Supports a single writer at a time."""

    spark: SparkSession
    location: str

    def _file(self, sequence_number: int) -> str:
        return storage.join_path(self.location, f"{sequence_number:09d}.json")

    def _note(self, sequence_number: int) -> dict:
        return json.loads(storage.read_text(self.spark, self._file(sequence_number)))

    def _lacks(self, sequence_number: int) -> bool:
        return not storage.exists(self.spark, self._file(sequence_number))

    def count(self) -> int:
        """Count the entries by exponential search, since listing them would be slow for a long-running stream."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=self._lacks
        )

    def add(self, **entry) -> int:
        """Atomically append an entry and return its 1-based sequence number."""
        sequence_number = self.count() + 1
        storage.create_text_file(
            self.spark, self._file(sequence_number), json.dumps(entry)
        )
        return sequence_number

    def notes(self) -> list[dict]:
        return [
            self._note(sequence_number)
            for sequence_number in range(1, self.count() + 1)
        ]

    def last(self) -> dict | None:
        count = self.count()
        return self._note(count) if count else None
