"""Track the progress of a run across attempts."""

from __future__ import annotations

from datetime import datetime, timezone

from recordflow.sinks.journal import Journal


class RunProgress:
    """Run state for the current attempt. Without a journal, every attempt is treated as the first.

    started_at: start time of the first attempt, used as the run timestamp by all attempts.
    """

    def __init__(self, journal: Journal | None = None):
        self._journal = journal
        self._notes = journal.notes() if journal else []
        start_times = [
            datetime.fromisoformat(entry["started_at"])
            for entry in self._notes
            if "started_at" in entry
        ]
        self.attempt = len(start_times) + 1
        self.started_at = start_times[0] if start_times else datetime.now(timezone.utc)

    def begin(self) -> None:
        self._add(started_at=self.started_at.isoformat())

    def claim(self, write: list) -> None:
        """Record that a write creates its output location, so a retry can overwrite any partial output."""
        self._add(claimed=write)

    def has_claimed(self, write: list) -> bool:
        return {"claimed": write} in self._notes

    def finish(self, write: list, records: int) -> None:
        self._add(write=write, records=records, attempt=self.attempt)

    def finished(self, write: list) -> tuple[int, int] | None:
        """Return the record count and attempt number of a completed write, or None if it is pending."""
        entries = (entry for entry in self._notes if entry.get("write") == write)
        return next(((entry["records"], entry["attempt"]) for entry in entries), None)

    def _add(self, **entry) -> None:
        if self._journal:
            self._journal.add(**entry)
        self._notes.append(entry)
