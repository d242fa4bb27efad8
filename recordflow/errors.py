"""Exceptions that callers can handle."""

from __future__ import annotations

from collections.abc import Sequence


class SpecError(ValueError):
    """Dataflow metadata is invalid. Raised before anything is written."""


class SinkFailure(RuntimeError):
    """A sink write failed. `completed` lists the sinks that were fully written for this run."""

    def __init__(self, flow: str, sink: str, completed: Sequence[str]):
        self.flow = flow
        self.sink = sink
        self.completed = tuple(completed)
        super().__init__(
            f"flow {flow}: sink {sink} failed; completed sinks: {', '.join(completed) or 'none'}"
        )


class CountMismatch(RuntimeError):
    """The number of records stored or delivered doesn't match the number sent."""
