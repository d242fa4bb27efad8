"""Simulate shuffle output loss from executor failures in a local Spark session."""

from __future__ import annotations

import random
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_MAX_DELAY_SECONDS = 0.25


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister each new shuffle's map outputs once, shortly after its map stage completes.

    Some downstream tasks then read the original output, while others read the recomputed output.
    """
    shuffle_statuses = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def unregister_map_outputs(existing_ids: set[int]) -> set[int]:
        lost_ids = set()
        deadlines = {}
        rng = random.Random(0)
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                if (
                    status := shuffle_statuses.get(shuffle_id)
                ).isEmpty() or status.get().findMissingPartitions().nonEmpty():
                    continue
                now = time.monotonic()
                if now >= deadlines.setdefault(
                    shuffle_id, now + rng.uniform(0, _MAX_DELAY_SECONDS)
                ):
                    status.get().removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )
                    lost_ids.add(shuffle_id)
        return lost_ids

    with ThreadPoolExecutor(1) as pool:
        lost_ids_future = pool.submit(unregister_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
        assert lost_ids_future.result(), "no shuffle was lost"
