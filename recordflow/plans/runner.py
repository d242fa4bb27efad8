"""Run a flow, writing its sinks in order and tracking progress so a failed run can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from recordflow import storage
from recordflow.errors import SinkFailure, SpecError
from recordflow.frames import cache_or_materialize
from recordflow.plans.dataflow import Dataflow
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.progress import RunProgress
from recordflow.plans.spec import FileSink, Flow, Sink, Source, TopicSink
from recordflow.plans.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from recordflow.sinks.files import APPEND, ERROR_IF_EXISTS, OVERWRITE, parse_save_mode
from recordflow.sinks.journal import Journal

log = logging.getLogger(__name__)

_COLUMNAR = ("PARQUET", "ORC")


class DeliveryResult(NamedTuple):
    """The number of records written to one destination, and the attempt that wrote them."""

    sink: str
    destination: str
    records: int
    attempt: int


@dataclass(frozen=True)
class RunResult:
    """The result of a completed run. `deliveries` includes writes from earlier attempts."""

    dataflow: Dataflow
    attempt: int
    deliveries: Sequence[DeliveryResult]

    def stored(self, sink_name: str, label: str | None = None) -> DataFrame:
        return self.dataflow.stored(sink_name, label)


class _SinkWrite(NamedTuple):
    """One Spark write: all topics of a topic sink, or one path of a file sink."""

    sink_no: int
    sink: Sink
    destinations: Sequence[str]

    @property
    def identity(self) -> list:
        return [self.sink_no, self.sink.name, *self.destinations]


def run_flow(
    spark: SparkSession,
    flow: Flow,
    endpoints: Endpoints,
    *,
    inputs: Mapping[str, DataFrame] | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    run_id: str | None = None,
    refuse_taken: bool = False,
) -> RunResult:
    """Validate `flow`, then write its sinks in order. The first failed write raises SinkFailure.

    With a `run_id`, completed writes are journaled under the base location. Rerunning with the same ID, from
    any process, executes only the pending writes and reuses the first attempt's run timestamp. The flow and
    its input must not change between attempts.

    With `refuse_taken`, a conflicting ERRORIFEXISTS destination raises SpecError before the first write.
    """
    progress = RunProgress(
        Journal(spark, endpoints.progress(flow.name, "runs", run_id))
        if run_id
        else None
    )
    dataflow = Dataflow(spark, flow, endpoints, inputs, vocabulary, progress.started_at)
    writes = _plan_writes(flow)
    pending = [write for write in writes if not progress.finished(write.identity)]
    if refuse_taken:
        _check_destinations_available(dataflow, pending, progress)
    progress.begin()

    with ExitStack() as stack:
        source_dfs = {
            source.name: dataflow.frames[source.name] for source in flow.sources
        }
        cached_dfs = {
            source.name: stack.enter_context(
                cache_or_materialize(source_dfs[source.name], "source")
            )
            for source in flow.sources
            if _should_cache(source, flow, pending, endpoints)
        }
        any_materialized = any(
            df is not source_dfs[name] for name, df in cached_dfs.items()
        )
        bound_dataflow = (
            dataflow.with_inputs(source_dfs | cached_dfs)
            if any_materialized
            else dataflow
        )
        for write in pending:
            batch_id = run_id and f"{flow.name}-{run_id}-{write.sink_no}"
            try:
                record_count = _execute_write(bound_dataflow, write, progress, batch_id)
            except Exception as error:
                completed_sinks = [sink.name for sink in flow.sinks[: write.sink_no]]
                raise SinkFailure(
                    flow.name, write.sink.name, completed_sinks
                ) from error
            progress.finish(write.identity, record_count)
            log.info(
                "flow %s: %d records to %s",
                flow.name,
                record_count,
                ", ".join(write.destinations),
            )

    deliveries = [
        DeliveryResult(write.sink.name, destination, *progress.finished(write.identity))
        for write in writes
        for destination in write.destinations
    ]
    return RunResult(dataflow, progress.attempt, deliveries)


def _plan_writes(flow: Flow) -> list[_SinkWrite]:
    writes = []
    for sink_no, sink in enumerate(flow.sinks):
        groups = (
            [sink.destinations]
            if isinstance(sink, TopicSink)
            else [[path] for path in sink.destinations]
        )
        writes += [_SinkWrite(sink_no, sink, group) for group in groups if group]
    return writes


def _should_cache(
    source: Source, flow: Flow, pending: Sequence[_SinkWrite], endpoints: Endpoints
) -> bool:
    """Return whether a source is expensive and read more than once. Broker writes read it twice, to count messages."""
    sinks = [write.sink for write in pending if write.sink in flow.fed_by(source).sinks]
    read_count = sum(
        2 if endpoints.broker and isinstance(sink, TopicSink) else 1 for sink in sinks
    )
    return read_count > 1 and (
        source.format.upper() not in _COLUMNAR if source.cache is None else source.cache
    )


def _check_destinations_available(
    dataflow: Dataflow, pending: Sequence[_SinkWrite], progress: RunProgress
) -> None:
    planned_folders = []
    for write in (write for write in pending if isinstance(write.sink, FileSink)):
        location = dataflow.endpoints.location(*write.destinations)
        folder = storage.folder_key(location)
        if parse_save_mode(
            write.sink.save_mode
        ) == ERROR_IF_EXISTS and not progress.has_claimed(write.identity):
            if storage.exists(dataflow.spark, location) or any(
                other.startswith(folder) for other in planned_folders
            ):
                raise SpecError(
                    f"sink {write.sink.name!r} needs a new location, but {location!r} is taken"
                )
        planned_folders.append(folder)


def _execute_write(
    dataflow: Dataflow, write: _SinkWrite, progress: RunProgress, batch_id: str | None
) -> int:
    output_df = dataflow.outgoing(write.sink)
    if isinstance(write.sink, TopicSink):
        return dataflow.endpoints.topics.publish(
            output_df, write.destinations, batch_id
        )

    files = dataflow.file_set(write.sink, *write.destinations)
    mode = parse_save_mode(write.sink.save_mode)
    if mode == APPEND:
        return files.append(output_df, batch_id)
    if mode != OVERWRITE:
        # These save modes preserve existing data, so a failed attempt's partial output must be overwritten explicitly.
        if progress.has_claimed(write.identity):
            mode = OVERWRITE
        elif not storage.exists(dataflow.spark, files.location):
            progress.claim(write.identity)
    return files.write(output_df, mode)
