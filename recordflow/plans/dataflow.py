"""Bind a flow to a Spark session as named, lazy DataFrames, and validate it before anything is written."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recordflow import storage
from recordflow.errors import SpecError
from recordflow.formats import find_format
from recordflow.frames import union_with_label
from recordflow.functions.fields import find_struct_field, quoted
from recordflow.operators.add_fields import add_fields
from recordflow.operators.messages import to_messages
from recordflow.operators.validate import Check, bind_checks, split
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.spec import (
    JSON_LINES,
    AddFields,
    FileSink,
    Flow,
    Sink,
    Source,
    Step,
    TopicSink,
)
from recordflow.plans.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from recordflow.sinks.files import OVERWRITE, FileSet, parse_save_mode
from recordflow.sources.files import read_files
from recordflow.sources.json_lines import read_records

log = logging.getLogger(__name__)


class Dataflow:
    """A flow resolved to DataFrames. Raises SpecError for an unknown input, field, function, format or save mode.

    inputs: DataFrames that override sources by name, such as a table or a micro-batch.
    frames: source and step output DataFrames, keyed by name.
    checks: the checks of each validation step, keyed by step name.
    """

    def __init__(
        self,
        spark: SparkSession,
        flow: Flow,
        endpoints: Endpoints,
        inputs: Mapping[str, DataFrame] | None = None,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        started_at: datetime | None = None,
    ):
        self.spark = spark
        self.flow = flow
        self.endpoints = endpoints
        self.vocabulary = vocabulary
        self.started_at = started_at or datetime.now(timezone.utc)
        self.frames: dict[str, DataFrame] = {}
        self.checks: dict[str, list[Check]] = {}

        self._check_locations()
        inputs = inputs or {}
        for source in flow.sources:
            self._define(
                source.name,
                inputs[source.name] if source.name in inputs else self._read(source),
            )
        for name in flow.unused_sources():
            log.warning(
                "flow %s: source %r reaches no sink; is eachSource missing?",
                flow.name,
                name,
            )
        for step in flow.steps:
            for name, df in zip(step.outputs, self._apply(step)):
                self._define(name, df)
        for sink in flow.sinks:
            self.outgoing(sink)

    def with_inputs(self, inputs: Mapping[str, DataFrame]) -> Dataflow:
        """Return a Dataflow with the same flow and start time but different inputs."""
        return Dataflow(
            self.spark,
            self.flow,
            self.endpoints,
            inputs,
            self.vocabulary,
            self.started_at,
        )

    def outgoing(self, sink: Sink) -> DataFrame:
        """Return the DataFrame to write to `sink`."""
        df = self._input(sink)
        if isinstance(sink, TopicSink):
            return to_messages(df, sink.columns, sink.key, sink.headers)
        for name in sink.partition_by:
            if find_struct_field(df.schema, name) is None:
                raise SpecError(
                    f"unknown partition column {name!r} of sink {sink.name!r}"
                )
        return (
            df.hint("rebalance", *map(quoted, sink.partition_by))
            if sink.rebalance
            else df
        )

    def file_set(self, sink: FileSink, destination: str) -> FileSet:
        file_format = find_format(sink.format, self.vocabulary.formats).with_options(
            sink.options
        )
        return FileSet(
            self.endpoints.location(destination), file_format, sink.partition_by
        )

    def stored(self, sink_name: str, label: str | None = None) -> DataFrame:
        """Read the current contents of all sinks named `sink_name`, with each row's destination in `label` if given."""
        sinks = {
            dest: sink
            for sink in self.flow.sinks
            if sink.name == sink_name
            for dest in sink.destinations
        }
        if not sinks:
            raise SpecError(
                f"flow {self.flow.name} delivers nothing to a sink {sink_name!r}"
            )
        stored_df = union_with_label(
            {dest: self._held(sink, dest) for dest, sink in sinks.items()},
            label or "_destination",
        )
        return stored_df.drop("_destination")

    def _held(self, sink: Sink, destination: str) -> DataFrame:
        if isinstance(sink, TopicSink):
            return self.endpoints.topics.read(self.spark, [destination]).drop("topic")
        df = self._input(sink)
        return self.file_set(sink, destination).read(df.sparkSession, df.schema)

    def _define(self, name: str, df: DataFrame) -> None:
        if name in self.frames:
            raise SpecError(f"the name {name!r} is given twice")
        self.frames[name] = df

    def _input(self, consumer: Step | Sink) -> DataFrame:
        if consumer.input not in self.frames:
            raise SpecError(
                f"unknown input {consumer.input!r} of {consumer.name!r}; known are {list(self.frames)}"
            )
        return self.frames[consumer.input]

    def _read(self, source: Source) -> DataFrame:
        file_format = find_format(source.format, self.vocabulary.formats).as_source(
            source.options
        )
        pattern = resolve_source_pattern(self.spark, source, self.endpoints)
        if source.schema is None and not storage.count_matches(self.spark, pattern):
            raise SpecError(
                f"source {source.name!r} has no schema, and {pattern!r} selects no file"
            )
        if source.format.upper() == JSON_LINES:
            return read_records(self.spark, pattern, source.schema, source.options)
        stored_schema = source.schema and file_format.stored_schema(source.schema)
        raw_df = read_files(
            self.spark, pattern, file_format.source, stored_schema, file_format.options
        )
        return file_format.decode(raw_df, source.schema or raw_df.schema, ())

    def _apply(self, step: Step) -> tuple[DataFrame, ...]:
        df = self._input(step)
        vocabulary = self.vocabulary
        try:
            if isinstance(step, AddFields):
                return (
                    add_fields(df, step.fields, vocabulary.functions, self.started_at),
                )
            self.checks[step.name] = bind_checks(
                df.schema, step.validations, vocabulary.rules, strict=vocabulary.strict
            )
            return split(df, self.checks[step.name], step.error_column)
        except AnalysisException as error:
            raise SpecError(
                f"step {step.name!r} doesn't fit its input: {error.getMessage()}"
            ) from error

    def _check_locations(self) -> None:
        """Reject file sinks that would write outside the base path, or overwrite a source or another sink's files."""
        file_sinks = [sink for sink in self.flow.sinks if isinstance(sink, FileSink)]
        used_paths = [
            storage.pattern_key(self.endpoints.input_pattern(source.path))
            for source in self.flow.sources
        ]
        used_paths += [
            self._folder_key(destination)
            for sink in file_sinks
            for destination in sink.destinations
        ]
        for sink in file_sinks:
            find_format(sink.format, self.vocabulary.formats)
            is_overwrite = parse_save_mode(sink.save_mode) == OVERWRITE
            for destination in sink.destinations:
                if not sink.name.strip("./") or ".." in destination.split("/"):
                    raise SpecError(
                        f"{destination!r} is no folder of its own below the base location"
                    )
                if (
                    is_overwrite
                    and sum(
                        path.startswith(self._folder_key(destination))
                        for path in used_paths
                    )
                    > 1
                ):
                    raise SpecError(
                        f"overwriting {destination!r} would replace a source or another sink's files"
                    )

    def _folder_key(self, destination: str) -> str:
        return storage.folder_key(self.endpoints.location(destination))


def resolve_source_pattern(
    spark: SparkSession, source: Source, endpoints: Endpoints
) -> str:
    """Validate the source's glob pattern and resolve it against the input base path."""
    if not storage.is_valid_glob(spark, source.path):
        raise SpecError(
            f"the path {source.path!r} of source {source.name!r} is no valid pattern"
        )
    return endpoints.input_pattern(source.path)


def with_append_mode(flow: Flow) -> Flow:
    """Return a copy of the flow with all file sinks in append mode, as required for incremental runs."""
    sinks = [
        replace(sink, save_mode="APPEND") if isinstance(sink, FileSink) else sink
        for sink in flow.sinks
    ]
    return replace(flow, sinks=sinks)
