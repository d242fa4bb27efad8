"""Dataflow metadata: sources, steps and sinks that refer to each other by name."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from recordflow.errors import SpecError
from recordflow.operators.add_fields import NewField
from recordflow.operators.validate import ERRORS_COLUMN, Validation

JSON_LINES = "JSONL"
KAFKA = "KAFKA"

_TOPIC_NAME = re.compile(r"[A-Za-z0-9._-]{1,249}")


@dataclass(frozen=True)
class Source:
    """Input files matching `path`, a glob relative to the base location. The schema is inferred if omitted.

    cache: compute the source only once when multiple sinks read it. By default only text formats are cached,
        since columnar files are cheaper to rescan.
    """

    name: str
    path: str
    format: str = JSON_LINES
    schema: StructType | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    cache: bool | None = None


@dataclass(frozen=True)
class ValidateFields:
    """Splits `input` into valid (`<name>_ok`) and invalid (`<name>_ko`) records."""

    name: str
    input: str
    validations: Sequence[Validation]
    error_column: str = ERRORS_COLUMN

    @property
    def outputs(self) -> tuple[str, ...]:
        return f"{self.name}_ok", f"{self.name}_ko"


@dataclass(frozen=True)
class AddFields:
    """Adds `fields` to every record of `input` and outputs the result as `<name>`."""

    name: str
    input: str
    fields: Sequence[NewField]

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)


@dataclass(frozen=True)
class TopicSink:
    """Publishes `input` to every topic, serializing `columns` (all columns by default) as JSON."""

    name: str
    input: str
    topics: Sequence[str]
    columns: Sequence[str] = ()
    key: str | None = None
    headers: Sequence[str] = ()

    @property
    def destinations(self) -> list[str]:
        return list(dict.fromkeys(self.topics))


@dataclass(frozen=True)
class FileSink:
    """Writes `input` to every path, with the sink name appended without a separator.

    rebalance: shuffle records into well-sized files, splitting large partitions. Useful for a low-volume
        branch, which would otherwise write one small file per input task and partition.
    """

    name: str
    input: str
    paths: Sequence[str]
    format: str = "JSON"
    save_mode: str = "OVERWRITE"
    partition_by: Sequence[str] = ()
    rebalance: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def destinations(self) -> list[str]:
        return [path + self.name for path in dict.fromkeys(self.paths)]


Step = ValidateFields | AddFields
Sink = TopicSink | FileSink


@dataclass(frozen=True)
class Flow:
    name: str
    sources: Sequence[Source]
    steps: Sequence[Step]
    sinks: Sequence[Sink]

    def sink(self, name: str) -> Sink:
        for sink in self.sinks:
            if sink.name == name:
                return sink
        raise SpecError(f"flow {self.name} has no sink {name!r}")

    def with_sink(self, sink_name: str, **overrides) -> Flow:
        """Return a copy of this flow with `overrides` applied to the named sink."""
        target = self.sink(sink_name)
        return replace(
            self,
            sinks=[
                replace(sink, **overrides) if sink is target else sink
                for sink in self.sinks
            ],
        )

    def fed_by(self, source: Source) -> Flow:
        """Return the subflow downstream of `source`. Steps have a single input, so sources are never combined."""
        reachable, steps = {source.name}, []
        for step in self.steps:
            if step.input in reachable:
                reachable.update(step.outputs)
                steps.append(step)
        return Flow(
            self.name,
            [source],
            steps,
            [sink for sink in self.sinks if sink.input in reachable],
        )

    def unused_sources(self) -> list[str]:
        """Return the names of sources with no downstream sink."""
        return [
            source.name
            for source in self.sources
            if self.sinks and not self.fed_by(source).sinks
        ]

    def require_used_sources(self) -> None:
        if unused := self.unused_sources():
            raise SpecError(
                f"the sources {unused} reach no sink; set eachSource, or allow unused sources"
            )

    def for_each_source(self) -> Flow:
        """Return a flow with all steps and sinks replicated per source, regardless of which source they reference.

        Topics are shared. Files go to a subfolder named after the source, so outputs do not overwrite each other.
        """
        source_names = [source.name for source in self.sources]

        def copy_for_source(node: Step | Sink, source: str) -> Step | Sink:
            clone = replace(
                node,
                input=(
                    source if node.input in source_names else f"{source}/{node.input}"
                ),
            )
            if isinstance(clone, FileSink):
                return replace(
                    clone, paths=[f"{path}{source}/" for path in clone.paths]
                )
            return (
                clone
                if isinstance(clone, TopicSink)
                else replace(clone, name=f"{source}/{clone.name}")
            )

        steps = [
            copy_for_source(step, source)
            for source in source_names
            for step in self.steps
        ]
        sinks = [
            copy_for_source(sink, source)
            for source in source_names
            for sink in self.sinks
        ]
        return replace(self, steps=steps, sinks=sinks)


def get_flow_specs(metadata: str | Mapping) -> list:
    """Return the unparsed flow specs in a metadata document: its `dataflows` entries, or the document itself."""
    document = _decode_spec(metadata)
    has_dataflows = isinstance(document, Mapping) and "dataflows" in document
    return _get(document, "dataflows", list) if has_dataflows else [document]


def parse_flow(spec: str | Mapping, default_schema: StructType | None = None) -> Flow:
    """Parse a flow from a JSON string or a mapping. Sources without a schema use `default_schema`."""
    spec = _decode_spec(spec)
    flow = Flow(
        _get(spec, "name", str),
        [_parse_source(entry, default_schema) for entry in _get(spec, "sources", list)],
        [_step(entry) for entry in _get(spec, "transformations", list, [])],
        [_parse_sink(entry) for entry in _get(spec, "sinks", list)],
    )
    return flow.for_each_source() if _get(spec, "eachSource", bool, False) else flow


def parse_validations(entries: Sequence[Mapping]) -> list[Validation]:
    """Parse the `validations` list of a `validate_fields` step."""
    return [
        Validation(
            _get(entry, "field", str),
            [str(rule) for rule in _get(entry, "validations", list, [])],
        )
        for entry in entries
    ]


def _parse_source(entry: Mapping, default_schema: StructType | None) -> Source:
    schema_ddl = _get(entry, "schema", str, None)
    return Source(
        _get(entry, "name", str),
        _get(entry, "path", str),
        _get(entry, "format", str, JSON_LINES),
        _parse_schema(schema_ddl) if schema_ddl else default_schema,
        _get(entry, "options", Mapping, {}),
        _get(entry, "cache", bool, None),
    )


def _parse_schema(ddl: str) -> StructType:
    try:
        schema = StructType.fromDDL(ddl)
    except AnalysisException as error:
        raise SpecError(f"unreadable schema {ddl!r}") from error
    if not isinstance(schema, StructType):
        raise SpecError(f"schema {ddl!r} names no columns")
    return schema


def _step(entry: Mapping) -> Step:
    name = _get(entry, "name", str)
    step_type = _get(entry, "type", str)
    params = _get(entry, "params", Mapping)
    if step_type == "validate_fields":
        validations = parse_validations(_get(params, "validations", list))
        error_column = _get(params, "errorColumn", str, ERRORS_COLUMN)
        return ValidateFields(
            name, _get(params, "input", str), validations, error_column
        )
    if step_type == "add_fields":
        field_specs = _get(params, "addFields", list)
        fields = [
            NewField(_get(spec, "name", str), _get(spec, "function", str))
            for spec in field_specs
        ]
        return AddFields(name, _get(params, "input", str), fields)
    raise SpecError(
        f"unknown type {step_type!r} of step {name!r}; known are add_fields and validate_fields"
    )


def _parse_sink(entry: Mapping) -> Sink:
    name = _get(entry, "name", str)
    input_name = _get(entry, "input", str)
    sink_format = _get(entry, "format", str)
    if sink_format.upper() == KAFKA:
        topics = _get_string_list(entry, "topics")
        if not all(map(_TOPIC_NAME.fullmatch, topics)):
            raise SpecError(
                f"sink {name!r} lists a topic that a broker would refuse: {topics}"
            )
        columns = _get_string_list(entry, "columns", [])
        headers = _get_string_list(entry, "headers", [])
        return TopicSink(
            name, input_name, topics, columns, _get(entry, "key", str, None), headers
        )
    return FileSink(
        name,
        input_name,
        _get_string_list(entry, "paths"),
        sink_format,
        _get(entry, "saveMode", str),
        _get_string_list(entry, "partitionBy", []),
        _get(entry, "rebalance", bool, False),
        _get(entry, "options", Mapping, {}),
    )


def _decode_spec(spec: str | Mapping) -> Any:
    try:
        return json.loads(spec) if isinstance(spec, str) else spec
    except ValueError as error:
        raise SpecError(f"unreadable metadata: {error}") from error


_REQUIRED = object()


def _get(entry: Any, key: str, expected_type: type, default: Any = _REQUIRED) -> Any:
    if not isinstance(entry, Mapping):
        raise SpecError(f"expected an object with {key!r}, found {entry!r}")
    value = entry.get(key)
    if value is None and default is not _REQUIRED:
        return default
    if not isinstance(value, expected_type):
        raise SpecError(
            f"{key!r} must be a {expected_type.__name__.lower()}, found {value!r}"
        )
    return value


def _get_string_list(entry: Mapping, key: str, default: Any = _REQUIRED) -> list[str]:
    values = _get(entry, key, list, default)
    if not all(isinstance(value, str) for value in values):
        raise SpecError(f"{key!r} must be a list of strings, found {values!r}")
    return values
