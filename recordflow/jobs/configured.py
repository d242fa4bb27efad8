"""Run all flows declared in a metadata document or table."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow.errors import SpecError
from recordflow.frames import create_small_df, temporary_table
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import DeliveryResult, run_flow
from recordflow.plans.spec import JSON_LINES, FileSink, Flow, parse_flow
from recordflow.plans.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from recordflow.session import run_concurrently
from recordflow.sources.drop_folder import (
    ORIGIN_COLUMNS,
    DropFolder,
    matches_upload_patterns,
)
from recordflow.sources.json_lines import parse_lines
from recordflow.storage import folder_key, pattern_key

log = logging.getLogger(__name__)

_FLOW_BATCH_SIZE = 1_000


class FlowResult(NamedTuple):
    """A flow's delivery results, or the reason it was rejected."""

    deliveries: Sequence[DeliveryResult] = ()
    refusal: str | None = None


def run_flows(
    spark: SparkSession,
    specs: Sequence[str | Mapping],
    endpoints: Endpoints,
    *,
    default_schema: StructType | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    run_id: str | None = None,
    workers: int = 1,
    allow_unused_sources: bool = False,
    uploads: DropFolder | None = None,
) -> list[FlowResult]:
    """Run each spec once. A rejected flow writes nothing and doesn't stop the others; a failed write aborts the run.

    A flow is also rejected if one of its sources feeds no sink, or if it requires a new destination that already exists.
    Flows run sequentially by default. Up to `workers` flows run concurrently, provided that none writes to a path
    that another reads or writes.

    With `uploads`, each source reads the files in that drop folder that match its path (see `matches_upload_patterns`).
    Each line is then parsed once, regardless of how many flows and sinks consume it.
    """
    results: dict[int, FlowResult] = {}
    flows: dict[int, Flow] = {}
    for index, spec in enumerate(specs):
        try:
            flow = parse_flow(spec, default_schema)
            if run_id and any(other.name == flow.name for other in flows.values()):
                raise SpecError(
                    f"two flows named {flow.name!r} would share their progress"
                )
            if not allow_unused_sources:
                flow.require_used_sources()
            flows[index] = _disable_source_caching(flow) if uploads else flow
        except SpecError as error:
            results[index] = _reject_flow(index, error)

    def execute_flow(index: int) -> FlowResult:
        flow = flows[index]
        options = {"vocabulary": vocabulary, "run_id": run_id, "refuse_taken": True}
        sources = flow.sources if uploads else ()
        inputs = {
            source.name: records_by_schema[source.schema]
            .filter(matches_upload_patterns(source.path))
            .drop(*ORIGIN_COLUMNS)
            for source in sources
        }
        try:
            return FlowResult(
                run_flow(spark, flow, endpoints, inputs=inputs, **options).deliveries
            )
        except SpecError as error:
            return _reject_flow(index, error)

    with ExitStack() as stack:
        records_by_schema = (
            _parse_uploads(spark, uploads, flows.values(), stack) if uploads else {}
        )
        run_in_parallel = workers > 1 and _are_flows_independent(
            list(flows.values()), endpoints
        )
        results.update(
            zip(
                flows,
                (
                    run_concurrently(spark, execute_flow, list(flows), workers)
                    if run_in_parallel
                    else map(execute_flow, flows)
                ),
            )
        )
    return [results[index] for index in range(len(specs))]


def run_flow_table(
    flows_df: DataFrame,
    endpoints: Endpoints,
    default_schema: StructType | None,
    uploads: DropFolder | None = None,
) -> DataFrame:
    """Run the flows in a table of `flow_id` and JSON `spec`, and return the record count for each destination.

    A rejected flow produces one row with only `flow_id` set. Specs are fetched in batches.
    """
    spark, record_counts = flows_df.sparkSession, {}
    options = {
        "default_schema": default_schema,
        "workers": 4,
        "allow_unused_sources": True,
        "uploads": uploads,
    }
    row_iterator = (
        flows_df.select("flow_id", "spec").orderBy("flow_id").toLocalIterator()
    )
    while batch := list(islice(row_iterator, _FLOW_BATCH_SIZE)):
        for row, result in zip(
            batch, run_flows(spark, [row.spec for row in batch], endpoints, **options)
        ):
            if result.refusal:
                record_counts[row.flow_id, None, None] = None
            for delivery in result.deliveries:
                target = row.flow_id, delivery.sink, delivery.destination
                record_counts[target] = record_counts.get(target, 0) + delivery.records
    rows = [(*target, count) for target, count in record_counts.items()]
    return create_small_df(
        spark, rows, "flow_id bigint, sink string, destination string, records bigint"
    )


def _disable_source_caching(flow: Flow) -> Flow:
    for source in flow.sources:
        if (
            source.format.upper() not in (JSON_LINES, "JSON")
            or not source.schema
            or {*ORIGIN_COLUMNS} & {*source.schema.names}
        ):
            raise SpecError(
                f"source {source.name!r} must be JSON Lines, with a schema that has none of {ORIGIN_COLUMNS}"
            )
    return replace(
        flow, sources=[replace(source, cache=False) for source in flow.sources]
    )


def _parse_uploads(
    spark: SparkSession, uploads: DropFolder, flows: Iterable[Flow], stack: ExitStack
) -> dict[StructType, DataFrame]:
    """Parse the uploads matched by the flows' sources into one temporary table per source schema."""
    patterns_by_schema = defaultdict(set)
    for flow in flows:
        for source in flow.sources:
            patterns_by_schema[source.schema].add(source.path)
    records_by_schema = {}
    for schema, patterns in patterns_by_schema.items():
        records_df = parse_lines(
            uploads.lines(spark).filter(matches_upload_patterns(*sorted(patterns))),
            schema,
            keep=ORIGIN_COLUMNS,
        )
        records_by_schema[schema] = stack.enter_context(
            temporary_table(records_df, "parsed-uploads")
        )
    return records_by_schema


def _reject_flow(index: int, error: SpecError) -> FlowResult:
    log.error("flow %d is refused: %s", index + 1, error)
    return FlowResult(refusal=str(error))


def _are_flows_independent(flows: Sequence[Flow], endpoints: Endpoints) -> bool:
    """Return whether no flow writes to a folder used by another flow, or to one of its ancestors or descendants."""
    accesses = []
    for flow_index, flow in enumerate(flows):
        for source in flow.sources:
            accesses.append(
                (pattern_key(endpoints.input_pattern(source.path)), flow_index, False)
            )
        for sink in flow.sinks:
            if isinstance(sink, FileSink):
                accesses += [
                    (folder_key(endpoints.location(path)), flow_index, True)
                    for path in sink.destinations
                ]

    ancestors = []
    for folder, flow_index, is_write in sorted(accesses):
        ancestors = [
            ancestor for ancestor in ancestors if folder.startswith(ancestor[0])
        ]
        if any(
            other_index != flow_index and (is_write or other_is_write)
            for _, other_index, other_is_write in ancestors
        ):
            return False
        ancestors.append((folder, flow_index, is_write))
    return True
