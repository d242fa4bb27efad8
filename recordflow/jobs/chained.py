"""Run chained flows, where downstream flows read the file sink output of upstream flows."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from recordflow.frames import union_with_label
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import run_flow
from recordflow.plans.spec import get_flow_specs, parse_flow
from recordflow.storage import folder_key

REVIEW_CHAIN_METADATA = (
    resources.files("recordflow.plans").joinpath("chained_flows.json").read_text()
)
"""Metadata for three flows: intake, a staff check of valid intake records, and a review of staff check failures."""


def run_chain(
    spark: SparkSession,
    metadata: str | Mapping,
    endpoints: Endpoints,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run flows in declaration order and return the records of the terminal sinks, labeled by `flow` and `sink`.

    Unlike independent flows, a chain stops at a rejected flow, as the next one would read stale files from an earlier run.
    `inputs` maps source names to DataFrames that override those sources.
    """
    flows = [parse_flow(spec) for spec in get_flow_specs(metadata)]
    source_folders = {
        folder_key(source.path) for flow in flows for source in flow.sources
    }
    outputs_by_flow = {}
    for flow in flows:
        result = run_flow(spark, flow, endpoints, inputs=inputs)
        terminal_sinks = [
            sink.name
            for sink in flow.sinks
            if source_folders.isdisjoint(map(folder_key, sink.destinations))
        ]
        if terminal_sinks:
            outputs_by_flow[flow.name] = union_with_label(
                {name: result.stored(name) for name in terminal_sinks}, "sink"
            )
    return union_with_label(outputs_by_flow, "flow")
