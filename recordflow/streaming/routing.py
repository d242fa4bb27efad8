"""Run a flow with Structured Streaming, using the same metadata as its batch runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.errors import SpecError
from recordflow.formats import find_format
from recordflow.plans.dataflow import Dataflow, with_append_mode, resolve_source_pattern
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import run_flow
from recordflow.plans.spec import JSON_LINES, Flow, Source
from recordflow.plans.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from recordflow.sources.files import LINE_SCHEMA, read_file_stream
from recordflow.sources.json_lines import parse_lines
from recordflow.streaming.micro_batches import for_each_batch


def start_flow_streams(
    spark: SparkSession,
    flow: Flow,
    endpoints: Endpoints,
    *,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Validate the flow, then start one streaming query per source to route new files as they arrive."""
    inputs = {
        source.name: _read_source_stream(spark, source, endpoints, vocabulary)
        for source in flow.sources
    }
    Dataflow(spark, flow, endpoints, inputs, vocabulary)
    return [
        route_stream(
            inputs[source.name],
            flow.fed_by(source),
            endpoints,
            vocabulary=vocabulary,
            every=every,
        )
        for source in flow.sources
    ]


def route_stream(
    stream_df: DataFrame,
    flow: Flow,
    endpoints: Endpoints,
    *,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    every: str | None = None,
) -> StreamingQuery:
    """Run a single-source flow with a streaming DataFrame in place of its source.

    Each micro-batch is a resumable run that writes to file sinks in append mode. A batch replayed after a
    restart skips the sinks it already completed and overwrites its own partial output in the others.
    """
    (source,) = flow.sources
    Dataflow(
        stream_df.sparkSession, flow, endpoints, {source.name: stream_df}, vocabulary
    )
    # Cache the source so that each sink doesn't recompute the batch's stateful operators.
    batch_flow = replace(with_append_mode(flow), sources=[replace(source, cache=True)])

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        inputs = {source.name: batch_df}
        run = run_flow(
            batch_df.sparkSession,
            batch_flow,
            endpoints,
            inputs=inputs,
            vocabulary=vocabulary,
            run_id=batch_id,
        )
        if all(delivery.attempt < run.attempt for delivery in run.deliveries):
            # Every sink skipped this replayed batch, but stateful operators only commit state when it is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()

    return for_each_batch(
        stream_df,
        endpoints.progress(flow.name, "streams", source.name),
        route_batch,
        every,
    )


def deduplicate_stream(events_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID. There is no watermark, so every ID seen stays in the state store.

    Spark's streaming deduplication shuffles all duplicates of an ID to the same task, so a retry storm would
    cause skew. To limit this, rows are first deduplicated within each Arrow batch of the input.
    """

    def deduplicate_batches(batches):
        import numpy

        for batch in batches:
            encoded_ids = (
                batch.column(id_column)
                .dictionary_encode(null_encoding="encode")
                .indices
            )
            yield batch.take(numpy.unique(encoded_ids.to_numpy(), return_index=True)[1])

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        [id_column]
    )


def _read_source_stream(
    spark: SparkSession, source: Source, endpoints: Endpoints, vocabulary: Vocabulary
) -> DataFrame:
    if source.schema is None:
        raise SpecError(f"source {source.name!r} needs a schema to be watched")
    pattern = resolve_source_pattern(spark, source, endpoints)
    if source.format.upper() == JSON_LINES:
        return parse_lines(
            read_file_stream(spark, pattern, "text", LINE_SCHEMA, source.options),
            source.schema,
        )
    file_format = find_format(source.format, vocabulary.formats).as_source(
        source.options
    )
    schema = file_format.stored_schema(source.schema)
    raw_df = read_file_stream(
        spark, pattern, file_format.source, schema, file_format.options
    )
    return file_format.decode(raw_df, source.schema, ())
