"""Route the files in the person drop folder, either as a single source or as one source per folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.formats import find_format
from recordflow.frames import cache_or_materialize, union_with_label, create_small_df
from recordflow.functions.fields import quoted
from recordflow.operators.validate import ERRORS_COLUMN
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import RunResult, run_flow
from recordflow.session import run_concurrently
from recordflow.sinks.files import FileSet
from recordflow.sources.files import RECURSIVE_LOOKUP_OPTIONS
from recordflow.sources.json_lines import infer_schema, read_records
from recordflow.storage import join_path, literal_pattern

DISCARDS_BY_SOURCE_PATH = "/data/output/discards/by-source/"


def route_drop_folder(spark: SparkSession, endpoints: Endpoints) -> RunResult:
    """Route the entire drop folder, publishing valid records to the topic and overwriting the discards."""
    return run_flow(spark, person.flow(), endpoints)


def read_routed_records(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Read both sinks, returning the `value` of each message and the fields and errors of each discard."""
    messages_df = person.read_published_messages(spark, endpoints).select("value")
    discards_df = person.read_discards(spark, endpoints)
    return union_with_label(
        {person.OK_SINK: messages_df, person.KO_SINK: discards_df}, "sink"
    )


def route_each_source(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Route each folder as a separate source and return its record, message and discard counts."""

    def route_folder(folder: str) -> tuple[str, int, int]:
        parsed_df = read_records(
            spark,
            _folder_pattern(endpoints, folder),
            person.SCHEMA,
            RECURSIVE_LOOKUP_OPTIONS,
        )
        with cache_or_materialize(parsed_df, "parsed-lines") as records_df:
            result = _route_source(
                records_df.withColumn("folder", F.lit(folder)), folder, endpoints
            )
            published, _discarded = result.deliveries
            return folder, records_df.count(), published.records

    totals = run_concurrently(
        spark, route_folder, person.get_drop_folder(endpoints).folders(spark)
    )
    discard_files = FileSet(
        endpoints.location(DISCARDS_BY_SOURCE_PATH),
        find_format("JSON").with_options(RECURSIVE_LOOKUP_OPTIONS),
    )
    discards_df = discard_files.read(spark, "folder string, age bigint, office string")
    discard_counts_df = discards_df.groupBy("folder").agg(
        F.count("*").alias("discards"), *person.error_count_aggs()
    )
    totals_df = create_small_df(
        spark, totals, "folder string, records bigint, messages bigint"
    )
    return totals_df.join(discard_counts_df, "folder", "left").fillna(0)


def route_with_inferred_schemas(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Route each folder with its own inferred schema, so that its discards retain all their fields.

    Returns the non-null counts in valid records and stored discards, per folder and field.
    """

    def route_folder(folder: str) -> list[tuple[str, str, int, int]]:
        pattern = _folder_pattern(endpoints, folder)
        inferred_schema = infer_schema(spark, pattern, RECURSIVE_LOOKUP_OPTIONS)
        # If no line has an age, the records must be discarded rather than the flow rejected for an unknown field.
        schema = StructType(
            [
                *inferred_schema,
                *(
                    field
                    for field in person.SCHEMA
                    if field.name not in inferred_schema.names
                ),
            ]
        )
        with cache_or_materialize(
            read_records(spark, pattern, schema, RECURSIVE_LOOKUP_OPTIONS),
            "parsed-lines",
        ) as records_df:
            discards_df = (
                _route_source(records_df, folder, endpoints)
                .stored(person.KO_SINK)
                .drop(ERRORS_COLUMN)
            )
            valid_counts = _count_non_nulls(person.split_by_validity(records_df).valid)
            discard_counts = _count_non_nulls(discards_df)
        field_counts = [
            (folder, name, valid_counts.get(name, 0), discard_counts.get(name, 0))
            for name in inferred_schema.names
        ]
        return [row for row in field_counts if any(row[2:])]

    rows_per_folder = run_concurrently(
        spark, route_folder, person.get_drop_folder(endpoints).folders(spark)
    )
    rows = [row for folder_rows in rows_per_folder for row in folder_rows]
    return create_small_df(
        spark,
        rows,
        "folder string, member string, valid_values bigint, discard_values bigint",
    )


def _folder_pattern(endpoints: Endpoints, folder: str) -> str:
    return literal_pattern(join_path(person.get_drop_folder(endpoints).root, folder))


def _route_source(
    records_df: DataFrame, folder: str, endpoints: Endpoints
) -> RunResult:
    source_flow = person.flow().with_sink(
        person.KO_SINK, paths=[f"{DISCARDS_BY_SOURCE_PATH}{folder}/"]
    )
    return person.route_records(records_df, endpoints, source_flow)


def _count_non_nulls(df: DataFrame) -> dict[str, int]:
    """Return the number of non-null values in each column."""
    return dict(
        zip(df.columns, df.agg(*(F.count(quoted(name)) for name in df.columns)).first())
    )
