"""The standard flow for person records, plus helpers shared by other jobs and reports."""

from __future__ import annotations

import json
from dataclasses import replace
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.operators.messages import compact_json
from recordflow.operators.validate import (
    ValidationSplit,
    Check,
    any_failed,
    bind_checks,
    split,
    add_errors_to_schema,
)
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import RunResult, run_flow
from recordflow.plans.spec import Flow, Source, parse_flow, parse_validations
from recordflow.sinks.files import FileSet, json_files
from recordflow.sources.drop_folder import DropFolder
from recordflow.storage import join_path

METADATA = json.loads(
    resources.files(__package__).joinpath("person_flow.json").read_text()
)

# Source, sink and topic names, and the paths used by the flows.
SOURCE = "person_inputs"
OK_SINK, KO_SINK = "raw-ok", "raw-ko"
TOPIC = "person"
LANDING_PATH = "/data/input/events/person"
EVENTS_PATH = "/data/input/typed-events/person"
DISCARD_PATH = "/data/output/discards/person/"

SCHEMA = StructType().add("name", "string").add("age", "long").add("office", "string")
FIELDS = tuple(SCHEMA.names)
EVENT_DDL = (
    "event_id bigint, person_id bigint, sender string, arrived_at timestamp_ntz, event_time timestamp_ntz,"
    " name string, age bigint, office string,"
    " contact struct<email string, address struct<city string, postcode string>>,"
    " assignments array<struct<office string, duty string>>, replaces_id bigint"
)
ARRIVAL_ORDER = ("arrived_at", "event_id")
VALIDATIONS = parse_validations(METADATA["transformations"][0]["params"]["validations"])


def flow() -> Flow:
    """Return the standard flow: publish valid records with a `dt` timestamp, write invalid ones with their errors."""
    return parse_flow(METADATA)


def build_job_flow(job: str) -> Flow:
    """Build the standard flow with a job-specific discard folder, to avoid overwriting other jobs' discards."""
    return flow().with_sink(KO_SINK, paths=[_discard_path(job)])


def build_event_flow() -> Flow:
    """Build the standard flow for typed events. Messages are keyed by `event_id` so consumers can deduplicate."""
    source = Source(SOURCE, EVENTS_PATH, "PARQUET", StructType.fromDDL(EVENT_DDL))
    return replace(
        flow().with_sink(OK_SINK, key="event_id"),
        name="person-events",
        sources=[source],
    )


def route_records(
    df: DataFrame,
    endpoints: Endpoints,
    custom_flow: Flow | None = None,
    *,
    cache: bool | None = False,
    run_id: str | None = None,
) -> RunResult:
    """Run the standard flow, or `custom_flow`, with `df` as its source. See `Source` for `cache`."""
    selected_flow = custom_flow or flow()
    selected_flow = replace(
        selected_flow,
        sources=[replace(source, cache=cache) for source in selected_flow.sources],
    )
    return run_flow(
        df.sparkSession, selected_flow, endpoints, inputs={SOURCE: df}, run_id=run_id
    )


def get_drop_folder(endpoints: Endpoints) -> DropFolder:
    return DropFolder(join_path(endpoints.input_base or endpoints.base, LANDING_PATH))


def read_published_messages(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Read the messages in the person topic."""
    return endpoints.topics.read(spark, [TOPIC])


def get_discard_files(endpoints: Endpoints, job: str | None = None) -> FileSet:
    """Return the file set for the shared discard folder, or for the one used by `build_job_flow(job)`."""
    return json_files(endpoints.location(_discard_path(job) + KO_SINK))


def _discard_path(job: str | None) -> str:
    return f"{DISCARD_PATH.rstrip('/')}-{job}/" if job else DISCARD_PATH


def read_discards(
    spark: SparkSession,
    endpoints: Endpoints,
    schema: StructType = SCHEMA,
    job: str | None = None,
) -> DataFrame:
    """Read the stored discards using `schema` plus the errors column."""
    return get_discard_files(endpoints, job).read(spark, add_errors_to_schema(schema))


def checks() -> list[Check]:
    return bind_checks(SCHEMA, VALIDATIONS)


def is_valid() -> Column:
    return ~any_failed(checks())


def split_by_validity(df: DataFrame) -> ValidationSplit:
    return split(df, checks())


def message_value() -> Column:
    return compact_json(F.struct(*FIELDS))


def error_count_aggs() -> list[Column]:
    """Return the `empty_office` and `null_age` count aggregates. A record can count toward both."""
    failure_conditions = {check.label: check.failed for check in checks()}
    return [
        F.count_if(failure_conditions["office:notEmpty"]).alias("empty_office"),
        F.count_if(failure_conditions["age:notNull"]).alias("null_age"),
    ]


def reject_count_aggs() -> list[Column]:
    """Return the `records`, `discards`, `empty_office` and `null_age` count aggregates."""
    return [
        F.count("*").alias("records"),
        F.count_if(~is_valid()).alias("discards"),
        *error_count_aggs(),
    ]
