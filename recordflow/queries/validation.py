"""Queries that apply validation rules and derived fields to `person_events`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from recordflow.frames import union_with_label
from recordflow.functions import rules
from recordflow.functions.derived import expression
from recordflow.operators.add_fields import NewField, add_fields
from recordflow.operators.keys import anti_join_valid_keys
from recordflow.operators.validate import (
    ERRORS_COLUMN,
    Validation,
    with_validation_results,
    bind_checks,
    validate_array_elements,
    preview,
    validate,
)
from recordflow.plans import person
from recordflow.plans.dataflow import Dataflow
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import run_flow
from recordflow.plans.spec import (
    AddFields,
    FileSink,
    Flow,
    Source,
    Step,
    ValidateFields,
)
from recordflow.plans.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from recordflow.queries import sql_parts as sql
from recordflow.reports.history import find_implausible_ages
from recordflow.reports.references import find_broken_references, find_unlisted_offices
from recordflow.sources.tables import load_table

_EVENTS_SOURCE = Source("events", "person_events.parquet", "PARQUET")
_PERSON_VALIDATION_STEP = ValidateFields("validation", "events", person.VALIDATIONS)


def _build_dataframes(
    spark: SparkSession,
    data_dir: str,
    *steps: Step,
    names: Vocabulary = DEFAULT_VOCABULARY,
) -> dict[str, DataFrame]:
    flow = Flow("events", [_EVENTS_SOURCE], steps, sinks=[])
    return Dataflow(spark, flow, Endpoints(data_dir), vocabulary=names).frames


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's validity and errors, using validations that overlap, are empty or name an unknown rule."""
    events = load_table(spark, data_dir, "person_events")
    validations = [
        Validation("office", ["notNull", "notEmpty"]),
        Validation("name", ["notEmpty", "notNull"]),
        Validation("age", ["notEmpty", "notNull"]),
        Validation("office", ["notEmpty"]),
        Validation("person_id", ["notNull", "positive"]),
        Validation("event_time", []),
    ]
    return with_validation_results(
        events, bind_checks(events.schema, validations)
    ).select("event_id", "is_valid", ERRORS_COLUMN)


_REQUIRED_ERRORS = sql.error_array(
    sql.null_error("office"),
    sql.empty("office"),
    sql.empty("name"),
    sql.null_error("name"),
    sql.null_error("age"),
    sql.null_error("person_id"),
)
REQUIRED_FIELD_ERRORS_SQL = f"""
SELECT event_id, len(errors) = 0 AS is_valid, errors AS {ERRORS_COLUMN}
FROM (SELECT event_id, {_REQUIRED_ERRORS} AS errors FROM person_events)
"""


def validate_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose contact details fail validation. Fields of a null struct are treated as null."""
    validations = [
        Validation("contact", ["notNull"]),
        Validation("contact.email", ["notEmpty"]),
        Validation("contact.address.city", ["notEmpty", "notNull"]),
        Validation("contact.address.postcode", ["notNull"]),
    ]
    invalid = validate(
        load_table(spark, data_dir, "person_events"), validations
    ).invalid
    return invalid.select(
        "event_id",
        "contact.email",
        "contact.address.city",
        "contact.address.postcode",
        ERRORS_COLUMN,
    )


_CONTACT_ERRORS = sql.error_array(
    sql.null_error("contact"),
    sql.empty("contact.email"),
    sql.empty("contact.address.city"),
    sql.null_error("contact.address.city"),
    sql.null_error("contact.address.postcode"),
)
NESTED_FIELD_ERRORS_SQL = f"""
SELECT event_id, contact.email AS email, contact.address.city AS city, contact.address.postcode AS postcode,
       {_CONTACT_ERRORS} AS {ERRORS_COLUMN}
FROM person_events WHERE len({ERRORS_COLUMN}) > 0
"""


def validate_in_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's final branch after identity, then person validation. Each step writes its own discards."""
    identity_validations = [
        Validation("person_id", ["notNull"]),
        Validation("name", ["notEmpty", "notNull"]),
    ]
    steps = [
        ValidateFields("identity", "events", identity_validations),
        replace(_PERSON_VALIDATION_STEP, input="identity_ok"),
    ]
    sinks = [
        FileSink(branch, branch, [person.DISCARD_PATH])
        for branch in ("identity_ko", "validation_ko")
    ]
    endpoints = replace(Endpoints.scratch(spark), input_base=data_dir)
    run = run_flow(spark, Flow("stages", [_EVENTS_SOURCE], steps, sinks), endpoints)

    outputs = {
        sink.name: run.stored(sink.name).select("event_id", ERRORS_COLUMN)
        for sink in sinks
    }
    outputs["validation_ok"] = run.dataflow.frames["validation_ok"].select("event_id")
    return union_with_label(outputs, "branch").select(
        "event_id", "branch", ERRORS_COLUMN
    )


STAGE_OUTCOMES_SQL = f"""
SELECT event_id,
       CASE WHEN len(early) > 0 THEN 'identity_ko' WHEN len(late) > 0 THEN 'validation_ko'
            ELSE 'validation_ok' END AS branch,
       CASE WHEN len(early) > 0 THEN early WHEN len(late) > 0 THEN late END AS {ERRORS_COLUMN}
FROM (SELECT event_id, {sql.error_array(sql.null_error("person_id"), sql.empty("name"), sql.null_error("name"))} AS early,
             {sql.PERSON_ERRORS} AS late
      FROM person_events)
"""


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the built-in rules with blank, range, format and timestamp checks and return the failing events."""
    custom_rules = {
        "notBlank": rules.not_blank(),
        "workingAge": rules.in_range(16, 100),
        "officeCode": rules.has_format("[A-Z]{3,5}"),
        "notAfterArrival": rules.not_after("arrived_at"),
    }
    validations = [
        Validation("name", ["notBlank"]),
        Validation("age", ["notNull", "workingAge"]),
        Validation("office", ["officeCode"]),
        Validation("event_time", ["notAfterArrival"]),
    ]
    frames = _build_dataframes(
        spark,
        data_dir,
        ValidateFields("custom", "events", validations),
        names=Vocabulary(rules=custom_rules),
    )
    return frames["custom_ko"].select("event_id", *person.FIELDS, ERRORS_COLUMN)


_CUSTOM_ERRORS = sql.error_array(
    sql.error_when("trim(name, ' ' || chr(9)) = ''", "name", "blank field"),
    sql.null_error("age"),
    sql.error_when("age NOT BETWEEN 16 AND 100", "age", "out of range"),
    sql.error_when(
        "NOT regexp_full_match(office, '[A-Z]{3,5}')", "office", "bad format"
    ),
    sql.error_when("event_time > arrived_at", "event_time", "future time"),
)
CUSTOM_RULE_ERRORS_SQL = f"""
SELECT event_id, name, age, office, {_CUSTOM_ERRORS} AS {ERRORS_COLUMN} FROM person_events WHERE len({ERRORS_COLUMN}) > 0
"""


def validate_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each element of `assignments` and return one row per rule violation."""
    validations = [
        Validation("office", ["notEmpty", "notNull"]),
        Validation("duty", ["notEmpty"]),
    ]
    events = load_table(spark, data_dir, "person_events")
    # Deduplicate redeliveries after validation, since there are far fewer failures than events.
    return validate_array_elements(
        events, ["event_id"], "assignments", validations
    ).distinct()


LIST_ELEMENT_ERRORS_SQL = f"""
WITH elements AS (
    SELECT event_id, (generate_subscripts(assignments, 1) - 1)::INT AS element_no, unnest(assignments) AS element
    FROM {sql.DISTINCT_EVENTS})
SELECT event_id, element_no, 'assignments.office' AS field,
       CASE WHEN element.office = '' THEN 'Error: empty field' ELSE 'Error: null field' END AS error
FROM elements WHERE coalesce(element.office, '') = ''
UNION ALL
SELECT event_id, element_no, 'assignments.duty', 'Error: empty field' FROM elements WHERE element.duty = ''
"""


def validate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that reference an unknown or closed office, or a person missing from the registry."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("person_events", "offices", "person_registry")
    )
    return find_broken_references(*tables).select(
        "event_id", "person_id", "office", ERRORS_COLUMN
    )


_REFERENCE_ERRORS = sql.error_array(
    sql.error_when(
        "e.office IS NOT NULL AND o.office IS NULL", "office", "unknown value"
    ),
    sql.error_when("o.closed_on <= e.arrived_at::DATE", "office", "closed office"),
    sql.error_when(
        "e.person_id IS NOT NULL AND r.person_id IS NULL", "person_id", "unknown value"
    ),
)
BROKEN_REFERENCES_SQL = f"""
SELECT e.event_id, e.person_id, e.office, {_REFERENCE_ERRORS} AS {ERRORS_COLUMN}
FROM person_events e
LEFT JOIN offices o ON o.office = e.office
LEFT JOIN person_registry r ON r.person_id = e.person_id
WHERE len({ERRORS_COLUMN}) > 0
"""


def diagnose_unlisted_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sender's office values that have no match in `offices` as blank, misspelled or unknown."""
    return find_unlisted_offices(
        load_table(spark, data_dir, "person_events"),
        load_table(spark, data_dir, "offices"),
    )


_NORMALIZED_OFFICE = r"upper(regexp_replace(office, '[\t-\r\p{Z}]', '', 'g'))"
UNLISTED_OFFICES_SQL = f"""
WITH used AS (
    SELECT sender, office, {_NORMALIZED_OFFICE} AS bare, count(*) AS records
    FROM person_events ANTI JOIN offices USING (office) WHERE office IS NOT NULL GROUP BY ALL),
distances AS (
    SELECT DISTINCT bare, listed_office, damerau_levenshtein(bare, code) AS distance
    FROM used, (SELECT {_NORMALIZED_OFFICE} AS code, office AS listed_office FROM offices) WHERE bare <> '' AND code <> ''),
codes AS (
    SELECT bare, listed_office FROM distances WHERE distance <= 1
    QUALIFY count(*) OVER (PARTITION BY bare ORDER BY distance) = 1)
SELECT sender, office, records,
       CASE WHEN bare = '' THEN 'blank' WHEN listed_office IS NULL THEN 'unknown' ELSE 'misspelt' END AS diagnosis,
       listed_office
FROM used LEFT JOIN codes USING (bare)
"""


def validate_age_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose age is out of range or inconsistent with the person's previous in-range age."""
    return find_implausible_ages(load_table(spark, data_dir, "person_events"))


IMPLAUSIBLE_AGES_SQL = f"""
WITH compared AS (
    SELECT *, age BETWEEN 16 AND 100 AS believable,
           last_value(if(believable, {{'id': event_id, 'age': age, 'day': arrived_at::DATE}}, NULL) IGNORE NULLS)
               OVER (PARTITION BY person_id ORDER BY arrived_at, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM {sql.DISTINCT_EVENTS} WHERE person_id IS NOT NULL AND age IS NOT NULL)
SELECT event_id, person_id, age, previous.id AS previous_id, previous.age AS previous_age,
       [{{'field': 'age', 'error': if(believable, 'Error: implausible change', 'Error: implausible age')}}] AS {ERRORS_COLUMN}
FROM compared
WHERE NOT believable OR age::HUGEINT - previous.age NOT BETWEEN 0 AND (arrived_at::DATE - previous.day) // 365 + 1
"""


def invalid_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose `person_id` is null or has no valid event."""
    events = load_table(spark, data_dir, "person_events").select(
        "event_id", "person_id", *person.FIELDS
    )
    return anti_join_valid_keys(events, person.checks(), "person_id")


EVENTS_WITHOUT_VALID_KEY_SQL = f"""
SELECT event_id, person_id, name, age, office
FROM person_events ANTI JOIN (SELECT person_id FROM person_events WHERE {sql.IS_VALID}) USING (person_id)
"""


def preview_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 whole events of each branch."""
    frames = _build_dataframes(spark, data_dir, _PERSON_VALIDATION_STEP)
    preview_rows = preview(
        {branch: frames[branch] for branch in _PERSON_VALIDATION_STEP.outputs}
    )
    return preview_rows.select("branch", "event_id", *person.FIELDS, ERRORS_COLUMN)


def stamp_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with the processing timestamp added as `dt`."""
    valid = person.split_by_validity(load_table(spark, data_dir, "person_events")).valid
    return add_fields(
        valid.select("event_id", "person_id", *person.FIELDS),
        [NewField("dt", "current_timestamp")],
    )


def add_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim `office` on valid events and add `arrival_day`, `route` (using the trimmed office) and `dt`."""
    custom_functions = {
        "trimmed_office": expression("nullif(trim(office), '')"),
        "day_of_arrival": expression("cast(arrived_at AS date)"),
        "sender_route": expression("concat(sender, '/', coalesce(office, 'none'))"),
    }
    fields = [
        NewField("office", "trimmed_office"),
        NewField("arrival_day", "day_of_arrival"),
        NewField("route", "sender_route"),
        NewField("dt", "current_timestamp"),
    ]
    add_fields_step = AddFields("derived", "validation_ok", fields)
    frames = _build_dataframes(
        spark,
        data_dir,
        _PERSON_VALIDATION_STEP,
        add_fields_step,
        names=Vocabulary(functions=custom_functions),
    )
    return frames["derived"].select(
        "event_id", *person.FIELDS, "arrival_day", "route", "dt"
    )
