"""Queries over raw uploaded files, stored one row per line in `person_lines` and `partner_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.frames import materialize
from recordflow.jobs.gate import gate_files
from recordflow.jobs.original_files import route_original_files
from recordflow.jobs.quarantine import route_with_quarantine
from recordflow.models.file_profiles import (
    build_file_profiles,
    score_files,
    fit_baseline_profiles,
)
from recordflow.operators.keys import subtract_valid_records
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.queries import sql_parts as sql
from recordflow.reports.estimates import estimate_reject_rate
from recordflow.reports.members import detect_schema_drift, infer_json_field_types
from recordflow.reports.recovery import recover_records
from recordflow.reports.resent_files import compute_file_novelty, resent_files
from recordflow.sources.json_lines import parse_lines
from recordflow.sources.tables import load_table


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "person_lines")


def load_person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank lines as person records, keeping malformed or mistyped lines in `corrupt_record`."""
    return parse_lines(
        _load_lines(spark, data_dir),
        person.SCHEMA,
        keep=["line_id"],
        unfit_as="corrupt_record",
    )


_MISTYPED_AGE = "(age IS NULL AND json_type(doc, 'age') <> 'NULL')"
PERSON_RECORDS_SQL = f"""
SELECT line_id, name, age, office, CASE WHEN doc IS NULL OR {_MISTYPED_AGE} THEN line END AS corrupt_record
FROM {sql.LINE_RECORDS}
"""


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each folder's JSON fields, widening each field's type to fit all of its values."""
    return infer_json_field_types(_load_lines(spark, data_dir))


MEMBER_TYPES_SQL = f"""
WITH kinds AS (
    SELECT folder, m.key AS member,
           CASE WHEN m.type = 'NULL' OR m.value::VARCHAR = '""' THEN NULL
                WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type = 'OBJECT' THEN 'struct'
                WHEN m.type IN ('ARRAY', 'BOOLEAN') THEN lower(m.type)
                WHEN NOT regexp_full_match(m.value::VARCHAR, '-?[0-9]+') THEN 'double'
                WHEN try_cast(m.value::VARCHAR AS BIGINT) IS NULL THEN 'decimal' ELSE 'bigint' END AS kind
    FROM {sql.LINE_RECORDS}, LATERAL json_each(doc) m
    UNION ALL SELECT folder, '_corrupt_record', 'string' FROM {sql.LINE_RECORDS} WHERE doc IS NULL)
SELECT folder, member,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'decimal')) THEN 'decimal'
            WHEN bool_and(kind IN ('bigint', 'decimal', 'double')) THEN 'double' ELSE 'string' END AS member_type,
       count(*) AS occurrences
FROM kinds GROUP BY folder, member
"""


def quarantine_unreadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all lines, quarantining those that fail to parse, and return each line's destination."""
    return route_with_quarantine(_load_lines(spark, data_dir), Endpoints.scratch(spark))


LINE_ROUTES_SQL = f"""
SELECT line_id, folder, file_name, line_no,
       CASE WHEN reason IS NOT NULL THEN 'quarantine' WHEN {sql.IS_VALID} THEN 'message' ELSE 'discard' END AS route,
       reason, CASE WHEN reason IS NOT NULL THEN line END AS raw_line
FROM (SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN {_MISTYPED_AGE} THEN 'mistyped age' END AS reason
      FROM {sql.LINE_RECORDS})
"""


def invalid_by_subtraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct invalid person records by subtracting the valid records from the input."""
    return subtract_valid_records(
        parse_lines(_load_lines(spark, data_dir), person.SCHEMA), person.checks()
    )


RECORDS_MINUS_VALID_SQL = f"""
WITH records AS (SELECT name, age, office FROM {sql.LINE_RECORDS})
SELECT * FROM records EXCEPT SELECT * FROM records WHERE {sql.IS_VALID}
"""


def gate_files_by_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route files with at most 20% invalid records and return the quality gate result for every file."""
    return gate_files(_load_lines(spark, data_dir), Endpoints.scratch(spark))


FILE_VERDICTS_SQL = f"""
SELECT l.folder, l.file_name, count(r.line_id) AS records,
       count(r.line_id) FILTER (NOT {sql.IS_VALID}) AS invalid_records,
       CASE WHEN records = 0 THEN 'empty' WHEN 5 * invalid_records > records THEN 'held' ELSE 'accepted' END AS verdict,
       if(verdict = 'accepted', records - invalid_records, 0) AS messages
FROM person_lines l LEFT JOIN {sql.LINE_RECORDS} r ON r.line_id = l.line_id
GROUP BY l.folder, l.file_name
"""


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each file to the earliest file with identical content in the same folder."""
    return resent_files(_load_lines(spark, data_dir))


RESENT_FILES_SQL = """
WITH files AS (
    SELECT folder, file_name, list(line ORDER BY line_no) AS content, max(landed_at) AS landed_at
    FROM person_lines GROUP BY folder, file_name)
SELECT folder, file_name, len(content) AS line_count,
       first(file_name) OVER (PARTITION BY folder, content ORDER BY landed_at, file_name) AS original_name,
       file_name <> original_name AS is_resend
FROM files
"""


def route_without_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route files, skipping duplicates of earlier files, and return counts per folder."""
    return route_original_files(_load_lines(spark, data_dir), Endpoints.scratch(spark))


ORIGINAL_FILE_ACCOUNTS_SQL = f"""
SELECT folder, count(DISTINCT file_name) FILTER (is_resend) AS skipped_files,
       count(line_id) FILTER (NOT is_resend AND {sql.IS_VALID}) AS messages,
       count(line_id) FILTER (NOT is_resend AND NOT {sql.IS_VALID}) AS discards
FROM ({RESENT_FILES_SQL}) LEFT JOIN {sql.LINE_RECORDS} USING (folder, file_name)
GROUP BY folder HAVING skipped_files + messages + discards > 0
"""


def measure_file_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new records in each file to detect reordered or truncated resends."""
    return compute_file_novelty(_load_lines(spark, data_dir))


FILE_NOVELTY_SQL = f"""
WITH per_source AS (
    SELECT folder, file_name, source, count(*) AS lines
    FROM (SELECT *, first(file_name) OVER (PARTITION BY folder, line ORDER BY landed_at, file_name) AS source
          FROM {sql.NON_BLANK_LINES})
    GROUP BY ALL)
SELECT folder, file_name, sum(lines)::BIGINT AS records,
       coalesce(max(lines) FILTER (source = file_name), 0) AS new_records,
       first(source ORDER BY lines DESC, source) FILTER (source <> file_name) AS main_source,
       coalesce(max(lines) FILTER (source <> file_name), 0) AS source_records, 20 * new_records <= records AS is_stale
FROM per_source GROUP BY folder, file_name
"""


def recover_misshapen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast quoted ages to numbers, fill null `office` from `site`, and return the changed records revalidated."""
    return recover_records(_load_lines(spark, data_dir), keep=["line_id", "sender"])


RECOVERED_RECORDS_SQL = f"""
WITH offers AS (
    SELECT *, {sql.IS_VALID} AS was_valid, if(office IS NULL, doc ->> 'site', NULL) AS site,
           if(age IS NULL, {sql.try_cast_bigint("(doc ->> 'age')")}, NULL) AS quoted_age
    FROM {sql.LINE_RECORDS})
SELECT *, {sql.IS_VALID} AS is_valid
FROM (SELECT line_id, sender, name, coalesce(age, quoted_age) AS age, coalesce(office, site) AS office,
             quoted_age IS NOT NULL AS age_unquoted, site IS NOT NULL AS office_renamed, was_valid
      FROM offers WHERE quoted_age IS NOT NULL OR site IS NOT NULL)
"""


def detect_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a sender adds or removes a JSON field, e.g. by renaming `office`."""
    return detect_schema_drift(_load_lines(spark, data_dir))


MEMBER_DRIFT_SQL = f"""
WITH objects AS (SELECT sender, landed_at::DATE AS day, doc FROM {sql.LINE_RECORDS} WHERE doc IS NOT NULL),
seen AS (
    SELECT sender, day, member, count(*) AS member_lines
    FROM (SELECT sender, day, unnest(list_distinct(json_keys(doc))) AS member FROM objects) GROUP BY ALL),
steps AS (
    SELECT sender, day AS landing_day, lag(day) OVER (PARTITION BY sender ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT sender, day FROM objects) QUALIFY previous_day IS NOT NULL)
SELECT steps.sender, landing_day, member, previous_day,
       if(min(day) = landing_day, 'added', 'removed') AS drift, min(member_lines) AS member_lines
FROM steps JOIN seen ON seen.sender = steps.sender AND day IN (landing_day, previous_day)
GROUP BY steps.sender, landing_day, member, previous_day HAVING count(*) = 1
"""


def sample_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each folder's reject rate from a 10% sample, as a cheap check before the full run."""
    return estimate_reject_rate(_load_lines(spark, data_dir))


def score_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file that passes the quality gate against its sender's baseline and report what deviates."""
    return _profile_and_score_files(_load_lines(spark, data_dir))


def score_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partner files that pass validation but look like faulty exports, and report what deviates."""
    return _profile_and_score_files(load_table(spark, data_dir, "partner_lines"))


def _profile_and_score_files(lines: DataFrame) -> DataFrame:
    profiles = materialize(build_file_profiles(lines), "file-profiles")
    return score_files(
        profiles, materialize(fit_baseline_profiles(profiles), "usual-profiles")
    )
