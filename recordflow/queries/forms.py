"""Queries that validate wide intake forms against the rule sets in `field_rules` and profile their columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import materialize
from recordflow.functions.times import start_of_day
from recordflow.operators.keys import find_duplicate_keys
from recordflow.operators.validate import (
    ERRORS_COLUMN,
    Check,
    with_validation_results,
    bind_checks,
)
from recordflow.reports import fields, rules
from recordflow.session import new_scratch_path
from recordflow.sources.tables import load_rule_set, load_table
from recordflow.storage import join_path


def _load_checks(forms_df: DataFrame, data_dir: str, name: str) -> list[Check]:
    """Bind the named rule set to the form schema. Schemas vary by form version, so missing fields count as null."""
    validations = load_rule_set(
        load_table(forms_df.sparkSession, data_dir, "field_rules"), name
    )
    return bind_checks(forms_df.schema, validations, absent_is_null=True)


# Unpivot to one row per form and column. Only string columns can have the text ''.
_CELLS_CTE = """
cells AS (
    SELECT id AS form_id, path, cell.text AS text, cell.is_string AS is_string
    FROM (UNPIVOT (SELECT form_id AS id, {'text': COLUMNS(*)::VARCHAR, 'is_string': typeof(COLUMNS(*)) = 'VARCHAR'}
                   FROM person_forms)
          ON COLUMNS(* EXCLUDE id) INTO NAME path VALUE cell))"""

_FAILURES_CTE = f"""{_CELLS_CTE},
members AS (
    SELECT form_id, path, text FROM cells
    UNION ALL SELECT form_id, 'emergency.name', emergency.name FROM person_forms
    UNION ALL SELECT form_id, 'emergency.phone', emergency.phone FROM person_forms),
checks AS (
    SELECT rule_set, field, rule, min(rule_id) AS rule_id
    FROM (SELECT *, unnest(validations) AS rule FROM field_rules)
    WHERE rule IN ('notEmpty', 'notNull') GROUP BY ALL),
asked AS (SELECT form_id, unnest((SELECT list(checks) FROM checks), recursive := true) FROM person_forms),
failures AS (
    SELECT a.*, a.field || ':' || a.rule AS label
    FROM asked a LEFT JOIN members m ON m.form_id = a.form_id AND m.path = lower(a.field)
    WHERE CASE a.rule WHEN 'notEmpty' THEN m.text = '' ELSE m.text IS NULL END)"""


def validate_wide_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's validation result and errors under the current rule set."""
    forms_df = load_table(spark, data_dir, "person_forms")
    return with_validation_results(
        forms_df, _load_checks(forms_df, data_dir, "current")
    ).select("form_id", "is_valid", ERRORS_COLUMN)


FORM_ERRORS_SQL = f"""
WITH {_FAILURES_CTE},
lists AS (
    SELECT form_id, list({{'field': field, 'error': if(rule = 'notEmpty', 'Error: empty field', 'Error: null field')}}
                         ORDER BY rule_id) AS errors
    FROM failures WHERE rule_set = 'current' GROUP BY form_id)
SELECT form_id, errors IS NULL AS is_valid, coalesce(errors, []) AS {ERRORS_COLUMN}
FROM person_forms LEFT JOIN lists USING (form_id)
"""


def validate_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forms with a duplicate `person_id`, each with the ID of that person's first form, which is retained."""
    duplicates_df = find_duplicate_keys(
        load_table(spark, data_dir, "person_forms"),
        "person_id",
        "form_id",
        ["received_at"],
    )
    renamed_df = duplicates_df.withColumnsRenamed(
        {"kept_id": "kept_form_id", "key_records": "key_forms"}
    )
    return renamed_df.select(
        "form_id", "person_id", "kept_form_id", "key_forms", ERRORS_COLUMN
    )


REPEATED_FORMS_SQL = f"""
SELECT form_id, person_id,
       first(form_id) OVER (PARTITION BY person_id ORDER BY received_at, form_id) AS kept_form_id,
       count(*) OVER (PARTITION BY person_id) AS key_forms,
       [{{'field': 'person_id', 'error': 'Error: repeated key'}}] AS {ERRORS_COLUMN}
FROM person_forms WHERE person_id IS NOT NULL QUALIFY form_id <> kept_form_id
"""


def count_failures_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forms that fail each current rule, and those that fail only that rule."""
    forms_df = load_table(spark, data_dir, "person_forms")
    return rules.compute_failures_by_rule(
        forms_df, _load_checks(forms_df, data_dir, "current")
    )


FAILURES_BY_RULE_SQL = f"""
WITH {_FAILURES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY rule_set, form_id) AS together FROM failures)
SELECT field, rule, count(form_id) AS failures, count(*) FILTER (together = 1) AS sole_failures,
       count(form_id) / nullif((SELECT count(*) FROM person_forms), 0) AS failure_rate
FROM checks LEFT JOIN counted USING (rule_set, field, rule)
WHERE rule_set = 'current' GROUP BY field, rule
"""


def count_error_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forms per combination of failed current rules, to distinguish isolated errors from abandoned forms."""
    forms_df = load_table(spark, data_dir, "person_forms")
    combinations_df = rules.compute_error_combinations(
        forms_df, _load_checks(forms_df, data_dir, "current"), "form_id"
    )
    return combinations_df.withColumnsRenamed(
        {"records": "forms", "first_id": "first_form_id"}
    )


ERROR_COMBINATIONS_SQL = f"""
WITH {_FAILURES_CTE}
SELECT combination, count(*) AS forms, min(form_id) AS first_form_id
FROM (SELECT form_id, string_agg(label, '|' ORDER BY label) AS combination
      FROM failures WHERE rule_set = 'current' GROUP BY form_id)
GROUP BY combination
"""


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms whose errors or validity would change under the proposed rule set."""
    forms_df = load_table(spark, data_dir, "person_forms")
    current_checks, proposed_checks = (
        _load_checks(forms_df, data_dir, name) for name in ("current", "proposed")
    )
    return rules.diff_validation_results(
        forms_df, current_checks, proposed_checks, "form_id"
    )


CHANGED_VERDICTS_SQL = f"""
WITH {_FAILURES_CTE},
sides AS (
    SELECT form_id, label, bool_or(rule_set = 'current') AS fails_now, bool_or(rule_set = 'proposed') AS fails_then
    FROM failures GROUP BY ALL)
SELECT form_id, NOT bool_or(fails_now) AS valid_now, NOT bool_or(fails_then) AS valid_proposed,
       coalesce(string_agg(label, '|' ORDER BY label) FILTER (fails_then AND NOT fails_now), '') AS gained,
       coalesce(string_agg(label, '|' ORDER BY label) FILTER (fails_now AND NOT fails_then), '') AS lost
FROM sides GROUP BY form_id HAVING bool_or(fails_now <> fails_then)
"""


def profile_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and whitespace-only values in each form column."""
    return fields.compute_field_completeness(
        load_table(spark, data_dir, "person_forms")
    )


FIELD_COMPLETENESS_SQL = f"""
WITH {_CELLS_CTE}
SELECT column_name AS field, count(form_id) AS records, count(form_id) - count(text) AS null_values,
       count(*) FILTER (text = '') AS empty_values,
       count(*) FILTER (text <> '' AND trim(text, ' ' || chr(9)) = '') AS blank_values,
       (max(length(text)) FILTER (is_string))::INT AS max_length
FROM (DESCRIBE person_forms) LEFT JOIN cells ON path = column_name GROUP BY column_name
"""


def detect_field_drift(
    spark: SparkSession, data_dir: str, later_from: date | None = None
) -> DataFrame:
    """Detect significant drift in each column's missing-value rate since `later_from` (default: the last week)."""
    forms_df = load_table(spark, data_dir, "person_forms")
    later_from = (
        later_from
        or fields.find_last_week_start(forms_df, "received_at")
        or date.today()
    )
    return fields.compute_field_drift(
        forms_df, F.col("received_at") < start_of_day(later_from)
    )


FIELD_DRIFT_SQL = f"""
WITH {_CELLS_CTE},
busy_days AS (
    SELECT received_at::DATE AS day FROM person_forms GROUP BY day QUALIFY 10 * count(*) >= median(count(*)) OVER ()),
gaps AS (
    SELECT path AS field, received_at < (SELECT max(day) - 6 FROM busy_days) AS past,
           (trim(coalesce(text, ''), ' ' || chr(9)) = '')::INT AS gap
    FROM cells JOIN (SELECT form_id, received_at FROM person_forms) USING (form_id)),
shares AS (
    SELECT field, sum(gap) FILTER (past) / count(*) FILTER (past) AS past_share,
           sum(gap) FILTER (NOT past) / count(*) FILTER (NOT past) AS later_share, sum(gap) / count(*) AS pooled,
           1 / count(*) FILTER (past) + 1 / count(*) FILTER (NOT past) AS scarcity
    FROM gaps GROUP BY field)
SELECT field, past_share, later_share,
       (later_share - past_share) / nullif(sqrt(pooled * (1 - pooled) * scarcity), 0) AS z_score,
       CASE WHEN past_share + later_share IS NULL THEN 'unknown'
            WHEN z_score >= 3.5 THEN 'worse' WHEN z_score <= -3.5 THEN 'better' ELSE 'stable' END AS drift
FROM shares
"""


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which string values occur in at least 1% of forms per column, exposing placeholders such as N/A."""
    frequent_df = fields.estimate_frequent_values(
        load_table(spark, data_dir, "person_forms")
    )
    return frequent_df.withColumnRenamed("estimated_records", "estimated_forms")


def suggest_rules(
    spark: SparkSession,
    data_dir: str,
    later_from: date = date(2025, 3, 22),
    validations_file: str | None = None,
) -> DataFrame:
    """Infer rules from historical forms, evaluate them on later forms, and write them as a `validations` list."""
    forms_df = load_table(spark, data_dir, "person_forms")
    inferred_df = rules.infer_rules(
        forms_df,
        F.col("received_at") < start_of_day(later_from),
        ["form_id", "received_at"],
    )
    suggestions_df = materialize(inferred_df, "suggested-rules")
    location = validations_file or join_path(
        new_scratch_path(spark, "suggested-rules"), "validations.json"
    )
    rules.write_validations(suggestions_df, location)
    return suggestions_df


SUGGESTED_RULES_SQL = f"""
WITH {_CELLS_CTE},
trials AS (
    SELECT form_id, path AS field, 'notNull' AS rule, text IS NULL AS fails
    FROM cells WHERE path NOT IN ('form_id', 'received_at')
    UNION ALL SELECT form_id, path, 'notEmpty', text = '' FROM cells WHERE is_string)
SELECT field, rule, count(*) FILTER (fails AND past) AS past_failures,
       count(*) FILTER (fails AND NOT past) AS later_failures,
       100 * later_failures <= count(*) FILTER (NOT past) AS holds
FROM trials JOIN (SELECT form_id, received_at < '2025-03-22' AS past FROM person_forms) USING (form_id)
GROUP BY field, rule HAVING bool_or(past) AND 100 * past_failures <= count(*) FILTER (past)
"""
