"""DuckDB SQL fragments shared by the query modules."""

from __future__ import annotations

IS_VALID = "(office IS DISTINCT FROM '' AND age IS NOT NULL)"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM person_events)"
NON_BLANK_LINES = "(SELECT * FROM person_lines WHERE trim(line, ' ' || chr(9)) <> '')"


def error_when(condition: str, field: str, error: str) -> str:
    return f"CASE WHEN {condition} THEN {{'field': '{field}', 'error': 'Error: {error}'}} END"


def empty(field: str) -> str:
    return error_when(f"{field} = ''", field, "empty field")


def null_error(field: str) -> str:
    return error_when(f"{field} IS NULL", field, "null field")


def error_array(*error_exprs: str) -> str:
    return f"list_filter([{', '.join(error_exprs)}], lambda entry: entry IS NOT NULL)"


def try_cast_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,18}}') THEN {expr}::BIGINT END"


def json_object(**fields: str) -> str:
    """Build SQL for a compact JSON object, omitting null fields. Each expression must evaluate to JSON text."""
    pairs = ", ".join(f"""'"{name}":' || {value}""" for name, value in fields.items())
    return f"'{{' || concat_ws(',', {pairs}) || '}}'"


def parse_person_json(relation: str, json_column: str) -> str:
    """Build a subquery adding `doc` (`json_column` if it is a JSON object) and its `name`, `age` and `office`."""
    return f"""(
    SELECT *, doc ->> 'name' AS name, doc ->> 'office' AS office,
           CASE WHEN json_type(doc, 'age') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'age' AS BIGINT) END AS age
    FROM (SELECT *, CASE WHEN try(json_type({json_column})) = 'OBJECT' THEN {json_column} END AS doc FROM {relation}))"""


PERSON_ERRORS = error_array(empty("office"), null_error("age"))
PERSON_MESSAGE = json_object(name="to_json(name)", age="age", office="to_json(office)")
LINE_RECORDS = parse_person_json(NON_BLANK_LINES, "line")
LOGGED_MESSAGES = parse_person_json("topic_log", "msg_value")
