"""Small person tables with edge-case values, ties and hot keys. All rows are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet

from tests.support import EVENT_SCHEMA, LINE_SCHEMA, make_arrow_table

TEXTS = [
    None,
    "",
    " ",
    "\t",
    " padded ",
    "N/A",
    "null",
    '"',
    'say "hi", twice',
    "back\\slash\\",
    "\\N",
    "two\nlines",
    "cr\r\nlf\r",
    "\x00\x1f\x7f",
    "#hash",
    "Zo\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Zoe\N{COMBINING ACUTE ACCENT}",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{GRINNING FACE}\N{LINE SEPARATOR}",
]
OFFICES = [
    "RIO",
    "RIO",
    "RIO",
    "OSLO",
    "OSLO",
    "SHUT",
    "",
    "",
    None,
    " ",
    "rio",
    " RIO",
    "RIO\n",
    "TOOLONG",
]
AGES = [None, None, -1, 0, 15, 16, 30, 30, 30, 41, 100, 101, 2**63 - 1]

# Deliberately malformed or unusual lines.
LINES = [
    "",
    " \t",
    "\f",
    "{}",
    " { } ",
    "[]",
    "null",
    "17",
    '"text"',
    "name;age;office",
    '{"name":"cut',
    '{"name":"cut","age":3',
    '{"age":3,"contact":{"office":"inner"}',
    '[{"name":"in a list","age":1},{"name":"too","age":2}]',
    '{"name":"first","age":1}{"name":"glued","age":2}',
    '{"name":"junk after","age":1} junk',
    '{"name":"brace after","age":1}}',
    '{"name":"bad escape \\q","age":1}',
    ' \t{"name":"padded","age":5,"office":"RIO"}\t ',
    '{"name":"quoted","age":"36","office":"RIO"}',
    '{"name":"empty age","age":"","office":""}',
    '{"name":"fraction","age":40.0}',
    '{"name":"exponent","age":1e2}',
    '{"name":"boolean","age":true}',
    '{"name":"huge","age":9223372036854775808}',
    '{"name":"least","age":-9223372036854775808}',
    '{"name":"nested age","age":{"age":3,"name":"inner"},"office":"RIO"}',
    '{"name":{"first":"A"},"age":7,"office":[1,"b"]}',
    '{"name":true,"age":7,"office":344}',
    '{"Name":"other case","AGE":7,"Office":""}',
    '{"name":"Zo\\u00e9 \\ud83d\\ude00 \\n \\/","age":7,"office":null}',
    '{"age":8,"contact":{"office":""},"tags":[],"fax":null}',
    '{"age":8,"contact":"","odd.name `x`":1,"":2,"line":"x","record":{}}',
]
# Lines in which each JSON field has a consistent type, apart from empty strings.
WELL_FORMED_LINES = [
    '{"age":1,"big":1,"rate":1,"flag":true,"contact":{"email":"a"},"skills":["a"]}',
    '{"age":"","big":123456789012345678901234567890,"rate":2.5,"flag":"","contact":{},"skills":[]}',
]

_START = datetime(2025, 3, 1)

SCHEMAS = {
    "person_lines": LINE_SCHEMA,
    "person_events": EVENT_SCHEMA,
    "person_forms": "form_id bigint, person_id bigint, received_at timestamp_ntz, name string, age bigint,"
    " office string, country string, remarks string, weekly_hours double, is_remote boolean,"
    " skills array<string>, emergency struct<name string, phone string>",
    "person_registry": "person_id bigint, name string, age bigint, office string, updated_at timestamp_ntz",
    "person_fixes": "fix_id bigint, event_id bigint, field string, new_value string, fixed_at timestamp_ntz",
    "topic_log": "log_offset bigint, topic string, log_partition int, logged_at timestamp_ntz, msg_key string,"
    " msg_value string",
    "offices": "office string, city string, closed_on date",
    "field_rules": "rule_id bigint, rule_set string, field string, validations array<string>",
}


def write(output_dir: Path, with_rows: bool = True, seed: int = 1) -> str:
    """Write all tables, splitting each randomly across three files so that Spark reads multiple partitions."""
    rng = random.Random(seed)
    for name, ddl in SCHEMAS.items():
        rows = list(_ROW_GENERATORS[name](rng)) if with_rows else []
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pyarrow.parquet.write_table(
                make_arrow_table(rows[part::3], ddl),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def _random_timestamp(dice: random.Random) -> datetime:
    """Return a timestamp biased toward ties, day boundaries, exact ten-minute intervals and New York's DST gap."""
    day = dice.choice([0, 1, 6, 7, 8, 8, 8, 9, 13, 14, 15, 16, 20, 21, 27])
    minutes = dice.choice([0, 0, 110, 120, 130, 140, 150, 170, 180])
    return _START + timedelta(
        days=day, minutes=minutes, microseconds=dice.choice([0, 0, 0, 1, -1])
    )


def _random_person_line(dice: random.Random) -> str:
    record = {
        "name": dice.choice(TEXTS),
        "age": dice.choice(AGES),
        "office": dice.choice(OFFICES),
    }
    return json.dumps(record, ensure_ascii=dice.random() < 0.5)


def _generate_lines(dice: random.Random):
    valid_line = '{"name":"A","age":1,"office":"RIO"}'
    invalid_line = '{"name":"B","office":"RIO"}'
    files = {
        ("hr", "all-20250301-1.jsonl"): LINES,
        ("hr", "again-20250319-2.jsonl"): LINES,
        ("hr", "reordered-20250320-3.jsonl"): LINES[::-1],
        ("hr", "cut-20250301-4.JSONL"): LINES[:-1],
        ("legacy", "all-20250301-1.jsonl"): LINES,
        ("portal", "a fifth+100%41-2025030x-.jsonl"): [valid_line] * 4
        + [invalid_line, ""],
        ("portal", "a=quarter [1] {b,c}?.json"): [valid_line] * 3 + [invalid_line],
        ("portal", "\N{LATIN SMALL LETTER N WITH TILDE}-20250311-#.jsonl"): [
            valid_line,
            valid_line,
        ],
        ("portal", "twice.jsonl.tmp"): [invalid_line, invalid_line],
        ("only blanks", "blank.jsonl"): ["", " "],
        ("k=v[1]*", "tidy.jsonl"): WELL_FORMED_LINES,
        ("renamed", "site.jsonl"): ['{"site":"RIO"}'],
    }
    for i in range(25):
        lines = [
            dice.choice(LINES) if dice.random() < 0.1 else _random_person_line(dice)
            for _ in range(dice.randint(1, 12))
        ]
        files[dice.choice(["hr", "portal"]), f"s-202503{i:02d}-x.jsonl"] = lines
        files["portal", f"copy-{i}.jsonl"] = [valid_line]
    line_id = 0
    for (folder, file_name), lines in files.items():
        sender = dice.choice("abA")
        landed_at = _random_timestamp(dice)
        line_no = 0
        for line in lines:
            line_id = line_id + 3
            line_no = line_no + dice.choice([1, 1, 1, 2, 9000])
            yield line_id, folder, file_name, line_no, sender, (
                _random_timestamp(dice) if dice.random() < 0.1 else landed_at
            ), line


def _generate_events(dice: random.Random):
    delays = [
        timedelta(hours=24),
        timedelta(minutes=-5),
        timedelta(seconds=1.5),
        timedelta(0),
        timedelta(days=20200),
    ]
    for event_id in range(-5, 400):
        arrived_at = _random_timestamp(dice)
        delay = dice.choice(delays) + timedelta(microseconds=dice.choice([0, 0, 1, -1]))
        address = dice.choice(
            [None, {"city": dice.choice(TEXTS[:5]), "postcode": dice.choice(TEXTS[:5])}]
        )
        assignment = {"office": dice.choice(OFFICES), "duty": dice.choice(TEXTS[:4])}
        event = (
            event_id,
            dice.choice(
                [
                    None,
                    1,
                    1,
                    dice.randint(2, 20),
                    dice.randint(2, 20),
                    dice.randint(21, 200),
                ]
            ),
            dice.choice(["a", "a", "a", "A", "a ", ""]),
            arrived_at,
            None if dice.random() < 0.1 else arrived_at - delay,
            dice.choice([dice.choice(TEXTS), "same"]),
            dice.choice(AGES),
            dice.choice(OFFICES),
            dice.choice([None, {"email": dice.choice(TEXTS[:5]), "address": address}]),
            dice.choice(
                [None, [], [None], [assignment], [assignment, None, assignment]]
            ),
            (
                dice.choice(
                    [
                        None,
                        None,
                        0,
                        event_id,
                        event_id + 1,
                        event_id - 1,
                        event_id - 1,
                        -99,
                    ]
                )
                if event_id < 360
                else event_id - 1
            ),
        )
        yield from [event] * (40 if event_id == 7 else dice.choice([1, 1, 1, 2]))


def _generate_forms(dice: random.Random):
    for form_id in range(300):
        received_at = _random_timestamp(dice)
        yield (
            form_id,
            dice.choice([None, 1, dice.randint(2, 150)]),
            received_at,
            dice.choice(TEXTS),
            dice.choice(AGES),
            dice.choice(OFFICES),
            "" if received_at.day > 25 else "NO",
            None,
            dice.choice([float("nan"), 0.0, 37.5]),
            dice.choice([None, False, True]),
            dice.choice([None, [], [""], [None]]),
            dice.choice(
                [None, {"name": None, "phone": None}, {"name": "", "phone": "1"}]
            ),
        )


def _generate_registry(dice: random.Random):
    for person_id in range(0, 220, 2):
        updated_at = dice.choice(
            [None, _random_timestamp(dice), _random_timestamp(dice)]
        )
        yield person_id, dice.choice(TEXTS), dice.choice(AGES), dice.choice(
            OFFICES
        ), updated_at


def _generate_fixes(dice: random.Random):
    values = [
        None,
        "",
        "RIO",
        "7",
        "-007",
        "+7",
        " 7",
        "7\n",
        "7.0",
        "9" * 18,
        "1" * 19,
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    for fix_id in range(900):
        field = dice.choice(["name", "age", "age", "office", "Age", "fax", None])
        yield fix_id, dice.randint(0, 420), field, dice.choice(
            values
        ), _START + timedelta(minutes=dice.randint(0, 1))


def _generate_topic_log(dice: random.Random):
    for topic in ("person", "Person"):
        for partition in range(2):
            for offset in range(90):
                value = dice.choice(
                    [
                        None,
                        dice.choice(LINES),
                        _random_person_line(dice),
                        '{\n"age": 30, "name": "same"\n}\n',
                    ]
                )
                yield offset, topic, partition, _random_timestamp(dice), dice.choice(
                    TEXTS
                ), value


def _generate_rules(_dice: random.Random):
    rules = [
        ("current", "office", ["notEmpty", "notEmpty"]),
        ("current", "Office", ["notEmpty"]),
        ("current", "age", ["notEmpty", "notNull", None, "positive"]),
        ("current", "Emergency.Name", ["notEmpty"]),
        ("current", "weekly_hours", ["notNull", "notEmpty"]),
        ("current", "skills", ["notEmpty", "NOTNULL"]),
        ("current", "fax", ["notEmpty"]),
        ("current", "name", None),
        ("current", "office", ["notNull", "notEmpty"]),
        ("Current", "name", ["notNull"]),
        ("proposed", "office", ["notEmpty"]),
        ("proposed", "emergency.phone", ["notNull"]),
        ("proposed", "name.first `x`", ["notEmpty"]),
        ("proposed", "is_remote", ["notNull"]),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


_ROW_GENERATORS = {
    "person_lines": _generate_lines,
    "person_events": _generate_events,
    "person_forms": _generate_forms,
    "person_registry": _generate_registry,
    "person_fixes": _generate_fixes,
    "topic_log": _generate_topic_log,
    "offices": lambda _dice: [
        ("RIO", "Rio", None),
        ("OSLO", None, date(2025, 4, 1)),
        ("SHUT", "", date(2025, 3, 9)),
    ],
    "field_rules": _generate_rules,
}
