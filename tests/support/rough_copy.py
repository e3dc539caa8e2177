"""Build a fuzzed copy of the smallest sample dataset. All corruption is synthetic.

Only the table constraints are preserved: unique keys stay unique, required columns stay non-null, and rows sharing
an id stay identical. Any other value may be null, padded, of the wrong type, truncated or copied from another row.
"""

import json
import random
from datetime import datetime

from tests.support.tables import (
    COLUMN_DEFAULTS,
    SAMPLE_TABLES,
    LazyTables,
    get_sample_dir,
    write_tables,
)

JSON_COLUMNS = {
    "body",
    "response",
    "content",
    "variables",
    "investment_stats",
    "geometry",
    "definition",
}
JSON_COLUMNS |= {"cc_status", "async_tasks"}
PROTECTED_COLUMNS = {
    "code_mappings": {"code", "what", "source_name", "instance_name"},
    "landed_files": {"kind"},
    "org_units": {"uid", "path"},
    "relay_servers": {"name"},
}
EXTRA_REQUIRED_COLUMNS = {"submission_id", "program_uid", "org_unit", "hierarchy_level"}

EDGE_CASE_VALUES = [
    None,
    True,
    False,
    "",
    " x\n",
    'é"\\📈',
    "7",
    0,
    3,
    -2,
    404,
    2.5,
    [],
    [None],
    ["a", 1],
    {},
    {"type": "x"},
]
EDGE_CASE_DOCUMENTS = [
    "",
    "null",
    "[]",
    "{}",
    "7",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    "[1,]",
    '"a\tb"',
    "\ufeff{}",
]
EDGE_CASE_SUFFIXES = [" x", "]", "}", ",0]", ",1", " {}", "\n\t ", "] [", "\f"]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.5,
    -0.5,
    1.5,
    2.5,
    -0.4,
    1e-9,
    float("nan"),
    float("inf"),
    float("-inf"),
]
EDGE_CASE_TEXTS = """5d +5 -0 007 1e3 .5 5. TRUE Yes 24:00 9:05 23:59:60 2024-02-30 2024-02-29 0000-01-01 ٣ [1,2] [[1,2]] [1,2
    181,0 1,,2 2024-06-01T00:00:00Z 2024-06-01T00:00:00.5+24:00 2024/2025 2024 ÄB-c""".split()
CUTOFFS = [
    datetime(2025, *day)
    for day in ((2, 1), (3, 1), (5, 1), (6, 1), (6, 20), (6, 24), (7, 1))
]
CUTOFFS += [datetime(2024, 1, 3), datetime(2024, 1, 29), datetime(2024, 12, 30)]
EXTRA_PATHS = [
    "project_id",
    "nothing",
    "name.deeper",
    "investment_stats.review",
    "investment_stats.funders",
    "",
]
EXTRA_PATHS += [
    "activities.#.end_date",
    "outputs.#.nothing",
    "organization.parent.name",
    "name.#.name",
]


# Long non-JSON strings: CSV, XML, HTML with an inline image, and unclosed brackets.
LONG_TEXTS = [
    "de,pe,ou,value\n" * 3600,
    "<set>" + "<value>1</value>" * 3300 + "</set>",
    '<html><img src="data:image/png;base64,' + "AAAB" * 13_000 + '"></html>',
    "[" * 30_000,
]


class DataFuzzer:
    """Corrupts input values with a probability of roughly `rate`."""

    def __init__(self, seed, rate=0.06):
        self.random = random.Random(seed)
        self.rate = rate

    def strikes(self, multiplier=1.0):
        return self.random.random() < self.rate * multiplier

    def json_text(self, value, multiplier):
        """Serialize a value to JSON, randomly changing value types and dropping or duplicating keys."""
        if self.strikes(multiplier):
            return json.dumps(self.random.choice(EDGE_CASE_VALUES))
        if isinstance(value, list):
            return (
                "["
                + ", ".join(self.json_text(item, multiplier) for item in value)
                + "]"
            )
        if not isinstance(value, dict):
            return json.dumps(value)
        members = [
            (key, self.json_text(item, multiplier))
            for key, item in value.items()
            if not self.strikes(multiplier)
        ]
        if value and self.strikes(3 * multiplier):
            key = self.random.choice([*value, next(iter(value)).upper(), "a.b"])
            members.insert(
                self.random.randint(0, len(members)),
                (key, json.dumps(self.random.choice(EDGE_CASE_VALUES))),
            )
        return (
            "{"
            + ",\n".join(f"{json.dumps(key)}: {text}" for key, text in members)
            + "}"
        )

    def document(self, text):
        if self.strikes():
            offset = self.random.randint(0, len(text))
            suffix = self.random.choice(EDGE_CASE_SUFFIXES)
            replacement = self.random.choice(EDGE_CASE_DOCUMENTS)
            return self.random.choice([text[:offset], text + suffix, replacement])
        try:
            return (
                self.json_text(json.loads(text), min(1, 1500 / len(text)))
                if self.strikes(8)
                else text
            )
        except ValueError:
            offset = self.random.randint(0, len(text))
            return (
                text[:offset]
                + self.random.choice(['"', ",", "\r", "\n\n", '""', "", ""])
                + text[offset:]
            )

    def value(self, value, column, required=False):
        if not required and self.strikes(0.5):
            return None
        if isinstance(value, str):
            if column in JSON_COLUMNS:
                return self.document(value)
            mutations = [
                "",
                " ",
                f"\u2003{value}\t",
                value.swapcase(),
                f"{value}\n",
                self.random.choice(EDGE_CASE_TEXTS),
            ]
            return self.random.choice(mutations) if self.strikes() else value
        if isinstance(value, dict):
            return {key: self.value(item, key) for key, item in value.items()}
        if isinstance(value, list):
            return (
                []
                if self.strikes(0.3)
                else [
                    self.value(item, column) for item in value + value[: self.strikes()]
                ]
            )
        if isinstance(value, float | datetime) and self.strikes():
            return self.random.choice(
                EDGE_CASE_AMOUNTS if isinstance(value, float) else CUTOFFS
            )
        return value

    def table(self, table_name, rows):
        key, *columns = rows[0]
        required = COLUMN_DEFAULTS.get(table_name, {}).keys() | EXTRA_REQUIRED_COLUMNS
        fuzzed_by_key = {}
        for row in rows:
            fuzzed_by_key[row[key]] = dict(row)
            for column in columns:
                if column not in PROTECTED_COLUMNS.get(table_name, ()):
                    source_row = self.random.choice(rows) if self.strikes() else row
                    fuzzed_by_key[row[key]][column] = self.value(
                        source_row[column], column, column in required
                    )
        return [fuzzed_by_key[row[key]] for row in self.random.sample(rows, len(rows))]

    def programs(self, programs):
        """Fuzz rule options, aliases and value types, and add edge-case paths. Existing uids and paths stay intact."""
        for program in programs:
            for rules in (
                program["attributes"],
                *(stage["elements"] for stage in program["stages"]),
            ):
                for rule in rules:
                    rule.update(
                        {
                            key: self.value(rule[key], key)
                            for key in ("options", "aliases", "value_type")
                        }
                    )
                for index, path in enumerate(self.random.sample(EXTRA_PATHS, 3)):
                    default = self.random.choice([None, "unknown"])
                    rules.append(
                        {"uid": f"Extra{index}", "path": path, "default_value": default}
                    )
        return programs


def make_long_text_rows(rows):
    """Return `rows` plus extra rows of each kind, with new ids and one of `LONG_TEXTS` in every JSON column."""
    key = next(iter(rows[0]))
    row_by_kind = {
        (row.get("kind"), row.get("object_type"), row.get("http_status") == 200): row
        for row in rows
    }
    templates = (
        row
        for row in row_by_kind.values()
        if not row.get("kind", "").startswith("mapping")
    )
    new_rows = (
        row | dict.fromkeys(JSON_COLUMNS & row.keys(), text)
        for row in templates
        for text in LONG_TEXTS
    )
    return rows + [
        row | {key: n}
        for n, row in enumerate(new_rows, 1 + max(row[key] for row in rows))
    ]


def write_fuzzed_copy(output_dir, seed=1, scale="sf0.001") -> str:
    fuzzer = DataFuzzer(seed)
    sample = LazyTables(get_sample_dir(scale))
    # The smallest sample has only a few files of each kind, so replicate them under new ids.
    sample["landed_files"] = [
        {**file, "file_id": n} for n, file in enumerate(sample["landed_files"] * 6, 1)
    ]
    tables = {
        name: fuzzer.table(name, sample[name])
        for name in SAMPLE_TABLES
        if name != "tracker_programs"
    }
    tables["events"] += tables["events"][:50] + fuzzer.table(
        "events", sample["events"][:200]
    )
    for name in (
        "submissions",
        "submission_events",
        "relay_requests",
        "tracker_imports",
        "landed_files",
        "projects",
    ):
        tables[name] = make_long_text_rows(tables[name])
    for unit, text in zip(tables["org_units"], LONG_TEXTS):
        unit.update(
            geometry=text,
            revisions=[
                *(unit["revisions"] or []),
                {"revision": 99, "definition": text},
            ],
        )
    return write_tables(
        output_dir,
        **tables,
        tracker_programs=fuzzer.programs(sample["tracker_programs"]),
    )
