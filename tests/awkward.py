"""Small tables of edge-case values. All data, including the SQL fragments and corrupt lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from routemark import schemas
from tests import samples
from tests.helpers import audit_id, event, make_rule

START = datetime(2024, 3, 9, 23, 30, tzinfo=UTC)

URIS = [
    "",
    "/api/v1/pods",
    "/api/v1/pods ",
    "/api/v1/pods\n",
    "/API/v1/pods",
    "/api/v1/pods?a=1&&=2&b&a=3?c=%20",
    "/api/v1/pods?",
    "/api/v1/pods/p1",
    "/api/v1/pods/p1/status",
    "/api/v1/pods/tab\there\\n\r",
    "/api/v1/pods/x' and verb = 'get'));\nupdate audit_events set op_id = 'y",
    "/api/v1/pods/" + "long" * 5000,
    "/a/watch",
    "/a/",
    "/a/b/c/d?x=/y",
    "/t/a/b",
    "/t/a/b/healthz",
    "/u/éé",
    "/u/éé",
    "/u/\U0001f600",
    "/u/～～",
    "/u/\U0001f600\U0001f600",
    "\\N",
]
VERBS = [
    "get",
    "get",
    "get",
    "list",
    "watchlist",
    "create",
    "update",
    "delete",
    "post",
    "GET",
    "get ",
    "",
]
LABELS = [None] * 9 + [
    "",
    "readPod",
    "readStatus",
    "listPods",
    "o'hand",
    "～",
    "\U0001f600",
]
STAGES = ["RequestReceived", "ResponseStarted", "ResponseComplete", "Panic"]
NAMES = [None, "", "\\N", "a/1", "a/2", " a", "tab\tbell\b\f\v", "two\nlines\r", "é/\\"]
SPECS = [
    "{}",
    "null",
    '"a:b"',
    '[{"a": 1}, [{"b": {"c": null}}]]',
    '{"a": {"b": 1.50}, "a.b": [], "": {"q\\"": 1}}',
]
STATUSES = [
    '{"code": 200}',
    '{"code": 404}',
    '{"code": "500"}',
    '{"code": 600}',
    '{"x": {"code": 500}}',
    "null",
]
STATUSES += [
    '[{"code": 500}]',
    '{"code": 500.5}',
    '{"code": 99999999999}',
    '{"code": 503, "a": []}',
]

RULES = [
    *samples.RULES,
    samples.RULES[0],
    make_rule("readPod", "get", "^/api/v1/pods/", category="core", version="v1"),
    make_rule("readPod", "get", "^/api/v./pods/[^/]+", category="core", api_group="g"),
    make_rule("anyCase", "get", "(?i)^/api/V1/pods$|^/a/$"),
    make_rule("headPod", "head", "^/a/b"),
    make_rule("never", "get", "^/never/[[:alpha:]]+", category="other"),
]
NEXT_RULES = [
    *RULES[2:-3],
    make_rule("fallback", "get", ""),
    make_rule("newcomer", "delete", "^/u/.$"),
]
DRAFT_RULES = [
    make_rule("unclosed", "get", "(a"),
    make_rule("lookahead", "get", "a(?=b)"),
    make_rule("named", "get", "^/api/v1/pods/(?P<name>[^/]+)$"),
    make_rule("named", "get", "^/api/v1/pods/(?P<name>[^/]+)$"),
    make_rule("nested", "get", "^/api/v1/pods/([a-z]+)+!$"),
    make_rule("everything", "delete", ""),
]


def _random_timestamp(rng):
    offset = timedelta(
        hours=rng.choice([0, 1, 9, 200]), microseconds=rng.choice([0, 120_000, 999_999])
    )
    return rng.choice([None, START + offset, START + offset, START + offset])


def _random_event(rng, request_number, stage):
    return event(
        request_number,
        rng.choice(VERBS),
        rng.choice(URIS),
        rng.choice(LABELS),
        stage,
        testrun_id=rng.choice([None, "", "run1", "run2", "run3"]),
        user_agent=rng.choice(NAMES),
        test_name=rng.choice(NAMES),
        requestspec=rng.choice(SPECS),
        responsestatus=rng.choice(STATUSES),
        request_ts=_random_timestamp(rng),
        stage_ts=_random_timestamp(rng),
    )


def random_events(seed, request_numbers):
    rng = random.Random(seed)
    return [
        _random_event(rng, n, stage)
        for n in request_numbers
        for stage in rng.sample(STAGES, rng.randint(1, 3))
    ]


def dump_line(row):
    """Serialize a row as a dump line, independently of the library under test."""
    escapes = str.maketrans(
        {
            "\\": r"\\",
            "\b": r"\b",
            "\f": r"\f",
            "\n": r"\n",
            "\r": r"\r",
            "\t": r"\t",
            "\v": r"\v",
        }
    )
    return "\t".join(
        r"\N" if value is None else str(value).translate(escapes)
        for value in row.values()
    )


def statement(label, keys):
    """Build a SQL UPDATE statement, independently of the library under test."""

    def quote_literal(value):
        return "'" + value.replace("'", "''") + "'"

    predicate = " or ".join(
        f"(request_uri = {quote_literal(uri)} and verb = {quote_literal(verb)})"
        for uri, verb in keys
    )
    return (
        f"update audit_events set op_id = {quote_literal(label)} where ({predicate});"
    )


def make_dump_rows(files):
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": line_id, "dump_file": name, "line": line}
        for line_id, (name, line) in enumerate(lines, 1)
    ]


_REDUNDANT_TEST_EVENTS = [
    event(300 + i, "get", f"/healthz/{i}", test_name=f"twin {i}") for i in range(3)
]
EVENTS = [*random_events(1, range(160)), *_REDUNDANT_TEST_EVENTS]
ORIGIN = [
    *EVENTS[:60],
    *(row | {"op_id": None, "user_agent": ""} for row in EVENTS[60:90]),
]
ORIGIN += [
    *random_events(2, range(140, 200)),
    _REDUNDANT_TEST_EVENTS[0] | {"op_id": ""},
]

_DELIVERED = [
    *EVENTS[:30],
    *(row | {"op_id": None} for row in EVENTS[20:70]),
    *random_events(3, range(150, 220)),
]
_DELIVERED += random_events(4, range(200, 230))
_DELIVERED += [row | {name: None} for row, name in zip(EVENTS, schemas.EVENT_COLUMNS)]
FEED = [
    {"delivery_id": i, "received_ts": START + timedelta(minutes=i * 37 % 500)} | row
    for i, row in enumerate(_DELIVERED)
]

_CORRUPT_OVERRIDES = [
    {"audit_id": "not-a-uuid"},
    {"verb": None},
    {"requestmeta": "{bad", "responsespec": ""},
    {"requestspec": '{"a": 1} x'},
    {"stage_ts": "2024-02-30 10:00:00+00"},
]
EVENT_DUMP = make_dump_rows(
    {
        "clean.tsv": [dump_line(row) for row in EVENTS[:120]],
        "over lap=1.tsv": [
            dump_line(row | {"audit_id": row["audit_id"].upper()})
            for row in EVENTS[110:140]
        ],
        "repeats.tsv": [
            dump_line(row)
            for row in (EVENTS[0], EVENTS[150], EVENTS[150] | {"level": "other"})
        ],
        "damaged.tsv": [
            *(
                dump_line(row | overrides)
                for row, overrides in zip(EVENTS[160:], _CORRUPT_OVERRIDES)
            ),
            "",
            dump_line(EVENTS[170]) + "\textra",
            dump_line(EVENTS[171] | {"level": "@"}).replace("@", r"\x41"),
            dump_line(EVENTS[161]),
        ],
    }
)
CATALOG_DUMP = make_dump_rows(
    {
        "clean.tsv": [dump_line(row | {"description": "a\\n\t\\N"}) for row in RULES],
        "damaged.tsv": [
            dump_line(DRAFT_RULES[0]),
            dump_line(RULES[0] | {"kind": None}),
            "a\tb",
            dump_line(RULES[0]) + "\\",
        ],
    }
)

_SCRIPT = [
    statement("first", [(uri, "get") for uri in URIS]),
    "-- a comment",
    statement("it's (request_uri = ", [(URIS[10], "get"), ("", ""), (URIS[1], "list")]),
    "",
    statement("cut", [(URIS[1], "get")])[:-3],
    statement("unescaped", [("/o'brien", "get"), (URIS[1], "get")]).replace("''", "'"),
    statement("trailing", [(URIS[1], "get")]) + " ",
    statement("", [(URIS[2], "get"), (URIS[2], "get")]),
]

_REQUESTED = [audit_id(number).upper() for number in range(0, 120, 2)]
_REQUESTED += [
    None,
    "",
    audit_id(0),
    audit_id(1) + " ",
    audit_id(3)[:-1],
    audit_id(9999),
]

TABLES = {
    "audit_events": EVENTS,
    "origin_events": ORIGIN,
    "audit_feed": FEED,
    "api_operations": RULES,
    "api_operations_next": NEXT_RULES,
    "api_operations_draft": DRAFT_RULES,
    "event_dump": EVENT_DUMP,
    "catalog_dump": CATALOG_DUMP,
    "update_script": [
        {"line_id": line_id, "line": line} for line_id, line in enumerate(_SCRIPT, 1)
    ],
    "label_requests": [{"audit_id": requested_id} for requested_id in _REQUESTED],
}
