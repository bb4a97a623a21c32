"""Sample rule catalog and audit log, with manually computed expected labels for each job."""

from tests.helpers import audit_id, event, make_rule

RULES = [
    make_rule("listPods", "get", "^/api/v1/pods([?].*)?$"),
    make_rule("createPod", "post", "^/api/v1/pods([?].*)?$"),
    make_rule("deletePods", "delete", "^/api/v1/pods([?].*)?$"),
    make_rule("watchPods", "watch", "^/api/v1/pods([?].*)?$"),
    make_rule("readPod", "get", "^/api/v1/pods/[^/]+"),
    make_rule("replacePod", "put", "^/api/v1/pods/[^/]+"),
    make_rule("patchPod", "patch", "^/api/v1/pods/[^/]+"),
    make_rule("readStatus", "get", "^/api/v1/pods/[^/]+/status$"),
    make_rule("healthA", "get", "/healthz"),
    make_rule("healthB", "get", "/healthz"),
    make_rule("tieLeft", "get", "^/t/a/."),
    make_rule("tieRight", "get", "^/t/./b"),
    make_rule("wideBytes", "get", "^/u/éé"),
    make_rule("moreChars", "get", "^/u/..+"),
]

RECEIVED = "RequestReceived"
COMPLETE = "ResponseComplete"
JOBS = ["stored", "classify", "by_key", "by_request", "propagate"]

# (request number, stage, verb, URI, expected labels in JOBS order). A dash means a null label.
_CASES = [
    (1, RECEIVED, "list", "/api/v1/pods", "- listPods listPods listPods -"),
    (1, COMPLETE, "list", "/api/v1/pods", "- listPods listPods listPods -"),
    (2, COMPLETE, "create", "/api/v1/pods", "- createPod createPod createPod -"),
    (
        3,
        COMPLETE,
        "deletecollection",
        "/api/v1/pods",
        "- deletePods deletePods deletePods -",
    ),
    (
        4,
        COMPLETE,
        "watchlist",
        "/api/v1/pods?watch=1",
        "- watchPods watchPods watchPods -",
    ),
    (5, COMPLETE, "get", "/api/v1/pods/p1/status", "- readStatus readPod readPod -"),
    (
        6,
        COMPLETE,
        "update",
        "/api/v1/pods/p1/status",
        "- replacePod replacePod replacePod -",
    ),
    (7, COMPLETE, "delete", "/api/v1/pods/p1", "- - - - -"),
    (8, COMPLETE, "post", "/api/v1/pods", "- - - - -"),
    (9, COMPLETE, "get", "/nope", "- - - - -"),
    (10, COMPLETE, "connect", "/nope", "- - - - -"),
    (11, COMPLETE, "get", "/api/v1/pods/p2", "legacy readPod legacy legacy legacy"),
    (12, COMPLETE, "get", "/api/v1/pods/p2", "- readPod readPod readPod legacy"),
    (13, COMPLETE, "patch", "/api/v1/pods/p2", "manual manual manual manual manual"),
    (14, COMPLETE, "proxy", "/x/healthz/ping", "- healthA healthA healthA -"),
    (15, COMPLETE, "get", "/t/a/b", "- tieLeft tieLeft tieLeft -"),
    (16, COMPLETE, "get", "/u/éé", "- wideBytes moreChars moreChars -"),
    (17, RECEIVED, "get", "/api/v1/pods/o'brien", "- readPod readPod readPod -"),
    (17, COMPLETE, "get", "/other", "- - - readPod -"),
]

EVENTS = [
    event(
        number, verb, uri, None if labels.startswith("-") else labels.split()[0], stage
    )
    for number, stage, verb, uri, labels in _CASES
]


def expected_labels(job):
    """Return the expected labels after ``job`` (one of ``JOBS``), keyed by ``(audit_id, stage)``."""
    by_key = {
        (audit_id(number), stage): labels.split()[JOBS.index(job)]
        for number, stage, _, _, labels in _CASES
    }
    return {key: None if label == "-" else label for key, label in by_key.items()}
