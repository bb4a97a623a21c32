"""Table schemas and column groups shared across jobs.

An *event* is one stage of one request. A *key* is a URI and a verb. An event is *pending* while
its label, ``op_id``, is null; the empty string counts as a label. A *rule* is a row of the catalog.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ["request_uri", "verb"]
PRIMARY_KEY = ["audit_id", "stage"]


def _string_field(name: str, nullable: bool = False) -> StructField:
    return StructField(name, StringType(), nullable)


# Dumps have no header, so column order is part of the format.
EVENTS = StructType(
    [
        _string_field("audit_id"),
        _string_field("testrun_id", nullable=True),
        _string_field("op_id", nullable=True),
        _string_field("stage"),
        _string_field("level"),
        _string_field("verb"),
        _string_field("request_uri"),
        _string_field("user_agent", nullable=True),
        _string_field("test_name", nullable=True),
        _string_field("requestkind"),
        _string_field("requestapiversion"),
        _string_field("requestmeta"),
        _string_field("requestspec"),
        _string_field("requeststatus"),
        _string_field("responsekind"),
        _string_field("responseapiversion"),
        _string_field("responsemeta"),
        _string_field("responsespec"),
        _string_field("responsestatus"),
        StructField("request_ts", TimestampType()),
        StructField("stage_ts", TimestampType()),
    ]
)

RULES = StructType(
    [
        _string_field("id"),
        _string_field("method"),
        _string_field("path"),
        _string_field("regexp"),
        _string_field("api_group"),
        _string_field("version"),
        _string_field("kind"),
        _string_field("category"),
        _string_field("description"),
    ]
)

# Deliveries have not been validated yet, so every event column is nullable.
FEED = StructType(
    [
        StructField("delivery_id", LongType(), nullable=False),
        StructField("received_ts", TimestampType(), nullable=False),
        *EVENTS.toNullable(),
    ]
)

DUMP_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        _string_field("dump_file"),
        _string_field("line"),
    ]
)
SCRIPT_LINES = StructType(
    [StructField("line_id", LongType(), nullable=False), _string_field("line")]
)
LABEL_REQUESTS = StructType(
    [
        _string_field("audit_id", nullable=True),
        StructField("requested_ts", TimestampType()),
    ]
)

EVENT_COLUMNS = EVENTS.fieldNames()
LABEL_COLUMNS = ["audit_id", "stage", "verb", "request_uri", "op_id"]

# String columns that have a stricter type in a SQL database.
UUID_COLUMNS = ["audit_id"]
JSON_COLUMNS = [
    "requestmeta",
    "requestspec",
    "requeststatus",
    "responsemeta",
    "responsespec",
    "responsestatus",
]


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns in ``schema``."""
    return [field.name for field in schema if not field.nullable]
