"""Explicit schemas of the stored tables and of the change batches.

Reading with an explicit schema avoids inference and pins every timestamp to
TIMESTAMP_NTZ: stored times have no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<string>": ArrayType(StringType()),
}

# Column name and type of every table, in stored order.
_COLUMNS = {
    # Stored tables.
    "responses": [
        ("id", "bigint"), ("submitted_at", "timestamp_ntz"), ("anon_token", "string"), ("team", "string"),
        ("mood", "int"), ("workload", "string"), ("communication", "int"),
    ],
    "participants": [
        ("pseudonym", "string"), ("team", "string"), ("email", "string"), ("active", "boolean"), ("token", "string"),
    ],
    "teams": [("team", "string"), ("company", "string"), ("created_at", "timestamp_ntz")],
    "companies": [("company", "string"), ("created_at", "timestamp_ntz")],
    "registrations": [
        ("id", "bigint"), ("first_name", "string"), ("email", "string"), ("requested_team", "string"),
        ("pseudonym", "string"), ("status", "string"), ("created_at", "timestamp_ntz"),
        ("consented_at", "timestamp_ntz"), ("consent_version", "string"),
    ],
    "reminder_log": [("sent_at", "timestamp_ntz"), ("team", "string"), ("sent_count", "int")],
    "roster_history": [
        ("id", "bigint"), ("pseudonym", "string"), ("team", "string"),
        ("activated_at", "timestamp_ntz"), ("deactivated_at", "timestamp_ntz"),
    ],
    # Incoming batches.
    "submissions": [
        ("id", "bigint"), ("submitted_at", "timestamp_ntz"), ("received_at", "timestamp_ntz"), ("token", "string"),
        ("mood", "int"), ("workload", "string"), ("communication", "int"),
    ],
    "signups": [
        ("id", "bigint"), ("created_at", "timestamp_ntz"), ("first_name", "string"), ("email", "string"),
        ("pseudonym", "string"), ("teams", "array<string>"), ("consent", "boolean"),
    ],
    "approvals": [("registration_id", "bigint"), ("team_override", "string")],
    "renames": [
        ("id", "bigint"), ("kind", "string"), ("old_name", "string"), ("new_name", "string"),
        ("requested_at", "timestamp_ntz"),
    ],
    "deliveries": [("team", "string"), ("email", "string"), ("delivered", "boolean")],
    "viewers": [("viewer_id", "bigint"), ("token", "string"), ("is_admin", "boolean")],
}

SCHEMAS: dict[str, StructType] = {
    name: StructType([StructField(c, _TYPES[t], True) for c, t in cols]) for name, cols in _COLUMNS.items()
}


def schema_of(name: str) -> StructType:
    """The explicit schema of a stored table or change batch."""
    return SCHEMAS[name]
