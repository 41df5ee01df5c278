"""Explicit schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "TIMESTAMP": TimestampType(),
    "BINARY": BinaryType(),
}


def _schema(columns: str) -> StructType:
    """A flat schema from "name TYPE, ..." (nullable columns); needs no running session."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Records as a topic consumer receives them (the fixed schema of a topic source).
TOPIC_RECORDS = _schema(
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT, "
    "key BINARY, value BINARY"
)
# Lines arriving on the line stream.
TEXT_LINES = _schema("line_id BIGINT, received_at TIMESTAMP, origin STRING, line STRING")
# Uploaded comma-delimited records.
ROSTER_LINES = _schema(
    "record_id BIGINT, source_file STRING, loaded_at TIMESTAMP, line STRING"
)
# The versioned wide-column table, one row per stored cell version.
CELL_STORE = _schema(
    "row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"
)
# Metric registrations in arrival order.
COUNTER_REGISTRATIONS = _schema(
    "seq BIGINT, batch_ms BIGINT, name STRING, value BIGINT, registered_at TIMESTAMP"
)
# Offsets committed by consumer groups.
CONSUMER_COMMITS = _schema(
    "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, "
    "committed_at TIMESTAMP, metadata STRING"
)
# Messages to publish.
OUTGOING = _schema("topic STRING, key STRING, value STRING")
# Per-batch word counts.
WORD_COUNTS = _schema("batch_ms BIGINT, word STRING, cnt BIGINT")

BY_NAME = {
    "topic_records": TOPIC_RECORDS,
    "text_lines": TEXT_LINES,
    "roster_lines": ROSTER_LINES,
    "cell_store": CELL_STORE,
    "counter_registrations": COUNTER_REGISTRATIONS,
    "consumer_commits": CONSUMER_COMMITS,
}
