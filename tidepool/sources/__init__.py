"""Readers and writers: the tables and streams the jobs consume and the sinks they write to."""

from tidepool.sources.schemas import (
    CELL_STORE,
    CONSUMER_COMMITS,
    COUNTER_REGISTRATIONS,
    OUTGOING,
    ROSTER_LINES,
    TEXT_LINES,
    TOPIC_RECORDS,
    WORD_COUNTS,
)
from tidepool.sources.streams import line_stream, log_folder_stream, topic_stream
from tidepool.sources.tables import read_table, stream_table, table_path

__all__ = [
    "CELL_STORE",
    "CONSUMER_COMMITS",
    "COUNTER_REGISTRATIONS",
    "OUTGOING",
    "ROSTER_LINES",
    "TEXT_LINES",
    "TOPIC_RECORDS",
    "WORD_COUNTS",
    "line_stream",
    "log_folder_stream",
    "read_table",
    "stream_table",
    "table_path",
    "topic_stream",
]
