"""Readers for message-topic snapshots, live topics, text files and sockets."""

from streamlens.sources.topics import (
    ARRIVAL_ORDER,
    distinct_messages,
    read_table,
    read_topic_stream,
    topic_table_stream,
)
from streamlens.sources.text import read_text_lines, read_socket_lines

__all__ = [
    "ARRIVAL_ORDER",
    "distinct_messages",
    "read_socket_lines",
    "read_table",
    "read_text_lines",
    "read_topic_stream",
    "topic_table_stream",
]
