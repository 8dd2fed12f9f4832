"""Readers and writers: Parquet tables and streams, plain-text and CSV
inputs, and the key-value, tuple and CSV report formats."""

from tallyframe.sources.readers import (
    read_command_log,
    read_csv,
    read_key_values,
    read_lines,
    read_table,
    read_weighted_edges,
    stream_table,
    table_path,
)

__all__ = [
    "read_command_log",
    "read_csv",
    "read_key_values",
    "read_lines",
    "read_table",
    "read_weighted_edges",
    "stream_table",
    "table_path",
]
