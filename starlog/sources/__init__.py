"""Sources and sinks: raw exports, CSV files and stored tables."""

from starlog.sources.csv import csv_scan, csv_sink
from starlog.sources.ingest import ingest_event_tables, ingest_ratings, ingest_tags
from starlog.sources.store import (
    is_complete,
    load_tables,
    named_view,
    table_row_counts,
    table_sink,
)
from starlog.sources.tables import Tables, read_table, table_path

__all__ = [
    "Tables",
    "csv_scan",
    "csv_sink",
    "ingest_event_tables",
    "ingest_ratings",
    "ingest_tags",
    "is_complete",
    "load_tables",
    "named_view",
    "read_table",
    "table_path",
    "table_row_counts",
    "table_sink",
]
