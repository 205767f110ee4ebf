"""Writers: Parquet tables, CSV exports, topics, and read-back checks."""

from txnrisk.sinks.files import (
    OutputCheck,
    OverlappingPathError,
    append_table,
    check_no_overlap,
    check_output,
    preview,
    schema_rows,
    write_csv,
    write_table,
)
from txnrisk.sinks.kafka import as_messages, publish

__all__ = [
    "OutputCheck",
    "OverlappingPathError",
    "append_table",
    "as_messages",
    "check_no_overlap",
    "check_output",
    "preview",
    "publish",
    "schema_rows",
    "write_csv",
    "write_table",
]
