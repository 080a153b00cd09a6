"""Sources and sinks: raw drops, path tables, catalog tables, scoring folders."""

from vintner.sources.files import (
    DEFAULT_FORMAT,
    append_table,
    ensure_database,
    overwrite_path,
    read_path,
    read_raw,
    read_table,
    save_table,
    scoring_path,
    write_scores,
)
from vintner.sources.tables import TableSet

__all__ = [
    "DEFAULT_FORMAT",
    "TableSet",
    "append_table",
    "ensure_database",
    "overwrite_path",
    "read_path",
    "read_raw",
    "read_table",
    "save_table",
    "scoring_path",
    "write_scores",
]
