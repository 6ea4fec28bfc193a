"""Reading input tables and writing results."""

from contrail.sources.sinks import (
    PathConflictError,
    check_result_paths,
    preview,
    scratch_path,
    shared_dir,
    write_overwrite,
)
from contrail.sources.tables import (
    DataFolder,
    SchemaError,
    conform,
    read_airlines,
    read_airports,
    read_flights,
    read_table,
)

__all__ = [
    "DataFolder",
    "PathConflictError",
    "SchemaError",
    "check_result_paths",
    "conform",
    "preview",
    "read_airlines",
    "read_airports",
    "read_flights",
    "read_table",
    "scratch_path",
    "shared_dir",
    "write_overwrite",
]
