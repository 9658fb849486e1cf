"""Reading raw feeds and lookups, and publishing layered tables."""

from ridelake.sources.catalog import (
    Storage,
    read_table,
    replace_table,
    sql,
    write_layer,
    write_table,
)
from ridelake.sources.files import (
    RawTables,
    file_inventory,
    read_csv,
    read_lookup,
    read_path,
)

__all__ = [
    "RawTables",
    "Storage",
    "file_inventory",
    "read_csv",
    "read_lookup",
    "read_path",
    "read_table",
    "replace_table",
    "sql",
    "write_layer",
    "write_table",
]
