"""Writers for files and catalog tables."""

from logtally.sinks.catalog import append_into, create_table, recreate_table, save_as_table
from logtally.sinks.files import (
    replace_partitions,
    write_append,
    write_if_absent,
    write_new,
    write_overwrite,
    write_quarantine,
)

__all__ = [
    "append_into",
    "create_table",
    "recreate_table",
    "save_as_table",
    "replace_partitions",
    "write_append",
    "write_if_absent",
    "write_new",
    "write_overwrite",
    "write_quarantine",
]
