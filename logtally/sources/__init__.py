"""Input tables, landed record lines and JSON-lines records."""

from logtally.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
