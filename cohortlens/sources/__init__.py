"""Table schemas, readers and maintained tables."""

from cohortlens.sources.store import Change, TableStore
from cohortlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table, schema_of, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "Change", "TableStore", "Tables", "read_table", "schema_of",
           "table_path"]
