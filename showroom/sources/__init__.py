"""Reading stored tables and request feeds, and writing snapshots and exports."""

from showroom.sources.tables import (
    ALL_SCHEMAS,
    FEED_SCHEMAS,
    STORED_TABLES,
    TABLE_SCHEMAS,
    SchemaMismatch,
    Tables,
    load_table,
    table_path,
    typed,
)

__all__ = [
    "ALL_SCHEMAS",
    "FEED_SCHEMAS",
    "STORED_TABLES",
    "TABLE_SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "load_table",
    "table_path",
    "typed",
]
