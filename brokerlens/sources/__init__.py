"""Source readers: declared schemas, checked Parquet scans and the fact intake."""

from brokerlens.sources.tables import SCHEMAS, SchemaMismatch, Tables, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "read_table"]
