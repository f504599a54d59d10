"""Readers: Parquet tables under declared types, partitioned JDBC extracts, bronze snapshots."""

from starvault.sources.tables import STORE_TABLES, SchemaMismatch, read_table, typed_scan

__all__ = ["STORE_TABLES", "SchemaMismatch", "read_table", "typed_scan"]
