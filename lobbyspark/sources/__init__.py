"""Readers and writers: Parquet tables, landed JSON pages, CSV and JSON outputs."""

from lobbyspark.sources.tables import (
    read_aliases,
    read_exports,
    read_pages,
    read_sectors,
    read_table,
)

__all__ = ["read_aliases", "read_exports", "read_pages", "read_sectors", "read_table"]
