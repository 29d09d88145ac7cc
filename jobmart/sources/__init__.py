"""Readers for stored tables and saved payloads."""

from jobmart.sources.tables import TableSource, read_table

__all__ = ["TableSource", "read_table"]
