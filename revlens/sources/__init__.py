"""Readers for the stored tables and the landed webhook folders."""

from revlens.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
