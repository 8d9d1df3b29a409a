"""Reading the warehouse relations and writing snapshots and published scores."""

from retentio.sources.warehouse import Sources, load_sources, read_table, source_summary

__all__ = ["Sources", "load_sources", "read_table", "source_summary"]
