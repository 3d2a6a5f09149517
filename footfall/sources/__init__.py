"""Readers and writers for the system's tables and message log."""

from footfall.sources.tables import Registry, read_messages, read_registry, read_stream, read_table, table_path

__all__ = ["read_table", "read_stream", "read_messages", "table_path", "Registry", "read_registry"]
