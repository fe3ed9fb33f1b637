"""Readers and writers of the raw and warehouse tables."""

from marquee.sources.raw import RawTables

__all__ = ["RawTables"]
