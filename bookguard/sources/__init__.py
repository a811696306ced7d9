"""Readers for the raw source tables and writers for stage tables and logs."""

from bookguard.sources.schemas import SOURCE_SCHEMAS
from bookguard.sources.tables import read_source, read_sources

__all__ = ["SOURCE_SCHEMAS", "read_source", "read_sources"]
