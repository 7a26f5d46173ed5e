"""Readers for the input tables, and writers for result tables and files."""

from shelfcheck.sources.base import SchemaError, Source, conform
from shelfcheck.sources.parquet import ParquetSource

__all__ = ["ParquetSource", "SchemaError", "Source", "conform"]
