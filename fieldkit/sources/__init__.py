"""Declared schemas and readers/writers for the stored tables."""

from fieldkit.sources.schemas import SCHEMAS
from fieldkit.sources.tables import (
    cached_scan,
    csv_scan,
    read_input,
    read_table,
    table_overwrite,
    table_scan,
)

__all__ = ["SCHEMAS", "cached_scan", "csv_scan", "read_input", "read_table", "table_overwrite", "table_scan"]
