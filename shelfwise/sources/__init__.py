"""Typed scans of the stored tables and request feeds, and shops that keep versions of them."""

from shelfwise.sources.tables import (
    ALL_SCHEMAS, REQUEST_SCHEMAS, REQUIRED_COLUMNS, STORED_SCHEMAS, Tables, table_path,
)
from shelfwise.sources.versions import load

__all__ = ["ALL_SCHEMAS", "REQUEST_SCHEMAS", "REQUIRED_COLUMNS", "STORED_SCHEMAS", "Tables",
           "load", "table_path"]
