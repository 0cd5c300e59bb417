"""Readers and writers for catalogue records, the change feed and ranked results."""

from recograph.sources.catalog import (
    RECORD_SCHEMA,
    RECORD_TEXT_SCHEMA,
    read_catalog_json,
    read_game_records,
    read_table,
)

__all__ = [
    "RECORD_SCHEMA",
    "RECORD_TEXT_SCHEMA",
    "read_catalog_json",
    "read_game_records",
    "read_table",
]
