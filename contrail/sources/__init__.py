"""Typed reads of delivered flight data: CSV text lines and CSV files."""

from contrail.sources.errors import InputPathError, SchemaMismatchError
from contrail.sources.layout import FLIGHT_LAYOUT, FLIGHT_SCHEMA, LAYOUT_NAMES

__all__ = ["FLIGHT_LAYOUT", "FLIGHT_SCHEMA", "LAYOUT_NAMES", "InputPathError", "SchemaMismatchError"]
