"""Readers and writers of the raw and rule tables."""

from basketlens.sources.tables import (
    INVOICE_LINES_SCHEMA,
    read_invoice_lines,
    read_table,
    validate_schema,
)

__all__ = ["INVOICE_LINES_SCHEMA", "read_invoice_lines", "read_table", "validate_schema"]
