"""Readers for landed feed files and the lineage columns a run stamps on them."""

from feedforge.sources.lineage import audit_columns, bronze_rows

__all__ = [
    "audit_columns",
    "bronze_rows",
]
