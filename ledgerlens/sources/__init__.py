"""Readers for the raw extracts and the versioned table store."""

from .extracts import SourceTables, read_closures, read_raw_holders, read_raw_payments, read_saved_views
from .store import TableStore

__all__ = [
    "SourceTables", "TableStore", "read_closures", "read_raw_holders", "read_raw_payments",
    "read_saved_views",
]
