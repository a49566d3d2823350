"""Table storage layer: declared schemas and atomic writes to Parquet directories."""

from quayside.warehouse.publishing import ConcurrentWriteError
from quayside.warehouse.table import Load, Table, Warehouse

__all__ = ["ConcurrentWriteError", "Load", "Table", "Warehouse"]
