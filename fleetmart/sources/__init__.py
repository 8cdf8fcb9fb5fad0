"""Sources and sinks: bronze readers, the layered warehouse, CSV ingest and export."""

from fleetmart.sources.bronze import Bronze, schema
from fleetmart.sources.warehouse import Warehouse

__all__ = ["Bronze", "Warehouse", "schema"]
