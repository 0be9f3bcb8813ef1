"""Reading inputs and writing outputs: named input tables, monthly source files, seeds, the table store."""

from driftguard.sources.tables import InputTables

__all__ = ["InputTables"]
