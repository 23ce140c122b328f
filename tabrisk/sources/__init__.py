"""Input tables, CSV input with missing-value tokens, and submission sinks."""

from tabrisk.sources.tables import FraudTables, load_tables

__all__ = ["FraudTables", "load_tables"]
