"""The lake catalog: namespaces per layer, tables, writes and listings."""

from strata.sinks.lake import Lake, TableExistsError

__all__ = ["Lake", "TableExistsError"]
