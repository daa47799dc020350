"""Readers for the operational source: a folder of Parquet tables or a JDBC database."""
from strata.sources.jdbc import JdbcSource
from strata.sources.parquet import ParquetSource

__all__ = ["JdbcSource", "ParquetSource"]
