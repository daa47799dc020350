"""strata: a Spark-native medallion data platform.

Loads tables from an operational database into an append-only bronze layer,
cleans and joins them into silver tables, and aggregates those into gold
reports, all expressed with Spark's DataFrame and SQL APIs.

Sub-packages:

- ``functions``: column expressions (text cleaning, exact money means, time).
- ``sources``: readers for the operational source (Parquet folders, JDBC).
- ``sinks``: the lake catalog: namespaces, tables, appends, CTAS, listings.
- ``operators``: reusable DataFrame transformations (versions, checks, ...).
- ``plans``: the silver and gold models, loads and the medallion pipeline.
- ``streaming``: Structured Streaming ingestion and running summaries.
- ``jobs``: ready-to-run jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
