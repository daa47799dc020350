"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the shop
source (``src_customers.parquet``, ...), the bronze log (``bronze_customers.parquet``,
...) and the source's table listing (``source_catalog.parquet``), and returns a
DataFrame. Jobs that write run in a lake of their own under the session's
warehouse folder, so repeated runs in one session never collide.
"""
