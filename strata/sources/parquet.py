"""A source exported as a folder of Parquet tables, ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.base import Source


class ParquetSource(Source):
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of files).

    ``schemas`` optionally maps table names to declared schemas; a declared
    schema is applied on read so that columns come back with their declared types.
    ``listing_table`` names the table that holds the source's own table listing.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None,
                 listing_table: str = "source_catalog"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})
        self.listing_table = listing_table

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        schema = self.schemas.get(table)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def listing(self) -> DataFrame:
        return self.read(self.listing_table)

    def read_stream(self, table: str, schema: StructType | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """The table's files as a stream: files already there and any that arrive.

        A table stored as a single file is watched through its folder with a
        file-name filter, since a file stream source needs a folder.
        """
        path = self.path(table)
        schema = schema or self.schemas.get(table) or self.spark.read.parquet(path).schema
        reader = self.spark.readStream.schema(schema).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
            return reader.option("pathGlobFilter", hadoop_path.getName()).load(self.root)
        return reader.load(path)
