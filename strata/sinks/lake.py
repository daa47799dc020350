"""The lake: bronze, silver and gold namespaces of Parquet tables in a Spark catalog.

Catalog tables are created, appended and replaced only through :class:`Lake`,
so that another catalog (for instance a V2 table-format catalog) can be
substituted in one place. Streaming sinks and the sample generator write plain
Parquet folders, which a lake can then register as tables.

A lake maps each logical layer ('bronze', 'silver', 'gold', ...) to a physical
namespace ``<prefix><layer>`` of one catalog, with its files under ``root``.
The prefix lets several lakes (environments such as ``dev_`` and ``prod_``, or
isolated runs) share one metastore; the default empty prefix uses the layer
names themselves.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import configure, warehouse_dir

LAYERS = ("bronze", "silver", "gold")


# Tables that hold another version are named for their table, the kind of version and a tag: the
# version that the current one replaced, or one that has yet to take the table's name.
_EARLIER, _NEXT, _TAG = "_earlier_", "_next_", "[0-9a-f]{32}"


NOTE = "strata."  # how the names of properties begin that tell of a table's rows


class TableExistsError(RuntimeError):
    """Raised when a create-only write meets an existing table."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def catalog_name(table: str) -> str:
    """A table's name as the catalog stores it, in lower case.

    Spark's session catalog takes letters, digits and underscores only. Any other character is
    written as ``_x<code>_``, and so is an underscore that could be taken for the start of that.
    """
    return re.sub(r"[^a-z0-9_]|_(?=x[0-9a-f]+[^a-z0-9])", lambda m: f"_x{ord(m[0]):x}_", table.lower())


def table_name(catalog_name: str) -> str:
    """The table's own name, from the one that the catalog stores."""
    return re.sub(r"_x([0-9a-f]+)_", lambda m: chr(int(m[1], 16)), catalog_name.lower())


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lake:
    """Namespaces and Parquet tables of one lake in a Spark catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "",
                 catalog: str = "spark_catalog"):
        self.spark = configure(spark)
        self.root = (root or warehouse_dir(spark)).rstrip("/")
        self.prefix = prefix
        self.catalog = catalog

    @classmethod
    def isolated(cls, spark: SparkSession, base: str | None = None) -> "Lake":
        """A lake of its own: a fresh folder under ``base`` (default: the warehouse)
        and a fresh namespace prefix, so runs in one metastore never collide."""
        tag = uuid.uuid4().hex[:10]
        base = (base or warehouse_dir(spark)).rstrip("/")
        return cls(spark, root=f"{base}/lake_{tag}", prefix=f"l{tag}_")

    # ---- names -------------------------------------------------------------

    def namespace(self, layer: str) -> str:
        """Physical namespace of a layer."""
        return f"{self.prefix}{layer}".lower()

    def layer_of(self, namespace: str) -> str | None:
        """Logical layer of a physical namespace of this lake, else None."""
        ns = namespace.lower()
        if self.prefix and not ns.startswith(self.prefix.lower()):
            return None
        return ns[len(self.prefix):]

    def qualified(self, layer: str, table: str) -> str:
        """Catalog-qualified, quoted table name."""
        return ".".join(_quote(p) for p in (self.catalog, self.namespace(layer), catalog_name(table)))

    def default_location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    # ---- namespaces ----------------------------------------------------------

    def namespace_exists(self, layer: str) -> bool:
        return self.spark.catalog.databaseExists(f"{_quote(self.catalog)}.{_quote(self.namespace(layer))}")

    def create_namespace(self, layer: str, location: str | None = None) -> bool:
        """Create a layer's namespace unless it exists; True when it was created.

        An existing namespace keeps its tables and location. Any failure other
        than existence is raised.
        """
        if self.namespace_exists(layer):
            return False
        path = (location or self.default_location(layer)).rstrip("/")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote(self.catalog)}.{_quote(self.namespace(layer))} "
            f"LOCATION {_sql_string(path)}"
        )
        return True

    def create_layers(self, layers: tuple[str, ...] = LAYERS) -> list[str]:
        """Create the medallion namespaces that are missing; returns those created."""
        return [layer for layer in layers if self.create_namespace(layer)]

    def namespace_location(self, layer: str) -> str:
        rows = self.spark.sql(
            f"DESCRIBE NAMESPACE {_quote(self.catalog)}.{_quote(self.namespace(layer))}"
        ).collect()
        info = {r[0]: r[1] for r in rows}
        return str(info.get("Location", "")).rstrip("/")

    def layers(self) -> list[str]:
        """Logical layers of this lake that exist in the catalog."""
        rows = self.spark.sql(f"SHOW NAMESPACES IN {_quote(self.catalog)}").collect()
        found = [self.layer_of(r[0]) for r in rows]
        return sorted(layer for layer in found if layer)

    # ---- tables ------------------------------------------------------------

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table is there. One whose replacement was stopped just before it took the
        name takes it now."""
        if self.spark.catalog.tableExists(self.qualified(layer, table)):
            return True
        waiting = self._versions(layer, table, _NEXT) if self.namespace_exists(layer) else []
        if waiting:
            self._rename(layer, waiting[0], table)
        return bool(waiting)

    def _versions(self, layer: str, table: str, kind: str) -> list[str]:
        """Tables that hold other versions of a table."""
        shown = self.spark.sql(f"SHOW TABLES IN {_quote(self.catalog)}.{_quote(self.namespace(layer))}")
        name = re.compile(re.escape(catalog_name(table)) + kind + _TAG)
        return [table_name(r["tableName"]) for r in shown.where(~F.col("isTemporary")).collect() if name.fullmatch(r["tableName"])]

    def _rename(self, layer: str, version: str, table: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, version)} RENAME TO {_quote(self.namespace(layer))}.{_quote(catalog_name(table))}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.table(self.qualified(layer, table))

    def refresh(self, layer: str, table: str) -> None:
        """Drop cached metadata and file listings of a table written by another session
        (a streaming query writes through its own cloned session)."""
        self.spark.catalog.refreshTable(self.qualified(layer, table))

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return str(r[1]).rstrip("/")
        raise RuntimeError(f"no location for {layer}.{table}")

    def create_empty(self, layer: str, table: str, schema: StructType, location: str | None = None,
                     if_missing: bool = True) -> bool:
        """Create a table with declared columns and no rows; writes no data file.

        With ``if_missing`` an existing table is left as it is and False is
        returned; otherwise an existing table raises :class:`TableExistsError`.
        """
        self.create_namespace(layer)
        if self.exists(layer, table):
            if if_missing:
                return False
            raise TableExistsError(f"table {layer}.{table} already exists")
        options = {"path": location.rstrip("/")} if location else {}
        self.spark.catalog.createTable(
            self.qualified(layer, table), source="parquet", schema=schema, **options
        )
        return True

    def create_like(self, df: DataFrame, layer: str, table: str) -> bool:
        """Create a table with the batch's column names, order and types, and no rows."""
        return self.create_empty(layer, table, df.schema)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Append rows; existing rows are never rewritten. Columns match by name (a
        missing or extra column fails the append); the table's partitioning and
        bucketing are kept."""
        columns = self.read(layer, table).columns
        given = {c.lower(): c for c in df.columns}
        missing = [c for c in columns if c.lower() not in given]
        extra = [c for c in df.columns if c.lower() not in {k.lower() for k in columns}]
        if missing or extra:
            raise ValueError(f"columns of the batch do not match {layer}.{table}: missing {missing}, extra {extra}")
        df.select(*[F.col(given[c.lower()]).alias(c) for c in columns]).write.insertInto(
            self.qualified(layer, table))

    def create_as_select(self, df: DataFrame, layer: str, table: str, replace: bool = False,
                         partition_by: list[str] | None = None, cluster_by: list[str] | None = None,
                         bucket_by: tuple[int, str] | None = None) -> DataFrame:
        """Store a query result as a table and return the stored table.

        Without ``replace`` an existing table makes this fail and keeps its rows. With it
        the rows are first written in full to a folder of their own, so a failed write leaves the
        earlier table as it was. The table then moves to the new folder in one catalog update.
        The version it had until then stays for readers that still use it, and goes with the
        next replacement. A table that is partitioned, bucketed or stored at a given location, or
        whose columns change, is instead dropped and its successor renamed; if the job stops in
        between, ``exists`` completes that. The files at a given location are never removed.
        With ``partition_by``, rows are first range-partitioned on the partition
        columns (then ``cluster_by``), so each task writes a few neighbouring
        partitions instead of every task writing a file into every partition; a
        ``cluster_by`` key lets one large partition value spread over several tasks.
        ``bucket_by`` (count, column) stores the rows hash-bucketed on the column,
        so later joins and aggregations on it need no shuffle of this table.
        """
        self.create_namespace(layer)
        existing = self.exists(layer, table)
        if existing and not replace:
            raise TableExistsError(f"table {layer}.{table} already exists")
        if partition_by:
            df = df.repartitionByRange(*partition_by, *(cluster_by or []))
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(bucket_by[0], bucket_by[1])
        if not existing:
            writer.saveAsTable(self.qualified(layer, table))
            return self.read(layer, table)
        movable = not partition_by and not bucket_by and self._movable(layer, table, df.schema)
        version = f"{table.lower()}{_EARLIER if movable else _NEXT}{uuid.uuid4().hex}"
        if not movable:
            writer = writer.option("path", f"{self.namespace_location(layer)}/{catalog_name(version)}")
        try:
            writer.saveAsTable(self.qualified(layer, version))
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, version)}")
            raise
        if movable:
            self._swap(layer, table, version)
        else:
            self.spark.sql(f"DROP TABLE {self.qualified(layer, table)}")
            self._rename(layer, version, table)
        self.refresh(layer, table)
        return self.read(layer, table)

    def _movable(self, layer: str, table: str, schema: StructType) -> bool:
        """Whether the catalog manages the table's files, all in one folder, and its columns are these."""
        info = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}").collect()}
        columns = lambda fields: [(f.name, f.dataType) for f in fields]
        return (info.get("Type") == "MANAGED" and "# Partition Information" not in info and "Num Buckets" not in info
                and columns(self.read(layer, table).schema) == columns(schema))

    def _swap(self, layer: str, table: str, version: str) -> None:
        """Exchange the folders of a table and its new version, which then holds the earlier rows."""
        older = [v for v in self._versions(layer, table, _EARLIER) if v != version]
        before, after = self.location(layer, table), self.location(layer, version)
        notes = [r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, table)}").collect() if r["key"].startswith(NOTE)]
        if notes:  # they tell of the earlier rows
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} UNSET TBLPROPERTIES ({', '.join(map(_sql_string, notes))})")
        self.set_location(layer, table, after)
        self.set_location(layer, version, before)
        for name in older:
            # After a stop between the two moves, an earlier version can share the folder of another.
            if self.location(layer, name) in (before, after):
                self.set_location(layer, name, f"{self.namespace_location(layer)}/{catalog_name(name)}_empty")
            self.spark.sql(f"DROP TABLE {self.qualified(layer, name)}")

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, bucket_by: tuple[int, str] | None = None) -> DataFrame:
        """Store a result in place of any earlier version of the table."""
        return self.create_as_select(df, layer, table, replace=True, partition_by=partition_by,
                                     cluster_by=cluster_by, bucket_by=bucket_by)

    def drop_earlier(self, layer: str, table: str) -> None:
        """Remove the version that the last replacement left for readers."""
        for name in self._versions(layer, table, _EARLIER):
            self.spark.sql(f"DROP TABLE {self.qualified(layer, name)}")

    def register(self, layer: str, table: str, path: str) -> DataFrame:
        """Make a table known again from its files, e.g. after a restart with a fresh
        catalog. The files are kept; partitions are recovered when there are any. The table gets
        the columns of all its files, so that none added later is lost."""
        self.create_namespace(layer)
        name = self.qualified(layer, table)
        self.spark.catalog.createTable(name, path=path.rstrip("/"), source="parquet", mergeSchema="true")
        if self.spark.sql(f"DESCRIBE TABLE {self.qualified(layer, table)}").where(
                F.col("col_name") == "# Partition Information").limit(1).count():
            self.spark.catalog.recoverPartitions(name)
        return self.read(layer, table)

    def import_parquet(self, path: str, layer: str, table: str) -> DataFrame:
        """Create a lake table holding a copy of a Parquet dataset (restore from a snapshot)."""
        return self.create_as_select(self.spark.read.parquet(path), layer, table)

    def forget(self, layer: str, table: str) -> None:
        """Remove an external table's catalog entry; its files stay where they are.

        Refuses managed tables, whose files the catalog would delete.
        """
        info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}").collect()
        kind = {r[0]: r[1] for r in info}.get("Type", "")
        if str(kind).upper() != "EXTERNAL":
            raise ValueError(f"{layer}.{table} is not an external table")
        self.spark.sql(f"DROP TABLE {self.qualified(layer, table)}")

    def append_evolving(self, df: DataFrame, layer: str, table: str) -> None:
        """Append a batch whose columns differ from the table's.

        New columns are added to the table (last, in batch order); columns the
        batch lacks are written as NULL; a column whose type differs fails the
        append before anything is written. Columns match by name.
        """
        stored = {f.name.lower(): f for f in self.read(layer, table).schema.fields}
        for f in df.schema.fields:
            known = stored.get(f.name.lower())
            if known is not None and known.dataType != f.dataType:
                raise TypeError(f"column {f.name} is {known.dataType.simpleString()} in {layer}.{table}, "
                                f"not {f.dataType.simpleString()}")
        added = [f for f in df.schema.fields if f.name.lower() not in stored]
        if added:
            self.add_columns(layer, table, added)
        given = {c.lower(): c for c in df.columns}
        aligned = df.select(*[
            F.col(given[f.name.lower()]).alias(f.name) if f.name.lower() in given
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in self.read(layer, table).schema.fields
        ])
        self.append(aligned, layer, table)

    def set_location(self, layer: str, table: str, path: str) -> None:
        """Point a table at another folder in one catalog update."""
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} SET LOCATION {_sql_string(path)}")
        self.spark.catalog.refreshTable(self.qualified(layer, table))

    def set_property(self, layer: str, table: str, key: str, value: str) -> None:
        """Keep a short text with a table. One whose name begins with ``strata.`` is lost when the table is replaced."""
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} SET TBLPROPERTIES ({_sql_string(key)} = {_sql_string(value)})")

    def get_property(self, layer: str, table: str, key: str) -> str:
        """A text kept with a table, or an empty one."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, table)}").where(F.col("key") == key).collect()
        return rows[0]["value"] if rows else ""

    def add_columns(self, layer: str, table: str, fields) -> None:
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} ADD COLUMNS ({cols})")
        self.spark.catalog.refreshTable(self.qualified(layer, table))

    # ---- listings --------------------------------------------------------------

    def list_tables(self, layer: str) -> DataFrame:
        """Stored tables of a layer as (namespace, table_name); temporary views excluded."""
        shown = self.spark.sql(f"SHOW TABLES IN {_quote(self.catalog)}.{_quote(self.namespace(layer))}")
        version = re.compile(f".*({_EARLIER}|{_NEXT}){_TAG}")
        names = [(layer, table_name(r["tableName"])) for r in shown.where(~F.col("isTemporary")).collect() if not version.fullmatch(r["tableName"])]
        return self.spark.createDataFrame(names, "namespace string, table_name string")

    def list_all_tables(self, layers: tuple[str, ...] = LAYERS) -> DataFrame:
        frames = [self.list_tables(layer) for layer in layers if self.namespace_exists(layer)]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def list_namespaces(self, include_default: bool = True) -> DataFrame:
        """Namespaces of the lake's catalog as logical names (lower case)."""
        names = self.layers()
        if include_default and "default" not in names and self.spark.catalog.databaseExists(
                f"{_quote(self.catalog)}.default"):
            names = ["default"] + names
        return self.spark.createDataFrame([(n,) for n in names], "namespace string")

    def list_catalogs(self) -> DataFrame:
        """Catalogs the session can address, by configured name."""
        return self.spark.sql("SHOW CATALOGS").select(F.col("catalog").cast("string").alias("catalog"))
