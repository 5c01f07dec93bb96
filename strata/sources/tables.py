"""Layer namespaces and tables with safe full refreshes.

Every table is an external Parquet table whose data live in a versioned folder,
``{root}/{layer}/{table}/v={version}``. A refresh writes a new version and only then
points the catalog entry at it, so a failed or interrupted write leaves the previous
contents in place and a rerun writes a fresh version rather than appending. Old
versions are left for the storage's retention policy; nothing here deletes files.

Tables that grow, such as those that a stream fills, consist of parts: one folder for each
load, listed in the catalog (:func:`keep_part`).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The column that tells the parts of a growing table apart.
PART = "load_part"
#: How the files of stored tables are compressed: about a fifth smaller than with Spark's default.
COMPRESSION = "zstd"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse lives: a storage root shared by all executors, and a namespace
    prefix for its catalog databases (``{prefix}_bronze``, ``{prefix}_silver``, ...)."""

    root: str
    prefix: str

    def __post_init__(self):
        _check_name(self.prefix)

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{_check_name(layer)}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{_check_name(name)}"

    def new_version_path(self, layer: str, name: str, version: str | None = None) -> str:
        return f"{self.root}/{layer}/{name}/v={version or new_version()}"


def new_version() -> str:
    """A version name not used before; later ones sort after earlier ones."""
    return f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def create_layers(spark: SparkSession, wh: Warehouse, layers, reset: bool = False) -> None:
    """Create the layer databases; ``reset`` first drops every table in them.

    Dropping removes catalog entries only: table data are external and stay in place.
    """
    for layer in layers:
        db = wh.database(layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.root}/{layer}'")
        if reset:
            for table in spark.catalog.listTables(db):
                if not table.isTemporary:
                    spark.sql(f"DROP TABLE IF EXISTS {db}.{_check_name(table.name)}")


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Make catalog table ``name`` read the Parquet folder ``path``.

    A table with the same column names and types is switched over in place, never dropped;
    the catalog holds every column as nullable, whatever the DataFrame says.
    """
    columns = [(f.name, f.dataType) for f in schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def recreate_table(spark: SparkSession, wh: Warehouse, layer: str, name: str, schema: T.StructType) -> str:
    """Drop table ``name`` of ``layer`` if present and create it empty with ``schema``."""
    table = wh.table(layer, name)
    path = wh.new_version_path(layer, name)
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    return table


def write_counted(df: DataFrame, path: str, conditions: Mapping[str, Column]) -> dict[str, int]:
    """Write ``df`` to a new folder; returns its ``rows`` and how many meet each condition, all
    counted while they are written."""
    written = Observation(f"write_{uuid.uuid4().hex[:8]}")
    counts = [F.count_if(condition).alias(name) for name, condition in conditions.items()]
    df.observe(written, F.count(F.lit(1)).alias("rows"), *counts).write.mode("errorifexists").parquet(
        path, compression=COMPRESSION)
    return {name: int(n) for name, n in written.get.items()}


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new folder; returns its rows, counted while they are written."""
    return write_counted(df, path, {})["rows"]


def full_refresh(spark: SparkSession, wh: Warehouse, layer: str, name: str, df: DataFrame) -> int:
    """Replace the contents of table ``name`` of ``layer`` with ``df``; returns rows written."""
    path = wh.new_version_path(layer, name)
    rows = write_version(df, path)
    point_table(spark, wh.table(layer, name), path, df.schema)
    return rows


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table currently reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"{name} has no location")


def snapshot(spark: SparkSession, name: str) -> DataFrame:
    """Read a table's current version by its folder, so later refreshes of the table do
    not change what this DataFrame reads."""
    if parts := _part_columns(spark, name):  # its parts never change, and later ones aren't read
        return spark.table(name).drop(*parts)
    return spark.read.schema(spark.table(name).schema).parquet(table_location(spark, name))


def keep_part(spark: SparkSession, table: str, schema: T.StructType, part: str, path: str) -> bool:
    """Make the Parquet folder ``path`` the part named ``part`` of a table that grows by parts.

    The catalog holds each part's folder, so a part is in the table whole or not at all. Returns
    False, and changes nothing, if the table has that part: a load that runs again after a stop
    adds no row twice. A plain table of that name keeps its rows, as the part ``base``.
    """
    grow_by_parts(spark, table, schema, path)
    if has_part(spark, table, part):
        return False
    spark.sql(f"ALTER TABLE {table} ADD PARTITION ({PART} = '{part}') LOCATION '{path}'")
    return True


def grow_by_parts(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """Create ``table`` in parts, or turn a plain one into its first part. The new table is made
    beside the old one, so a stop on the way leaves one of the two to go on with."""
    beside, exists = f"{table}__in_parts", spark.catalog.tableExists
    if exists(table) and _part_columns(spark, table):
        return
    if not exists(beside) or exists(table):
        spark.sql(f"DROP TABLE IF EXISTS {beside}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {beside} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) "
                  f"LOCATION '{path}-parts'")
        if exists(table):
            base = table_location(spark, table)
            spark.sql(f"ALTER TABLE {beside} ADD PARTITION ({PART} = 'base') LOCATION '{base}'")
            spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {beside} RENAME TO {table}")


def has_part(spark: SparkSession, table: str, part: str) -> bool:
    """Whether a table that grows by parts has this one."""
    return (spark.catalog.tableExists(table) and bool(_part_columns(spark, table))
            and not spark.sql(f"SHOW PARTITIONS {table} PARTITION ({PART} = '{part}')").isEmpty())


def _part_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def append_rows(spark: SparkSession, path: str, table: str, rows: list[tuple], schema: T.StructType) -> None:
    """Append a few rows (audit or bookkeeping records) to a Parquet table at ``path``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    else:
        spark.catalog.refreshTable(table)
