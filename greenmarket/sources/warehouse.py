"""A table store of Parquet folders with catalog registration.

Every write of ``<layer>.<name>`` goes to a new version folder below
``<root>/<layer>/<name>``.  Only when it is complete does the catalog's table
move to it, so readers see the last complete version throughout, and a job
that stops half way leaves the old table as it was.  Earlier versions stay on
disk for queries that still read them; whoever runs the store decides when to
remove them.

The default root is a folder below the session's ``spark.checkpoint.dir``,
the shared location a cluster names for durable intermediate data.  Where a
local session has no such setting, as in tests, a fresh temporary folder is
used instead; on a cluster that is an error.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "staging", "analytics", "reporting")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh temporary folder.  On a cluster
    that would be a different disk on every machine, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass a root")
        root = tempfile.mkdtemp(prefix="greenmarket-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept in the checkpoint folder for every later use."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/greenmarket/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Version:
    """A complete version of a table: its folder and the rows counted while it was written."""

    path: str
    rows: int
    partitioned: bool = False


def _plain(path: str) -> str:
    """A path without scheme and host."""
    return re.sub(r"^[a-z0-9]+:(//[^/]*)?(?=/)", "", path)


class Warehouse:
    """Tables of the raw, analytics and reporting layers under one root path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "warehouse")).rstrip("/")
        self._live: dict[tuple[str, str], Version] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, *, partition_by: tuple[str, ...] = (),
              sort_by: tuple[str, ...] = (), finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Replace table ``layer.name`` with ``df`` and return a reader of it."""
        return self.publish(layer, name, self.stage(df, layer, name, partition_by=partition_by, sort_by=sort_by, finish=finish))

    def stage(self, df: DataFrame, layer: str, name: str, *, partition_by: tuple[str, ...] = (),
              sort_by: tuple[str, ...] = (), finish: Callable[[DataFrame], DataFrame] | None = None) -> Version:
        """Write ``df`` as a new version of ``layer.name`` that readers do not see yet.

        ``sort_by`` range-partitions and sorts the rows so that Parquet min/max
        statistics let range filters skip row groups.  Rows are counted on
        their way to the files, after any shuffle, so each counts once.
        ``finish`` adds columns row by row after the shuffle, so that they need
        not be moved.
        """
        out = df
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        elif partition_by:
            out = out.sortWithinPartitions(*partition_by)
        if finish:
            out = finish(out)
        written = Observation()
        writer = out.observe(written, F.count(F.lit(1)).alias("rows")).write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.path(layer, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer.save(path)
        return Version(path, written.get.get("rows", 0), bool(partition_by))

    def publish(self, layer: str, name: str, version: Version) -> DataFrame:
        """Make a staged version the table that readers of ``layer.name`` see."""
        self.register(layer, name, version.path, version.partitioned)
        self._live[layer, name] = version
        return self.table(layer, name)

    def replace_partition(self, df: DataFrame, layer: str, name: str, column: str, value: str) -> DataFrame:
        """Replace the rows of one value of ``column`` in a table partitioned by it, and return the table.

        The partition moves to its new folder once that is complete.
        """
        sql, table = self.spark.sql, f"{layer}.{name}"
        version = self.stage(df, layer, name)
        sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        if not self.exists(layer, name):
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            sql(f"DROP TABLE IF EXISTS {table}")
            sql(f"CREATE TABLE {table} ({fields}, `{column}` string) USING parquet PARTITIONED BY (`{column}`) LOCATION '{self.path(layer, name)}'")
        quoted = value.replace("\\", "\\\\").replace("'", "\\'")
        sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{column}` = '{quoted}') LOCATION '{version.path}'")
        sql(f"ALTER TABLE {table} PARTITION (`{column}` = '{quoted}') SET LOCATION '{version.path}'")
        self.spark.catalog.refreshTable(table)
        self._live[layer, name] = version
        return self.spark.table(table)

    def exists(self, layer: str, name: str) -> bool:
        """Whether the catalog has the table and its files belong to this store."""
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return False
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}").where("col_name = 'Location'").first()
        return details is not None and _plain(details["data_type"]).startswith(_plain(self.path(layer, name)))

    def register(self, layer: str, name: str, path: str, partitioned: bool = False) -> None:
        """Point the external table ``layer.name`` at a folder.

        A table with the same columns only moves, which leaves no moment
        without a table.
        """
        sql, table = self.spark.sql, f"{layer}.{name}"
        sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        schema = self.spark.read.parquet(path).schema
        if not partitioned and self.spark.catalog.tableExists(table) and self._columns(table) == schema.simpleString():
            sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
            return
        sql(f"DROP TABLE IF EXISTS {table}")
        sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        if partitioned:
            sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def _columns(self, table: str) -> str:
        return f"struct<{','.join(f'{c.name}:{c.dataType}' for c in self.spark.catalog.listColumns(table))}>"

    def rows(self, layer: str, name: str) -> int:
        """Rows of a table that this object wrote, as counted during the write."""
        return self._live[layer, name].rows

    def table(self, layer: str, name: str) -> DataFrame:
        """The version that this object wrote last, or else the catalog's table."""
        live = self._live.get((layer, name))
        return self.spark.read.parquet(live.path) if live else self.spark.table(f"{layer}.{name}")
