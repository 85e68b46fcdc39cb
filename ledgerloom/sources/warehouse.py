"""A warehouse of layer tables (bronze, silver, gold) under one root folder.

Dimensions are written as numbered versions with a one-row pointer to the current
version, so an upsert never overwrites the table it reads. Facts and order layers
are partitioned and rewritten by dynamic partition overwrite, so a retried batch
replaces exactly what it wrote. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import overwrite_partitions, overwrite_table, table_exists


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Store a derived table once and return a scan of it.

    Later plans read the stored rows, whose true size Spark knows when it picks a join,
    and a lost executor does not force a recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/derived-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Layer tables under ``root``: ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None) -> "Warehouse":
        """A new, empty warehouse in a unique folder under ``base`` (default: the
        session's checkpoint folder)."""
        base = base or checkpoint_root(spark)
        return cls(spark, f"{base.rstrip('/')}/warehouse-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return table_exists(self.spark, self.path(layer, table))

    def read(self, layer: str, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Scan a table; with ``schema`` a table not written yet reads as empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(layer, table))
        if not self.exists(layer, table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table and return a scan of what was stored. An unpartitioned
        table is read back with the schema it was written with, so no pass over its
        files infers one."""
        overwrite_table(df, self.path(layer, table), partition_by)
        if partition_by:
            return self.read(layer, table)
        return self.spark.read.schema(df.schema).parquet(self.path(layer, table))

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str],
                             gather: bool = True) -> None:
        overwrite_partitions(df, self.path(layer, table), partition_by, gather)

    def overwrite_batch(self, df: DataFrame, layer: str, table: str, batch_id: int,
                        partition_by: list[str] | None = None, gather: bool = True) -> None:
        """Replace all that a batch stored in a table, also in partitions that it no
        longer fills. The table is partitioned by ``batch_id`` first."""
        overwrite_table(df, f"{self.path(layer, table)}/batch_id={batch_id}", partition_by, gather)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        df.write.mode("append").parquet(self.path(layer, table))

    # Versioned tables -------------------------------------------------------------

    def _pointer(self, layer: str, table: str) -> str:
        return self.path(layer, table) + "/_current"

    def current_version(self, layer: str, table: str) -> int | None:
        p = self._pointer(layer, table)
        if not table_exists(self.spark, p):
            return None
        row = self.spark.read.schema("version int").parquet(p).first()
        return None if row is None else row["version"]

    def read_current(self, layer: str, table: str) -> DataFrame | None:
        v = self.current_version(layer, table)
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path(layer, table)}/v{v:06d}")

    def write_version(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write ``df`` as the next version and then move the pointer to it.

        A failure before the pointer moves leaves the previous version current.
        """
        v = (self.current_version(layer, table) or 0) + 1
        target = f"{self.path(layer, table)}/v{v:06d}"
        overwrite_table(df, target)
        overwrite_table(self.spark.range(1).select(F.lit(v).alias("version")), self._pointer(layer, table))
        return self.spark.read.schema(df.schema).parquet(target)
