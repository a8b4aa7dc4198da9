"""Parquet tables updated group by group, with exactly-once batches.

Without a table format that supports MERGE, an upsert is written the way a
Spark user writes it by hand: the table is partitioned (by week or state),
a batch touches a few partitions, and only those partitions are rewritten
with dynamic partition overwrite. Each batch goes through three steps:

1. the batch's rows are computed once and written down, then merged with the
   touched partitions into a staging folder named after the batch;
2. the staging folder replaces the touched partitions;
3. a one-row commit record is written for the batch.

A batch with a commit record is skipped when run again. A batch stopped
after step 1 or 2 resumes from its staging folder, which holds the merged
rows, so rerunning it never counts a row twice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def batch_name(*parts) -> str:
    """A folder-safe batch id made of its defining parameters."""
    raw = "_".join("none" if p is None else str(p) for p in parts)
    return re.sub(r"[^0-9A-Za-z_.-]", "-", raw)


class GroupStore:
    """A Parquet table keyed by ``keys`` and partitioned by ``partition_col``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], partition_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.partition_col = partition_col
        self.table_path = f"{self.root}/table"

    # -- state
    def exists(self) -> bool:
        # Dynamic partition overwrite leaves no marker at the table root;
        # the table is only ever written from a complete staging folder.
        return path_exists(self.spark, self.table_path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.table_path).select(*self.schema.names)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``rows`` touch; no other partition is read.

        The few partition values go into the filter as constants, which the scan
        uses to skip folders. A join with them would read the whole table.
        """
        column = F.col(self.partition_col)
        values = [row[0] for row in rows.select(self.partition_col).distinct().collect()]
        touched = column.isin([v for v in values if v is not None])
        return self.read().where(touched | column.isNull() if None in values else touched)

    def committed(self, batch_id: str) -> bool:
        return path_exists(self.spark, f"{self.root}/_commits/{batch_id}/_SUCCESS")

    def commits(self) -> DataFrame:
        """All commit records (batch id, merged row count, last time merged, ...)."""
        return self.spark.read.json(f"{self.root}/_commits/*")

    # -- writes
    def _apply(self, batch_id: str, new_rows: DataFrame, merge, record: DataFrame | None) -> bool:
        if self.committed(batch_id):
            return False
        staging = f"{self.root}/_staging/{batch_id}"
        if not path_exists(self.spark, f"{staging}/_SUCCESS"):
            incoming = f"{self.root}/_incoming/{batch_id}"
            new_rows.select(*self.schema.names).write.mode("overwrite").parquet(incoming)
            new_rows = self.spark.read.schema(self.schema).parquet(incoming)
            merge(self.read_partitions_of(new_rows), new_rows).select(*self.schema.names).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(self.schema).parquet(staging)
        (
            # One file per touched partition, unless adaptive execution splits
            # an oversized one (rebalance), so no partition is a single task.
            staged.hint("rebalance", self.partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col)
            .parquet(self.table_path)
        )
        if record is None:
            record = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"))
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/{batch_id}")
        return True

    def replace_groups(self, batch_id: str, rows: DataFrame, record: DataFrame | None = None) -> bool:
        """Upsert: rows replace the stored rows with the same key."""
        keys = self.keys

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            kept = old.join(new.select(*keys), [old[k].eqNullSafe(new[k]) for k in keys], "left_anti")
            return kept.unionByName(new)

        return self._apply(batch_id, rows, merge, record)

    def add_groups(self, batch_id: str, rows: DataFrame, combine: list[Column], record: DataFrame | None = None) -> bool:
        """Merge additive partial aggregates: stored and new rows are combined per key."""
        keys = self.keys

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            both = old.unionByName(new)
            return both.groupBy(*keys).agg(*combine)

        return self._apply(batch_id, rows, merge, record)
