"""Published tables: where they live, how they are written, replaced and read back.

Storage is plain Parquet under one root folder per namespace (``dev`` or ``prod``). A table
is written whole (``overwrite``) or appended to; each written table is also registered in the
session catalog as ``<namespace>.<name>`` so SQL users can query it by name. Writing a table
is also how long plans cut their lineage.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tripmart.functions.columns import first_month
from tripmart.schemas import BATCH_SCHEMA, MERGE_PARTITION, NO_MONTH, RAW_PARTITION, RAW_SCHEMA

RAW_PARTITIONS = [RAW_PARTITION, MERGE_PARTITION]

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent on a local master, a fresh folder is created and set, so local
    runs and tests work; on a cluster an absent setting is an error, never a local folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    value = tempfile.mkdtemp(prefix="tripmart-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Java compiles long methods badly, and none above 8000; beyond this size each projection gets methods of its own.
    "spark.sql.codegen.hugeMethodLimit": "6000",
    # A task writes its rows of several months side by side instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def enable_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew-join splitting and partition coalescing, and settings for wide rows."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


@dataclass
class Warehouse:
    """A namespace of Parquet tables under ``root/<namespace>``."""

    spark: SparkSession
    root: str
    namespace: str = "dev"
    register: bool = True

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, namespace: str = "dev") -> "Warehouse":
        """A fresh warehouse for one run of a job, inside the cluster's shared folder.

        Jobs rely on adaptive execution to coalesce small shuffles and to split partitions
        skewed by a hot key (a fingerprint or trip key shared by very many rows), so it is
        switched on for the session.
        """
        enable_adaptive(spark)
        base = shared_dir(spark).rstrip("/")
        root = f"{base}/tripmart-runs/{job}-{uuid.uuid4().hex[:10]}"
        return cls(spark, root, namespace)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{name}"

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def _publish(self, name: str, schema: StructType, partition_by=None) -> None:
        """Register the table's folder in the catalog as ``<namespace>.<name>``."""
        if not self.register:
            return
        ns = self.namespace
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = (" PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
                 if partition_by else "")
        if not self.spark.catalog.databaseExists(ns):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
        self.spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`{name}`")
        self.spark.sql(f"CREATE TABLE `{ns}`.`{name}` ({cols}) USING parquet{parts} "
                       f"LOCATION '{self.path(name)}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE `{ns}`.`{name}` RECOVER PARTITIONS")

    def create_view(self, name: str, sql: str) -> DataFrame:
        """Publish a view in the namespace, beside its tables; unlike a session's own views, others can't hide it."""
        if not self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.namespace}`.`{name}` AS {sql}")
        return self.spark.table(f"`{self.namespace}`.`{name}`")

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write a table whole (``overwrite``) or add to it (``append``); return it read back."""
        writer = df.write.mode(mode).format("parquet").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        ordered = StructType([f for f in df.schema.fields if f.name not in (partition_by or [])]
                             + [f for f in df.schema.fields if f.name in (partition_by or [])])
        self._publish(name, ordered, partition_by)
        return self.read(name, ordered)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str], touched: set[tuple[str, ...]]) -> None:
        """Rewrite the ``touched`` partitions (values as text) with the rows of ``df``; all others keep their files.

        ``df`` holds rows of touched partitions only. Where it has none for one of them, that partition is emptied.
        """
        written = Observation()
        watched = df.observe(written, F.collect_set(F.array(*partition_by)).alias("partitions"))
        (watched.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        for values in touched - {tuple(v) for v in written.get["partitions"]}:
            folder = "/".join([self.path(name), *(f"{c}={v}" for c, v in zip(partition_by, values))])
            if _exists(self.spark, folder):
                rest = StructType([f for f in df.schema.fields if f.name not in partition_by])
                self.spark.createDataFrame([], rest).write.mode("overwrite").parquet(folder)
        self._publish(name, StructType([f for f in df.schema.fields if f.name not in partition_by]
                                       + [df.schema[c] for c in partition_by]), partition_by)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format("parquet")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def ensure_empty(self, name: str, schema: StructType,
                     partition_by: list[str] | None = None) -> None:
        """Create a table with no rows if it does not exist yet."""
        if not self.exists(name):
            self.write(self.spark.createDataFrame([], schema), name, "overwrite", partition_by)


def raw_table_name(service: str) -> str:
    return service


def batch_table_name(service: str) -> str:
    return f"{service}_staging"


def raw_storage_schema() -> StructType:
    """Stored layout of a raw table: the 22 raw columns plus the two partition columns."""
    return StructType(RAW_SCHEMA.fields + [StructField(RAW_PARTITION, IntegerType(), True),
                                           StructField(MERGE_PARTITION, StringType(), True)])


def ensure_tables(wh: Warehouse, service: str) -> None:
    """Create the namespace, the raw table and the load batch table of a service if missing."""
    wh.ensure_empty(raw_table_name(service), raw_storage_schema(), RAW_PARTITIONS)
    wh.ensure_empty(batch_table_name(service), BATCH_SCHEMA)


def with_raw_partition(df: DataFrame) -> DataFrame:
    """Add the pickup year, for queries, and the merge month, for loads.

    The merge month depends on nothing but the text that the fingerprint hashes (the first date in
    it), so rows with equal fingerprints always share it, whatever their times say. A date ends in
    a space, which numbers lack, so the two numbers at the text's end can't be part of one.
    """
    year = F.year("pickup_datetime")
    # Unless the vendor's text has a dash, the first date is the pickup's; then no text has to be searched.
    is_pickup = year.between(1000, 9999) & ~F.coalesce(F.contains("vendorid", F.lit("-")), F.lit(False))
    month = F.when(is_pickup, F.concat(year.cast("string"), F.lit("-"), F.lpad(F.month("pickup_datetime").cast("string"), 2, "0"))).otherwise(
        first_month("vendorid", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"))
    return (df.withColumn(RAW_PARTITION, year)
            .withColumn(MERGE_PARTITION, F.coalesce(month, F.lit(NO_MONTH))))


def read_raw(wh: Warehouse, service: str) -> DataFrame:
    """The raw table of a service: 22 columns plus its two partition columns."""
    return wh.read(raw_table_name(service), raw_storage_schema())


def replace_batch(wh: Warehouse, service: str, batch: DataFrame) -> DataFrame:
    """Replace the load batch table's contents with ``batch`` (22 batch columns)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in BATCH_SCHEMA.fields]
    return wh.write(batch.select(*cols), batch_table_name(service), "overwrite")


def materialize(wh: Warehouse, df: DataFrame, name: str, kind: str = "table",
                partition_by: list[str] | None = None) -> DataFrame:
    """Publish a model as a lazy view or as a fully rebuilt table in the warehouse namespace."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    out = wh.write(df, name, "overwrite", partition_by)
    out.createOrReplaceTempView(name)
    return out


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet table by path."""
    if "/" in name_or_path or os.sep in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)
