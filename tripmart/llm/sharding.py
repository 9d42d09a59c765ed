"""Shards of near-equal size by histogram sort.

Rows are ordered by a key made from their content. Candidate boundaries (probes) are placed in that order, the
exact bytes below each are counted across all partitions, and the probes around each wanted boundary are
refined until it lies close enough. Only then do rows move, once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import written

#: A boundary may miss its exact place by this share of a shard.
TOLERANCE = 0.005
#: Probes counted in one round for each boundary that is still open.
PROBES = 16
#: Rows that one task numbers, about.
TASK_ROWS = 1_000_000

#: Low bits of the key that tell rows of equal content apart.
_ROW_BITS = 24
_LOW, _HIGH = -(2**63), 2**63 - 1


def content_key(content: Column, row: Column) -> Column:
    """A key that puts equal ``content`` side by side, and tells its rows apart by ``row``."""
    mask = (1 << _ROW_BITS) - 1
    return F.xxhash64(content).bitwiseAND(F.lit(~mask)).bitwiseOR(F.xxhash64(row).bitwiseAND(F.lit(mask)))


def range_of(key: Column, edges: list[int], first: int = 0) -> Column:
    """How many of the sorted ``edges`` are at or below ``key``."""
    if not edges:
        return F.lit(first)
    m = len(edges) // 2
    return F.when(key < edges[m], range_of(key, edges[:m], first)).otherwise(range_of(key, edges[m + 1 :], first + m + 1))


def _probes(low: int, high: int) -> list[int]:
    """Keys between the two; whole groups of equal content stay together while the range has several."""
    unit = 1 << _ROW_BITS if high - low > 2 << _ROW_BITS else 1
    found = {(low + (high - low) * k // (PROBES + 1)) // unit * unit for k in range(1, PROBES + 1)}
    return [p for p in found if low < p < high]


def splitters(rows: DataFrame, shards: int, key: str = "key", size: str = "size") -> list[int]:
    """``shards - 1`` keys that cut ``rows`` into parts of near-equal total ``size``."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    wanted = [total * k / shards for k in range(1, shards)]
    # Per boundary: the nearest known keys below and above, with the bytes before each.
    around = [((_LOW, 0), (_HIGH, total)) for _ in wanted]
    near = lambda k: min(around[k], key=lambda x: abs(x[1] - wanted[k]))
    while True:
        missed = [k for k, want in enumerate(wanted) if abs(near(k)[1] - want) > TOLERANCE * total / shards]
        probes = sorted({p for k in missed for p in _probes(around[k][0][0], around[k][1][0])})
        if not probes:
            return sorted(near(k)[0] for k in range(len(wanted)))
        counts = dict(rows.groupBy(range_of(F.col(key), probes).alias("range")).agg(F.sum(size)).collect())
        below = 0
        for k, probe in enumerate(probes):
            below += counts.get(k, 0) or 0
            for j in missed:
                low, high = around[j]
                if low[0] < probe < high[0]:
                    around[j] = ((probe, below), high) if below <= wanted[j] else (low, (probe, below))


def sharded(rows: DataFrame, shards: int, key: str = "key", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in each shard).

    Every row is placed, repeated rows included. Shards differ in total ``size`` by about ``TOLERANCE``, or by one row
    if single rows are larger than that. Rows of equal content share a shard unless a boundary has to
    cut their group. ``key`` and ``size`` must not be null (see :func:`content_key`). Columns named ``shard`` or ``slot`` are replaced.
    """
    edges = splitters(rows, shards, key, size)
    parts = max(1, math.ceil(rows.count() / shards / TASK_ROWS))
    placed = (rows.select(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")))
              .withColumn("shard", range_of(F.col(key), edges).cast("int")).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts))))
    counts = placed.groupBy("shard", "_part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = written(counts.select("shard", "_part", F.coalesce(before, F.lit(0)).alias("_start")), "starts")
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key)) - 1
    return placed.withColumn("_number", number).join(starts, ["shard", "_part"]).withColumn("slot", F.col("_start") + F.col("_number")).drop("_part", "_number", "_start")


def document_shards(spark, sf_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document, by bytes of text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                               content_key(text, F.col("doc_id")).alias("key")), "sizes")
    return sharded(rows, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
