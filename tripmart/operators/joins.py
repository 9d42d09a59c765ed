"""Join operators: size-checked broadcasts, zone role joins, the merge anti-join, conflict pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bytes a side may have to be broadcast: room for the names of some million files.
# Anything larger is joined by shuffle.
BROADCAST_MAX_BYTES = 128 << 20


def data_bytes(df: DataFrame) -> int:
    """Size of the rows of ``df`` in memory: the bytes of its texts, and 16 for each row and value."""
    texts = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in df.schema.fields
             if f.dataType.simpleString() == "string"]
    row = sum(texts, F.lit(16 * (1 + len(df.columns))))
    return df.select(row.cast("long").alias("size")).agg(F.sum("size")).first()[0] or 0


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size allows it; otherwise ``df`` for a shuffle join."""
    return F.broadcast(df) if data_bytes(df) <= max_bytes else df


def join_zone_roles(trips: DataFrame, zones: DataFrame,
                    roles=(("pickup", "pickup_locationid"), ("dropoff", "dropoff_locationid"))
                    ) -> DataFrame:
    """Inner-join a zone dimension once per role, adding ``<role>_borough`` and ``<role>_zone``.

    A trip whose id misses the dimension in any role is dropped. The dimension is broadcast
    once its size is checked, so the trips are never shuffled.
    """
    zones = checked_broadcast(zones.select("locationid", "borough", "zone"))
    out = trips
    for role, key in roles:
        z = zones.select(F.col("locationid").alias(f"_{role}_id"),
                         F.col("borough").alias(f"{role}_borough"),
                         F.col("zone").alias(f"{role}_zone"))
        out = out.join(z, out[key] == z[f"_{role}_id"], "inner").drop(f"_{role}_id")
    return out


#: Bytes that one 64-bit key takes while its table is built and broadcast, the driver's copies included.
KEY_BYTES = 128


def new_rows(batch: DataFrame, target: DataFrame, key: str = "unique_row_id", batch_rows: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (repeats within the batch stay).

    Only the key column of the target is read. If ``batch_rows``, the batch's size, is given and small enough, hashes
    of the batch's keys are broadcast first: the target is then filtered where it lies, and only keys that the
    batch has as well are shuffled. Otherwise both sides are shuffled.
    """
    held = target.select(key)
    if batch_rows is not None and batch_rows * KEY_BYTES <= BROADCAST_MAX_BYTES:
        asked = F.broadcast(batch.select(F.xxhash64(key).alias("_asked")).distinct())
        held = held.join(asked, F.xxhash64(held[key]) == F.col("_asked"), "left_semi")
    return batch.join(held, key, "left_anti")


#: Records of one key that meet in one task; larger groups are cut into chunks of about this size.
GROUP_RECORDS = 2_000


def conflict_pairs(records: DataFrame, keys: list[str], order: list[str], details: list[str],
                   group_records: int = GROUP_RECORDS) -> DataFrame:
    """Unordered pairs of different records sharing ``keys`` (NULLs equal).

    ``records`` holds distinct records; side ``a`` of each pair is the smaller by ``order``.
    Columns: the keys, then ``order`` and ``details`` of each side suffixed ``_a`` and ``_b``.

    A group of more than ``group_records`` records is cut into chunks, and each two chunks (and each chunk with
    itself) meet under a join key of their own, so that one very frequent key spreads over the cluster.
    """
    cols = order + details
    sizes = records.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    sizes = sizes.select(*[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.col("_n") / group_records).cast("int").alias("_chunks"))
    shared = records.join(sizes, [records[k].eqNullSafe(sizes[f"_{k}"]) for k in keys]).select(*keys, *cols, "_chunks")
    dealt = (shared.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.col("_chunks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
             .withColumn("_low", F.least("_chunk", "_other")).withColumn("_high", F.greatest("_chunk", "_other")))
    a = dealt.select(*keys, "_low", "_high", "_chunk", *[F.col(c).alias(f"{c}_a") for c in cols])
    b = dealt.select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(c).alias(f"{c}_of") for c in ("_low", "_high", "_chunk")],
                     *[F.col(c).alias(f"{c}_b") for c in cols])
    same = [a[k].eqNullSafe(b[f"_{k}"]) for k in keys] + [F.col("_low") == F.col("_low_of"), F.col("_high") == F.col("_high_of")]
    # Records of one chunk meet where the chunk meets itself, not again beside another.
    once = (F.col("_low") == F.col("_high")) | (F.col("_chunk") != F.col("_chunk_of"))
    sides = [F.struct(*[F.col(f"{c}_{side}") for c in cols]) for side in "ab"]
    return (a.join(b, same).where(once & (sides[0] < sides[1]))
            .select(*keys, *[f"{c}_a" for c in cols], *[f"{c}_b" for c in cols]))
