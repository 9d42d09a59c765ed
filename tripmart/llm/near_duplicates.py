"""Near-duplicate documents by circulant MinHash, with exact confirmation.

A signature coordinate is the least value of a permuted shingle hash. All coordinates come from two
permutations: the first scatters the hashes, the second is applied after a circular shift that
grows from one coordinate to the next (Li and Li, 2022). Documents that agree in all coordinates
of a band become candidates, and are linked if their full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.storage import Scratch, written
from tripmart.llm.words import LOWER, Block, blocks, mix, shingles, slices, whole

#: At a similarity of 0.8, (1 - 0.8^3)^16 or one link in 95,000 shares no band.
BANDS, ROWS = 16, 3
#: Shared shingles in a hundred of the union that link two documents.
PERCENT = 80
WIDTH = 5

#: Words of 64 bits in which a document marks its shingles. Shingles that share a bit hide differences, so with few
#: words many unlike documents of a large group have to be compared by their texts.
MARKS = 64
#: Members of a bucket that are compared with as many others at once.
CHUNK = 1024
#: Words of 64 bits in the filter that picks the texts worth comparing; it is broadcast, at 16 bytes a word.
FILTER_WORDS = 1 << 18

_STEP = np.uint64(0xD6E8FEB86659FD93)


def _second(x: np.ndarray) -> np.ndarray:
    """The permutation that follows the circular shift."""
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """One row per set, one column per coordinate; set i is ``hashes[starts[i]:starts[i + 1]]``."""
    scattered = mix(hashes + _STEP)
    out = np.empty((len(starts), coordinates), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(coordinates):
            out[:, k] = np.minimum.reduceat(_second(scattered + np.uint64(k) * _STEP), starts)
    return out


def marked(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """A bit per shingle, ``MARKS`` words for each of ``n`` documents; some shingles share a bit."""
    bits = np.unique(rows * (64 * MARKS) + (hashes % np.uint64(64 * MARKS)).astype(np.int64))
    out = np.zeros(n * MARKS, np.uint64)
    if len(bits):
        word, at = np.unique(bits >> 6, return_index=True)
        out[word] = np.add.reduceat(np.uint64(1) << (bits & 63).astype(np.uint64), at)
    return out


def _possible(percent: int, every: bool):
    """Pairs of a bucket's members in different components whose sets can be similar enough.

    Each bit that only one of two sets has stands for a shingle that the other lacks, which bounds what they share.
    Without ``every``, each member is paired only with that possible partner which has most partners itself.
    """
    def pairs(group: pa.Table) -> pa.RecordBatch:
        ids, size, component = (group[c].to_numpy() for c in ("a", "n", "component"))
        marks = np.array(group["marks"].combine_chunks().flatten()).view(np.uint64).reshape(len(ids), -1)
        i, j = (np.flatnonzero(group["chunk"].to_numpy() == group[c][0].as_py()) for c in ("low", "high"))
        unlike = component[i][:, None] != component[j]
        if not unlike.any():
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["a", "b"])
        ours, theirs = np.zeros(unlike.shape, np.int64), np.zeros(unlike.shape, np.int64)
        for word in marks.T:
            x, y = word[i][:, None], word[j]
            ours += np.bitwise_count(x & ~y)
            theirs += np.bitwise_count(y & ~x)
        n, m = size[i][:, None], size[j]
        able = unlike & (100 * (n - ours) >= percent * (m + ours)) & (100 * (m - theirs) >= percent * (n + theirs))
        if every:
            x, y = np.nonzero(able)
        else:
            of_i, of_j = able.sum(1), able.sum(0)
            x, y = np.flatnonzero(of_i), np.flatnonzero(of_j)
            x, y = (np.concatenate((x, (able * of_i[:, None]).argmax(0)[y])), np.concatenate(((able * of_j).argmax(1)[x], y)))
        x, y = ids[i[x]], ids[j[y]]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["a", "b"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in ("band", "low", "high")]
            edges = [0, *(np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if held and any(held[0].column(c)[0] != part.column(c)[0] for c in ("band", "low", "high")):
                    yield pairs(pa.Table.from_batches(held))
                    held = []
                if part.num_rows:
                    held.append(part)
        if held:
            yield pairs(pa.Table.from_batches(held))

    return each


def _lowered(block: Block) -> Block:
    return Block(block.first, LOWER[block.data], block.starts)


def _signed(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, rows = shingles(_lowered(block), width)
                sizes = np.bincount(rows, minlength=block.rows)
                full = np.flatnonzero(sizes)
                bands = np.zeros((block.rows, BANDS), np.uint64)
                sums = np.zeros((block.rows, 2), np.uint64)
                if len(full):
                    starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                    sign = signatures(hashes, starts, BANDS * ROWS)
                    for b in range(BANDS):
                        key = np.full(len(full), b, np.uint64)
                        for r in range(ROWS):
                            key = mix(key ^ sign[:, b * ROWS + r])
                        bands[full, b] = key
                    sums[full, 0] = np.add.reduceat(hashes, starts)
                    sums[full, 1] = np.add.reduceat(mix(hashes), starts)
                ids = batch.column("doc_id").slice(block.first, block.rows)
                lists = lambda x, n: pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1, dtype=np.int32) * n), pa.array(x.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in sums.T.copy()),
                     lists(bands, BANDS), lists(marked(hashes, rows, block.rows), MARKS)],
                    ["doc_id", "n_shingles", "sum1", "sum2", "bands", "marks"])

    return sign


def _confirmed(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", "text_b"):
                keys, sizes = [], 0
                for side in ("text_a", "text_b"):
                    hashes, rows = shingles(_lowered(whole(part.column(side))), width)
                    keys.append((mix(hashes ^ mix(rows.astype(np.uint64))), rows))
                    sizes = sizes + np.bincount(rows, minlength=part.num_rows)
                _, at, _ = np.intersect1d(keys[0][0], keys[1][0], assume_unique=True, return_indices=True)
                shared = np.bincount(keys[0][1][at], minlength=part.num_rows)
                linked = 100 * shared >= percent * (sizes - shared)
                yield part.select(["a", "b"]).filter(pa.array(linked & (shared > 0)))

    return confirm


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` that their marks don't rule out; the bound is that of ``_possible``, so no link is lost."""
    of = lambda side: classes.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("marks").alias(f"marks_{side}"))
    only = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda n, k: n + k)
    enough = lambda n, m, lacking: 100 * (F.col(n) - lacking) >= percent * (F.col(m) + lacking)
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(enough("n_a", "n_b", only(F.col("marks_a"), F.col("marks_b"))) & enough("n_b", "n_a", only(F.col("marks_b"), F.col("marks_a"))))
            .select("a", "b"))


def _links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose texts' full shingle sets are similar enough."""
    texts = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(texts("a"), "a").join(texts("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_confirmed(width, percent), "a long, b long")


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each id in ``nodes(doc_id)``.

    A filter of fixed size goes to all tasks first, so that few other texts are shuffled. With very many nodes it
    lets more pass; the join decides.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(spot, 6).alias("word"), F.expr("shiftleft(1L, cast(spot % 64 as int))")
    bits = nodes.select(word, spot.alias("spot")).groupBy("word").agg(F.bit_or(bit).alias("bits"))
    near = docs.select("*", word, spot.alias("spot")).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    return near.select("doc_id", "text").join(nodes, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))


def _apart(buckets: DataFrame, found: DataFrame, marks: DataFrame) -> DataFrame:
    """Members of buckets that hold several components; those of a large bucket in chunks, so that no task holds them all."""
    placed = buckets.join(found.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low < high").select("band", "size")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    return (placed.join(apart, "band").join(marks, "a").select("band", "a", F.col("n_shingles").alias("n"), "component", "marks", chunks.alias("chunks"))
            .withColumn("chunk", F.pmod(F.xxhash64("a"), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("band", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "a", "n", "component", "marks"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Letters A to Z are lower-cased. Documents are linked if they share ``percent`` of a hundred of their
    shingles; ``component_id`` is the least id reachable over links, and that document is ``kept``.
    A null text or one without words has no shingles, links with nothing and is kept. Rows that
    repeat an id count as one document. Rows without an id are compared with none: they have no
    ``component_id`` and are kept.

    Documents with equal sets are one class, and only the class's least id is compared. In a band's
    bucket each member is first checked against the best-connected one. What this leaves apart, in different
    components, is checked between components: each member with its most promising partner, then whatever
    is still apart. So large groups of copies cost their size, and no link between components is lost.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    with Scratch(docs.sparkSession) as tables:
        keep = tables.written
        signed = keep(docs.mapInArrow(_signed(width), "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, marks array<long>"), "signatures")
        same_set = ["n_shingles", "sum1", "sum2"]
        classes = keep(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                       .agg(F.min_by(F.struct("doc_id", "bands", "marks"), "doc_id").alias("x")).select(*same_set, "x.*"), "classes")
        member = classes.select(F.col("doc_id").alias("a"), "n_shingles", F.explode("bands").alias("band"))
        shared = member.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        crowd = keep(member.join(shared, "band"), "members")
        # The text that others were made from meets more of them than they meet each other.
        known = crowd.groupBy("a").agg(F.sum("n").alias("met"))
        centre = crowd.join(known, "a").groupBy("band").agg(F.max_by("a", F.struct("met", -F.col("a"))).alias("b"))
        buckets = keep(crowd.select("a", "n_shingles", "band").join(centre, "band"), "buckets")
        tested = keep(buckets.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")

        nodes = keep(tested.select("a").union(tested.select("b")).distinct().withColumnRenamed("a", "doc_id"), "nodes")
        texts = keep(_texts(docs, nodes), "texts")
        found = components(keep(_links(_likely(tested, classes, percent), texts, width, percent), "links"), keep)

        marks = classes.select(F.col("doc_id").alias("a"), "marks")
        for every in (False, True):
            pairs = (_apart(buckets, found, marks).repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
                     .mapInArrow(_possible(percent, every), "a long, b long").distinct())
            pairs = keep(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
            links = keep(_links(pairs, texts, width, percent), "links")
            if links.take(1):
                found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links), keep)
            tested = tested.union(pairs)

        named = classes.select(*same_set, "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        named = named.select(*same_set, F.coalesce("component", "doc_id").alias("_component"))
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
        return written(signed.select("doc_id", *same_set).join(named, same_set, "left")
                       .select("doc_id", "n_shingles", component.alias("component_id"))
                       .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "near-duplicates")


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), width=4)
