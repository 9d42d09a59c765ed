"""Hard negatives for contrastive training: near misses of another label, for each anchor and positive.

Vectors are scored by exact integer inner products. Candidates are dealt into tiles of bounded size and the
anchors are sent to every tile in small blocks, so a task holds one tile and one block whatever the number of
vectors. Each block is multiplied with the tile by Strassen's recursion. A tile keeps only its best few rows for
each anchor; these short lists are merged over all tiles, first for the positives, then for the windows of scores
that the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.storage import written

#: Candidates in a tile at most (about), and fewer if there would be too few tiles for all tasks, but not below.
TILE_ROWS, LEAST_TILE_ROWS = 16_384, 2_048
#: Anchors multiplied with a tile at once.
ANCHOR_ROWS = 256
#: Matrices with a side of this length or less are multiplied directly.
DIRECT = 32
#: Components are held as 64-bit integers; a vector with a larger component takes no part.
LARGEST = 2.0**62


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in 64-bit integers by seven products of half the size, with zeros where a side is odd.

    Sums wrap around, which cancels out wherever the true result fits into 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * h, 2 * j), np.int64)
    out[:h, :j] = p1 + p4 - p5 + p7
    out[:h, j:] = p3 + p5
    out[h:, :j] = p2 + p4
    out[h:, j:] = p1 - p2 + p3 + p6
    return out[:m, :n]


def matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros, ``width`` columns at least."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max([width, *lengths])), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Tile:
    """Candidates by ascending id, so that a stable sort by score leaves ties in the order of ids."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks().sort_by("id")
        self.id = rows["id"].to_numpy()
        self.label = np.array(rows["label"].to_pylist(), object)
        self.vectors = matrix(rows["vector"].combine_chunks()).T

    def scores(self, anchors: pa.ListArray) -> np.ndarray:
        """A row of scores for each anchor."""
        a = matrix(anchors, len(self.vectors))
        short = a.shape[1] - len(self.vectors)
        return strassen(a, np.pad(self.vectors, ((0, short), (0, 0))) if short else self.vectors)


def _first(scores: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Indices of the ``n`` highest scores among ``chosen``, ties in the order of the indices."""
    if len(chosen) > 4 * n:
        chosen = chosen[scores[chosen] >= np.partition(scores[chosen], -n)[-n]]
    return chosen[np.argsort(-scores[chosen], kind="stable")[:n]]


def window(positive: int) -> tuple[int, int]:
    """Least and greatest integer score between 30 and 90 in a hundred of the positive's score."""
    return -(-3 * positive // 10), 9 * positive // 10


def by_tile(anchors: DataFrame, candidates: DataFrame, tiles: int, best: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Bring every anchor to every tile of candidates; ``best(anchor, tile, scores)`` gives the rows to keep.

    In a tile the candidates come first, then the anchors in blocks; nothing else is held.
    """
    extra = [c for c in anchors.columns if c not in candidates.columns]
    sent = anchors.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumn("asks", F.lit(1))
    held = candidates.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")).withColumn("asks", F.lit(0))
    for c in extra:
        held = held.withColumn(c, F.lit(None).cast(anchors.schema[c].dataType))
    names = [c.split()[0] for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, tile, at = [], None, None
        for batch in batches:
            kind = batch["tile"].to_numpy() * 2 + batch["asks"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if kind[a] % 2 == 0:
                    if at != kind[a]:
                        gathered, tile, at = [], None, kind[a]
                    gathered.append(batch.slice(a, b - a))
                elif at == kind[a] - 1:
                    tile = tile or Tile(gathered)
                    gathered = []
                    for k in range(a, b, ANCHOR_ROWS):
                        block = batch.slice(k, min(ANCHOR_ROWS, b - k))
                        scores = tile.scores(block["vector"])
                        found = [x for row, of in zip(block.drop_columns(["vector"]).to_pylist(), scores) for x in best(row, tile, of)]
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    both = held.unionByName(sent).repartition(tiles, "tile").sortWithinPartitions("tile", "asks")
    return both.mapInArrow(search, schema)


def merged(lists: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
    """The first ``n`` rows of each key with their ``rank``: highest score first, ties by smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def integer_vectors(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector``, each component as the floor of 256 times its value.

    Rows with a null id, label, vector or component take no part, nor do those with an infinite or NaN
    component. Of rows that share an id the one with the least label, then the least vector, counts.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double") * 256)
    fit = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    usable = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), scaled.alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & fit)
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("id", "row.label", F.transform("row.vector", lambda x: F.floor(x).cast("long")).alias("vector"))


def hard_negatives(rows: DataFrame, anchors: str, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 10) -> DataFrame:
    """Negatives for each anchor and positive, from all ``rows``.

    ``anchors`` is a condition on ``id`` that says which rows are anchors. An anchor's positives are its
    highest-scoring other rows of the same label; the negatives of a positive are the highest-scoring rows of
    other labels whose score lies between 30 and 90 in a hundred of the positive's. Ties go to the smaller id.
    Vectors of unequal length count as filled up with zeros. See ``integer_vectors`` for rows that take no
    part; other columns of ``rows`` don't matter. Without anchors, positives or negatives there are no rows.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    vectors = written(integer_vectors(rows, key, label, vector), "vectors")
    count, tasks = vectors.count(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = max(1, -(-count // TILE_ROWS), min(tasks, count // LEAST_TILE_ROWS))
    chosen = vectors.where(anchors)

    def nearest(anchor: dict, tile: Tile, scores: np.ndarray) -> Iterator[tuple]:
        same = np.flatnonzero((tile.label == anchor["label"]) & (tile.id != anchor["id"]))
        for k in _first(scores, same, positives):
            yield anchor["id"], int(tile.id[k]), int(scores[k])

    def misses(anchor: dict, tile: Tile, scores: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero(tile.label != anchor["label"])
        others = others[np.argsort(-scores[others], kind="stable")]
        falling = -scores[others]
        for positive in anchor["positives"]:
            least, most = window(positive["score"])
            if least <= most:
                a = np.searchsorted(falling, -most)
                b = min(a + negatives, np.searchsorted(falling, -least, side="right"))
                for k in others[a:b]:
                    yield anchor["id"], positive["id"], positive["score"], int(tile.id[k]), int(scores[k])

    near = by_tile(chosen, vectors, tiles, nearest, "anchor_id long, positive_id long, positive_score long")
    near = merged(near, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = written(chosen.join(lists, "id"), "anchors")
    far = by_tile(asked, vectors, tiles, misses, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return merged(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
