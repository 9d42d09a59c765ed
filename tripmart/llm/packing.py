"""Packing of tokenised documents into sequences of a fixed length.

How well pieces fit together depends on their lengths alone, and there are only as many lengths as a
sequence has tokens. So the plan is made on the counts per length: first the dominance reduction of
Martello and Toth fixes bins that no other choice can beat, then best-fit places what is left.
Each piece finds its place from its rank among the pieces of equal length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import written
from tripmart.llm.tokens import text_ids

SEQUENCE = 2048
#: Ends each document.
END_ID = 0
_OUT_BYTES = 4 << 20


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE) -> DataFrame:
    """The documents' ids with ``END_ID`` after each, cut where they are longer than ``capacity``.

    Columns ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit numbers), and
    ``part, rank``: a number for the writing task, and a count of its earlier pieces of that length. The table
    is written once, so both stay as they are. Only the first piece of a cut document may be shorter.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_ids(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        names = ["doc_id", "piece", "start", "length", "ids", "part", "rank"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        for b in batches:
            for doc, text in zip(b.column(0), b.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (start, stop) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc.as_py(), k, start, stop - start, ids[4 * start : 4 * stop], part, int(seen[stop - start])))
                    seen[stop - start] += 1
                size += len(ids)
                if size > _OUT_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()

    schema = "doc_id long, piece int, start long, length long, ids binary, part long, rank long"
    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema), "pieces")


class Plan:
    """Bins for ``counts[length]`` items; ``slots[length]`` says where items of a length go, by rank."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity, self.bins = np.array(counts, np.int64), capacity, 0
        #: Per length: first rank, items of it per bin, first bin, offset in the bin.
        self.slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self._placed = np.zeros(capacity + 1, np.int64)
        self.reduce()
        self.fixed_bins = self.bins
        self.best_fit()

    def _put(self, length: int, each: int, first_bin: int, bins: int, offset: int) -> None:
        self.slots[length].append((int(self._placed[length]), each, first_bin, offset))
        self._placed[length] += each * bins
        self.left[length] -= each * bins

    def _fix(self, lengths: list[int], bins: int) -> None:
        offset = 0
        for length in lengths:
            self._put(length, 1, self.bins, bins, offset)
            offset += length
        self.bins += bins

    def _partner(self, w: int) -> int | None:
        """The length that is best beside ``w`` whatever the rest holds; 0 for none, None if unknown.

        One item that takes at least as much room as any set of items that fit beside ``w`` dominates them
        all, if no such set has more than two items.
        """
        left = self.left.copy()
        left[w] -= 1
        room = self.capacity - w
        fitting = np.flatnonzero(left[: room + 1])
        if not len(fitting):
            return 0
        best = int(fitting[-1])
        least = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
        if best == room or len(least) < 2 or least[0] + least[1] > room:
            return best
        if len(least) == 3 and least.sum() <= room:
            return None
        other = np.searchsorted(fitting, room - fitting, side="right") - 1
        other -= (other == np.arange(len(fitting))) & (left[fitting] < 2)
        pairs = np.where(other >= 0, fitting + fitting[other], 0)
        return best if best >= pairs[(other >= 0) & (pairs <= room)].max(initial=0) else None

    def reduce(self) -> None:
        """Fix bins for as long as some length has a partner that dominates all other choices."""
        fixed = True
        while fixed:
            fixed = False
            for w in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[w] and (best := self._partner(w)) is not None:
                    fixed = True
                    # The same choice holds for further copies while both lengths last.
                    most = self.left[w] if not best else self.left[w] // 2 if best == w else min(self.left[w], self.left[best])
                    self._fix([w, best] if best else [w], int(most))

    def best_fit(self) -> None:
        """Longest first, each item into the fullest bin that has room; equal bins are handled at once."""
        open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: first bin, bins
        rooms = np.zeros(self.capacity + 1, bool)
        for w in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[w]:
                fitting = np.flatnonzero(rooms[w:])
                if len(fitting):
                    room = int(fitting[0]) + w
                    first, bins = open_bins[room].pop()
                    rooms[room] = bool(open_bins[room])
                else:
                    room, first, bins = self.capacity, self.bins, -(-int(self.left[w]) // (self.capacity // w))
                    self.bins += bins
                each = min(room // w, int(self.left[w]))
                used = min(bins, int(self.left[w]) // each)
                self._put(w, each, first, used, self.capacity - room)
                for at, n, free in ((first, used, room - each * w), (first + used, bins - used, room)):
                    if n and free:
                        open_bins[free].append((at, n))
                        rooms[free] = True


def packed(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the plan finds.

    Needs the columns ``length, part, rank`` of :func:`pieces` (the last two are dropped) and keeps all others.
    Sequences are filled without gaps from offset 0. An empty table gives an empty table.
    """
    counts = written(pieces.groupBy("length", "part").count(), "lengths")
    # At most one row per length.
    total = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():
        total[length] = n
    slots = Plan(total, capacity).slots
    table = np.array([(length, *slot) for length in sorted(slots) for slot in slots[length]], np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, first_bin, offset = shared.value.T
        shift = np.int64(1) << 50
        for batch in batches:
            w, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(length * shift + first, w * shift + rank, side="right") - 1
            bins, copy = np.divmod(rank - first[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first_bin[at] + bins), pa.array(offset[at] + copy * w)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("_before")), ["length", "part"])
    kept = [c for c in pieces.columns if c not in ("part", "rank", "sequence_id", "offset")]
    rows = ranked.select(*kept, (F.col("_before") + F.col("rank")).alias("_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    cut = pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
    short = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "rank")
    return packed(short)
