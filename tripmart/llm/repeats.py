"""Removal of long byte strings that occur more than once in a corpus, by a distributed suffix array.

A full suffix array holds one entry per byte. Here most entries are settled before any sorting. Each 200-byte
string has an anchor: the 32 bytes in it with the least hash. Equal strings have equal anchors at equal places, so
strings that share an anchor position are handled as one segment, and

* a segment whose anchor occurs nowhere else holds no repeated string,
* a segment that occurs again as a whole holds nothing but repeated strings,
* only segments that share an anchor with different ones are left, one copy of each.

The suffixes of those are range-partitioned by the leading tokens of their anchor, with splitters that Spark samples, and
sorted by multikey quicksort on tokens of eight bytes. Equal anchors never straddle a boundary between
partitions, so neighbours in one partition are all that has to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written
from tripmart.llm.words import _BYTE_VALUES, Block, blocks, mix, powers

LENGTH = 200
ANCHOR = 32
#: Bytes of segments that are sorted at once; only a larger group of one anchor takes more.
SORT_BYTES = 4 << 20

_REACH = LENGTH - ANCHOR + 1


def segments(block: Block) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: ``row``, first string ``at`` (in its text), strings ``n``, place ``o`` of the
    anchor after ``at``, and hashes of the ``anchor`` and of the ``whole`` segment."""
    size = len(block.data)
    empty = np.zeros(0, np.int64)
    if size < LENGTH:
        return dict(row=empty, at=empty, n=empty, o=empty, anchor=empty, whole=empty)
    up, down = powers(size + 1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[block.data] * up[:size], out=total[1:])
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[: size - ANCHOR + 1])

    # The leftmost least hash of every _REACH: from running minima of fixed pieces, forwards and backwards.
    places = np.uint64((1 << int(size).bit_length()) - 1)
    value = np.full(-(-len(hashes) // _REACH) * _REACH, 2**64 - 1, np.uint64)
    value[: len(hashes)] = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    value = value.reshape(-1, _REACH)
    ahead = np.minimum.accumulate(value, 1).ravel()
    back = np.minimum.accumulate(value[:, ::-1], 1)[:, ::-1].ravel()
    count = size - LENGTH + 1
    anchor = (np.minimum(back[:count], ahead[_REACH - 1 : _REACH - 1 + count]) & places).astype(np.int64)

    start = np.arange(count)
    inside = np.zeros(size + 1, bool)  # strings that would cross into the next text
    for edge in block.starts[1:]:
        inside[max(0, edge - LENGTH + 1) : edge] = True
    start = start[~inside[:count]]
    anchor = anchor[start]
    if not len(start):
        return dict(row=empty, at=empty, n=empty, o=empty, anchor=empty, whole=empty)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(start) != 1))))
    first, last = start[new], start[np.append(new[1:] - 1, len(start) - 1)]
    row, o = block.row_of(first), anchor[new] - first
    whole = mix((total[last + LENGTH] - total[first]) * down[first] + (o * 1000 + last - first).astype(np.uint64))
    return dict(row=row, at=first - block.starts[row], n=last - first + 1, o=o, anchor=hashes[anchor[new]].view(np.int64), whole=whole.view(np.int64))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            found = segments(block)
            key = batch.select(["_id", "_hash"]).take(pa.array(found["row"] + block.first))
            yield pa.RecordBatch.from_arrays([*key.columns, *(pa.array(found[c]) for c in ("anchor", "whole", "at", "n", "o"))],
                                             ["_id", "_hash", "anchor", "whole", "at", "n", "o"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments that a text stands for, with their bytes."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = memoryview(text.as_buffer())
            rows += [(bytes(data[s["at"] + s["o"] :][:8]), s["anchor"], s["whole"], s["copies"], s["n"], bytes(data[s["at"] : s["at"] + s["n"] + LENGTH - 1])) for s in wanted]
        if rows:
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["lead", "anchor", "whole", "copies", "n", "segment"])


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal another one, by multikey quicksort.

    All are sorted by their first token; runs with equal tokens are sorted by the next, and so on. A run
    of one string is done.
    """
    token = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    alive = np.arange(len(starts))
    run = np.zeros(len(starts), np.int64)
    for depth in range(0, length, 8):
        value = token[starts[alive] + min(depth, length - 8)]
        unlike = np.append(False, (value[1:] != value[:-1]) & (run[1:] == run[:-1]))
        if unlike.any():
            torn = np.zeros(run[-1] + 1, bool)
            torn[run[unlike]] = True
            part = np.flatnonzero(torn[run])
            order = part[np.lexsort((value[part], run[part]))]
            alive[part], value[part] = alive[order], value[order]  # runs keep their places
        edge = np.append(True, (value[1:] != value[:-1]) | (run[1:] != run[:-1]))
        shared = ~(edge & np.append(edge[1:], True))
        alive, run = alive[shared], np.cumsum(edge)[shared]
        if not len(alive):
            break
    out = np.zeros(len(starts), bool)
    out[alive] = True
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per segment, the runs of its strings that occur in another segment too."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        text = next(blocks(table["segment"].combine_chunks(), 1 << 62))
        n = table["n"].to_numpy()
        first = np.cumsum(n) - n
        starts = np.arange(n.sum()) - np.repeat(first - text.starts[:-1], n)
        same = repeated_suffixes(np.ascontiguousarray(text.data), starts)
        owner = np.repeat(np.arange(len(n)), n)
        same |= table["copies"].to_numpy()[owner] > 1
        joined = same[1:] & same[:-1] & (owner[1:] == owner[:-1])
        begin, end = np.flatnonzero(same & ~np.append(False, joined)), np.flatnonzero(same & ~np.append(joined, False))
        of = owner[begin]
        return pa.RecordBatch.from_arrays([table["anchor"].combine_chunks().take(pa.array(of)), table["whole"].combine_chunks().take(pa.array(of)),
                                           pa.array(begin - first[of]), pa.array(end - begin + 1)], ["anchor", "whole", "skip", "strings"])

    held, size = [], 0
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            if held and size > SORT_BYTES and held[-1].column("anchor")[-1] != part.column("anchor")[0]:
                yield compared(pa.Table.from_batches(held))
                held, size = [], 0
            held.append(part)
            size += (part.column("n").to_numpy() + LENGTH - 1).sum()
    if held:
        yield compared(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans:
                at, end = np.array([(s["at"], s["end"]) for s in spans]).T
                np.add.at(edges, at, 1)
                np.add.at(edges, end, -1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()]))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs(doc_id, text)``.

    Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere in the corpus, or elsewhere in the same
    text, is removed; no copy stays. ``kept`` holds the other bytes, ``n_spans`` counts the removed runs. Matches don't cross
    texts. A null text counts as empty. Repeated rows are copies of each other. Other columns are left out.
    """
    # Rows are told apart by id and content, since ids may be missing or repeated.
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id"), F.xxhash64("text").alias("_hash"))
    key = ["_id", "_hash"]
    found = docs.select(*key, "text").where(F.octet_length("text") >= LENGTH).mapInArrow(
        _find, "_id long, _hash long, anchor long, whole long, at long, n long, o long")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed")).where("times > 1")
    shared = written(found.join(anchors.select("anchor", "mixed"), "anchor"), "segments")

    mixed = shared.where("mixed").groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*key, "at", "n", "o")).alias("x"))
    wanted = mixed.groupBy("x._id", "x._hash").agg(F.collect_list(F.struct("anchor", "whole", "copies", "x.at", "x.n", "x.o")).alias("wanted"))
    texts = docs.select(*key, "text")
    one = texts.join(wanted, key).select("text", "wanted")
    cut = one.mapInArrow(_cut_out, "lead binary, anchor long, whole long, copies long, n long, segment binary").distinct()
    sorted_ = cut.repartitionByRange("lead", "anchor").sortWithinPartitions("lead", "anchor")
    runs = sorted_.mapInArrow(_compare, "anchor long, whole long, skip long, strings long")

    span = lambda at, strings: F.struct(at.alias("at"), (at + strings + (LENGTH - 1)).alias("end"))
    spans = (shared.where("not mixed").select(*key, span(F.col("at"), F.col("n")).alias("span"))
             .union(shared.where("mixed").join(runs, ["anchor", "whole"]).select(*key, span(F.col("at") + F.col("skip"), F.col("strings")).alias("span"))))
    gone = spans.groupBy(*key).agg(F.collect_list("span").alias("spans"))
    return docs.join(gone, key, "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings, as a checksum."""
    out = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
