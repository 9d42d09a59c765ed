"""Benchmark decontamination: find test items inside training documents.

The test items form an inverted index with BM25 weights. Every passage of every document queries it
for all items above a score threshold. As in block-max WAND, the largest weight that a term has in a
block of items bounds what the block can score, and only blocks whose bound reaches the threshold
are scored. A retrieved item counts as leaked if its question and its answer both overlap the passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import LOWER, Block, blocks, whole, windows

#: Share of an item's own BM25 score that a passage must reach.
THRESHOLD = 0.7
#: Share of the question's and of the answer's shingles that must occur in the passage.
OVERLAP = 0.8
WIDTH = 5
K1, B = 1.2, 0.75
#: Items of one index, and items of one block of it.
INDEX_ITEMS, BLOCK_ITEMS = 256, 4
#: Bytes of test items that are sent to the executors at once; more items take more passes.
PASS_BYTES = 16 << 20

#: Letters in lower case, and ASCII punctuation as white space: neither tells texts apart.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0x20

LEAK = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def _words(text: str) -> np.ndarray:
    block = whole(pa.array([text]))
    block = Block(0, PLAIN[block.data], block.starts)
    return block.hashes(*block.words())


def _shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(windows(words, np.zeros(len(words), int), max(1, min(WIDTH, len(words))))[0])


def question_and_answer(text: str) -> tuple[str, str]:
    """The item's last sentence is the answer, what stands before it the question."""
    body = text.rstrip()
    cut = max(body.rfind(mark, 0, len(body) - 1) for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n", "\n"))
    return (body[: cut + 1], body[cut + 1 :]) if cut > 0 else (body, body)


class ItemIndex:
    """BM25 weights of up to ``INDEX_ITEMS`` items, each item's own score being 1."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(text) for _, text in items]
        words = [_words(text) for _, text in items]
        self.terms = np.unique(np.concatenate(words))
        self.longest = max(map(len, words))
        mean = np.mean([len(w) for w in words])
        tf = np.zeros((len(self.terms), -(-len(items) // BLOCK_ITEMS) * BLOCK_ITEMS), np.float32)
        for k, w in enumerate(words):
            np.add.at(tf[:, k], np.searchsorted(self.terms, w), 1)
        size = np.ones(tf.shape[1], np.float32)
        size[: len(items)] = [len(w) / mean for w in words]
        df = (tf > 0).sum(1, keepdims=True)
        idf = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))
        self.weights = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size))
        self.weights /= np.maximum(self.weights.sum(0), 1e-9)
        self.weights = self.weights.astype(np.float32)
        self.most = self.weights.reshape(len(self.terms), -1, BLOCK_ITEMS).max(2)

    def leaks(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """The row and the leak, for words ``hashes`` that belong to texts ``rows``."""
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == hashes)
        if not len(known):
            return
        # Texts are cut into steps as long as the longest item; a passage is two steps, so each item fits one.
        first = np.concatenate(([0], np.flatnonzero(np.diff(rows)) + 1))
        within = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
        step = np.cumsum((within % self.longest) == 0) - 1
        starts = np.flatnonzero((within % self.longest) == 0)
        once = np.unique(step[known] * len(self.terms) + place[known])  # each term counts once
        filled, at = np.unique(once // len(self.terms), return_index=True)
        bound = np.zeros((len(starts) + 1, self.most.shape[1]), np.float32)
        bound[filled] = np.add.reduceat(self.most[once % len(self.terms)], at)
        follows = np.append(rows[starts[1:]] == rows[starts[:-1]], False)
        bound[:-1][follows] += bound[1:][follows]
        ends = np.append(starts[1:], len(rows))
        seen = set()
        for s, block in zip(*np.nonzero(bound[:-1] >= THRESHOLD - 1e-4)):
            passage = slice(starts[s], ends[s + 1] if follows[s] else ends[s])
            terms = np.unique(place[passage][self.terms[place[passage]] == hashes[passage]])
            scores = self.weights[terms, block * BLOCK_ITEMS : (block + 1) * BLOCK_ITEMS].sum(0)
            for k in np.flatnonzero(scores >= THRESHOLD) + block * BLOCK_ITEMS:
                if (rows[starts[s]], k) not in seen:
                    shares = [self._share(part, hashes[passage]) for part in self.parts[k]]
                    if min(shares) >= OVERLAP:
                        seen.add((rows[starts[s]], k))
                        yield int(rows[starts[s]]), (self.ids[k], float(scores[k % BLOCK_ITEMS]), *shares)

    @staticmethod
    def _share(part: str, passage: np.ndarray) -> float:
        words = _words(part)
        if not len(words):
            return 1.0
        wanted = _shingles(words)
        width = max(1, min(WIDTH, len(words)))
        return float(np.isin(wanted, windows(passage, np.zeros(len(passage), int), width)[0]).mean())


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the test items of ``benchmark(item_id, text)`` found in ``text``.

    Each leak has ``item_id``, ``score`` (share of the item's own BM25 score) and the overlaps of question
    and answer. Case of A to Z and ASCII punctuation don't matter. A null or empty text has no leaks, and null or blank
    items are not searched for. Repeated documents are searched alike; a repeated item is reported as
    often as it stands in ``benchmark``. A column named ``leaks`` is replaced. Nothing is shuffled; a benchmark
    larger than ``PASS_BYTES`` is searched for in several passes.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("text").rlike(r"[^\s\p{Punct}]")).select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / PASS_BYTES))
    out = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "leaks")).withColumn("leaks", F.expr(f"cast(array() as {LEAK})"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        if part:
            out = _searched(out, [tuple(r) for r in part], text)
    return out


def _searched(docs: DataFrame, items: list[tuple[int, str]], text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [ItemIndex(shared.value[i : i + INDEX_ITEMS]) for i in range(0, len(shared.value), INDEX_ITEMS)]
        for batch in batches:
            leaks = batch.column("leaks").to_pylist()
            for block in blocks(batch.column(text)):
                block = Block(block.first, PLAIN[block.data], block.starts)
                starts, ends = block.words()
                if len(starts):
                    hashes, rows = block.hashes(starts, ends), block.row_of(starts)
                    for index in indexes:
                        for row, leak in index.leaks(hashes, rows):
                            leaks[block.first + row].append(dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), leak)))
            yield batch.set_column(batch.schema.names.index("leaks"), "leaks", pa.array(leaks, batch.schema.field("leaks").type))

    return docs.mapInArrow(search, docs.schema)


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """One row for each test item found in a document."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
