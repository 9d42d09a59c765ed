"""Quality rules: text statistics, hard limits and an isolation forest over the statistics.

Junk documents look unlike most others in a few simple statistics (symbols, capitals, repeated
words or lines). A forest of random splits isolates such documents after few cuts. The labelled
documents are dealt to the trees, so that all take part; the path length below which a document
counts as junk is the one that best separates all good and bad labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written
from tripmart.llm.words import Block, blocks, mix, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_upper", "n_marks"]

#: Trees of the forest, and documents that each needs at least; few documents go to several trees.
TREES, TREE_ROWS = 100, 256
#: Scores are told apart in steps of one part in this many, when the threshold is sought.
SCORE_STEPS = 1 << 16
#: The hard limits: words at least, and repeated words in a hundred at most.
MIN_WORDS, MAX_REPEATED = 10, 20


def _per_row(block: Block, positions: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, block.starts))


def _in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(rows.astype(np.uint64)))


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS``, one value per text of the block."""
    data, n = block.data, block.rows
    starts, ends = block.words()
    rows = block.row_of(starts)
    total = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    hashes = block.hashes(starts, ends)
    count = lambda of, weights=None: np.bincount(of, weights, minlength=n).astype(np.int64)

    out = {"n_words": count(rows), "word_chars": count(rows, total[ends] - total[starts])}
    for name, chosen in (("n_symbols", SYMBOLS[data]), ("n_upper", (data >= 65) & (data <= 90)),
                         ("n_marks", data == ord("!"))):
        out[name] = _per_row(block, np.flatnonzero(chosen))

    line_starts, line_ends = block.runs(data != 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_rows = block.row_of(line_starts)
    _, first = np.unique(_in_row(block.hashes(line_starts, line_ends), line_rows), return_index=True)
    out["n_dup_lines"] = count(line_rows) - count(line_rows[first])

    _, first = np.unique(_in_row(hashes, rows), return_index=True)
    out["n_distinct_words"] = count(rows[first])

    grams, at = windows(hashes, rows, 5)
    _, which, times = np.unique(_in_row(grams, rows[at]), return_inverse=True, return_counts=True)
    repeated = at[times[which] > 1]
    edges = np.zeros(len(rows) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + 5, -1)
    out["n_repeat_words"] = count(rows[np.cumsum(edges[:-1]) > 0])
    return out


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The rule statistics as rates, one row per document.

    Rates are cut off where more (or less) says nothing new, so that chance extremes of ordinary
    texts don't count as odd. Repeated words and lines have limits of their own.
    """
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.minimum(c["n_symbols"] / words, 1), c["n_upper"] / (chars + 50), np.minimum(c["n_marks"] / words, 1),
        # Long texts repeat more words, so few distinct ones count against the length.
        np.minimum(np.log1p(c["n_distinct_words"]) / np.log1p(words), 0.9),
    ])


class IsolationForest:
    """Trees of random splits; ``score`` is high for rows that few splits isolate."""

    depth = int(np.log2(TREE_ROWS))

    def __init__(self, trees: list[tuple[np.ndarray, ...]], rows: float):
        """``trees`` as ``grow`` gave them, from ``rows`` rows each on average."""
        self.trees, self.usual = trees, max(self._unsplit(rows), 1e-9)

    @staticmethod
    def _unsplit(n: float) -> float:
        """Mean depth at which a random tree would isolate one of ``n`` rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma if n > 2 else 0.5) - 2 * (n - 1) / n

    @classmethod
    def grow(cls, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """One tree over ``rows``: each node's column and value to split at, first child (or -1) and path length."""
        column, value, child, length = [], [], [], []
        todo = [(rows, 0)]
        for part, depth in todo:  # grows while it is read: breadth first
            low, high = part.min(0), part.max(0)
            spread = np.flatnonzero(high > low)
            column.append(0), value.append(np.inf), child.append(-1), length.append(depth + cls._unsplit(len(part)))
            if depth < cls.depth and len(spread):
                column[-1] = rng.choice(spread)
                value[-1] = rng.uniform(low[column[-1]], high[column[-1]])
                child[-1] = len(todo)
                left = part[:, column[-1]] <= value[-1]
                todo += [(part[left], depth + 1), (part[~left], depth + 1)]
        return np.array(column), np.array(value), np.array(child), np.array(length)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, child, length in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                inner = child[node] >= 0
                right = rows[each, column[node]] > value[node]
                node = np.where(inner, child[node] + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.trees) / self.usual)


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score above which a document counts as bad, with the fewest mistakes per class.

    ``scores`` are different ones; ``good`` and ``bad`` count the documents that have each.
    """
    if not bad.any() or not good.any():
        return np.inf
    order = np.argsort(scores)
    s, g, b = scores[order], good[order], bad[order]
    kept_bad = np.concatenate(([0], np.cumsum(b))) / b.sum()
    lost_good = 1 - np.concatenate(([0], np.cumsum(g))) / g.sum()
    cost = kept_bad + lost_good
    k = int(np.argmin(cost))
    return float(np.mean(s[max(0, k - 1) : k + 1])) if 0 < k < len(s) else (np.inf if k else -np.inf)


def with_counts(docs: DataFrame, score=None, text: str = "text", keep=None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the columns ``COUNTS`` (and ``score``, if a function of the features is given)."""
    names = [*COUNTS, *(["anomaly"] if score else [])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_counts(block) for block in blocks(batch.column(0))]
            if parts:
                counts = {k: np.concatenate([p[k] for p in parts]) for k in COUNTS}
                out = [*(pa.array(counts[k]) for k in COUNTS), *([pa.array(score(features(counts)))] if score else [])]
                yield pa.RecordBatch.from_arrays([*out, *batch.columns[1:]], [*names, *batch.schema.names[1:]])

    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c not in names]
    rows = docs.select(F.col(text).alias("_text"), *kept)
    schema = ", ".join([*(f"{c} long" for c in COUNTS), *(["anomaly double"] if score else []),
                        *(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])])
    return rows.mapInArrow(count, schema)


def grown_trees(counted: DataFrame, rows: int) -> list[tuple[np.ndarray, ...]]:
    """The forest's trees, each grown in a task of its own from the documents dealt to it; together they see all."""
    copies = min(TREES, -(-TREES * TREE_ROWS // rows))
    dealt = counted.select(*COUNTS, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"), "doc_id").select(
        *COUNTS, F.pmod(F.xxhash64("doc_id") + F.col("_copy"), F.lit(TREES)).cast("int").alias("tree"))

    def grow(table: pa.Table) -> pa.Table:
        number = table["tree"][0].as_py()
        ordered = table.sort_by([(c, "ascending") for c in COUNTS])
        tree = IsolationForest.grow(features({c: ordered[c].to_numpy() for c in COUNTS}), np.random.default_rng(number))
        return pa.table({"tree": pa.array([number], pa.int32()), **{k: [v.tolist()] for k, v in zip(("at", "value", "child", "length"), tree)}})

    grown = dealt.groupBy("tree").applyInArrow(grow, "tree int, at array<long>, value array<double>, child array<long>, length array<double>")
    return [tuple(np.array(part) for part in r[1:]) for r in sorted(grown.collect())]


def labelled_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS`` and ``_quality`` of the labelled documents.

    Texts are counted where they lie, so that only their counts are shuffled to the labels.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    return with_counts(docs, keep=["doc_id"]).join(known, "doc_id")


def fit(docs: DataFrame, labels: DataFrame):
    """A forest and its threshold from all labelled documents, or None without labels."""
    counted = written(labelled_counts(docs, labels), "quality-counts")
    rows = counted.count()
    if not rows:
        return None
    forest = IsolationForest(grown_trees(counted, rows), max(rows / TREES, min(rows, TREE_ROWS)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(forest.score(features({c: batch[c].to_numpy() for c in COUNTS})) * SCORE_STEPS)
            yield pa.RecordBatch.from_arrays([pa.array(steps.astype(np.int64)), batch["_quality"]], ["step", "_quality"])

    kind = counted.schema["_quality"].dataType.simpleString()
    steps = (counted.select(*COUNTS, "_quality").mapInArrow(score, f"step long, _quality {kind}").groupBy("step")
             .agg(F.count_if(F.col("_quality") != 0).alias("good"), F.count_if(F.col("_quality") == 0).alias("bad")).toPandas())
    return forest, best_threshold(*(steps[c].to_numpy() / n for c, n in (("step", SCORE_STEPS), ("good", 1), ("bad", 1))))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``COUNTS``, ``anomaly``, ``base_failed`` and ``kept``.

    A null text counts as empty and fails the hard limits. Repeated rows are judged alike. Columns
    of ``docs`` that carry one of the added names are replaced. Without labels only the hard limits
    decide. No document is compared with another, so judging needs no shuffle.
    """
    model = fit(docs, labels)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    scored = with_counts(docs, lambda table: shared.value[0].score(table) if shared.value else np.zeros(len(table)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("anomaly") <= F.lit(model[1] if model else np.inf))))


def quality_verdicts(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judged(docs.select("doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
