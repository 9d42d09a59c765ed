"""Language of texts, word by word: mixed texts come apart into spans.

A word is a run of letters of one script. Its script narrows the languages that it may belong to; among those,
the letter sequences of the word say how well each fits. A Viterbi search then finds the likeliest language for
every word of a text, where each change of language costs a penalty, so that a single foreign-looking word
doesn't make a span. The text's language is the one that covers most letters.

The model is counted from texts of known language: hashed letter sequences, a table of fixed size per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import LOWER, Block, blocks

#: First code points of runs of letters of one script; a run lasts until the next one. Script 0 is no letter.
SCRIPT_RUNS = [
    (0x0000, ""), (0x0041, "Latin"), (0x005B, ""), (0x0061, "Latin"), (0x007B, ""), (0x00AA, "Latin"), (0x00AB, ""),
    (0x00B5, "Latin"), (0x00B6, ""), (0x00BA, "Latin"), (0x00BB, ""), (0x00C0, "Latin"), (0x00D7, ""), (0x00D8, "Latin"),
    (0x00F7, ""), (0x00F8, "Latin"), (0x02C2, ""), (0x0300, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"),
    (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, "Syriac"), (0x0750, "Arabic"),
    (0x0780, "Thaana"), (0x07C0, "Nko"), (0x0800, "Samaritan"), (0x0860, "Syriac"), (0x0870, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"),
    (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Cherokee"), (0x1400, "Canadian"), (0x1680, "Ogham"),
    (0x16A0, "Runic"), (0x1700, "Philippine"), (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x1900, "other"),
    (0x1C80, "Cyrillic"), (0x1C90, "Georgian"), (0x1CC0, "other"), (0x1D00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x2C00, "other"), (0x2C60, "Latin"), (0x2C80, "other"), (0x2D00, "Georgian"), (0x2D30, "other"), (0x2D80, "Ethiopic"),
    (0x2DE0, "Cyrillic"), (0x2E00, ""), (0x3005, "Han"), (0x3008, ""), (0x3040, "Kana"), (0x3100, "other"),
    (0x3130, "Hangul"), (0x3190, ""), (0x3400, "Han"), (0x4DC0, ""), (0x4E00, "Han"), (0xA000, "other"),
    (0xA640, "Cyrillic"), (0xA6A0, "other"), (0xA720, "Latin"), (0xA800, "other"), (0xAB30, "Latin"), (0xAB70, "Cherokee"),
    (0xABC0, "other"), (0xAC00, "Hangul"), (0xD800, ""), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, ""), (0xFE70, "Arabic"), (0xFEFF, ""), (0xFF21, "Latin"),
    (0xFF3B, ""), (0xFF41, "Latin"), (0xFF5B, ""), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, ""), (0x10000, "other"),
    (0x1F000, ""), (0x20000, "Han"), (0x40000, ""),
]
SCRIPTS = ["", *sorted({name for _, name in SCRIPT_RUNS} - {""})]
_STARTS = np.array([start for start, _ in SCRIPT_RUNS])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RUNS], np.uint8)
_ASCII = _SCRIPT[np.searchsorted(_STARTS, np.arange(128), side="right") - 1]

#: Texts of known language to learn from, at most.
SAMPLE_ROWS = 20_000
#: Counters per language for hashed letter sequences.
BUCKETS = 1 << 16
#: What a change of language costs, in units of log-likelihood.
PENALTY = 12.0
#: A language is a candidate for a script that holds at least this share of its letters.
LEAST_SHARE = 0.001

UNKNOWN = "und"


def scripts(data: np.ndarray) -> np.ndarray:
    """The script of each UTF-8 byte's character, as an index into ``SCRIPTS``."""
    out = _ASCII[data & 0x7F]
    at = np.flatnonzero(data >= 0x80)
    if len(at):
        high = data[at].astype(np.int64)
        lead = high >= 0xC0
        first, size = at[lead], np.select([high[lead] < 0xE0, high[lead] < 0xF0], [2, 3], 4)
        point = high[lead] & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
        for k in range(1, 4):
            more = size > k
            point[more] = point[more] << 6 | data[first[more] + k] & 0x3F
        of = _SCRIPT[np.searchsorted(_STARTS, point, side="right") - 1]
        out[at] = of[np.cumsum(lead) - 1]
    return out


@dataclass
class Words:
    """The words of a block: byte spans, scripts, and the distinct spellings that they are made of."""

    starts: np.ndarray
    ends: np.ndarray
    script: np.ndarray
    spelling: np.ndarray  # of each word, an index into the next two
    features: np.ndarray  # hashed letter sequences
    feature_of: np.ndarray  # the spelling that each belongs to


def words_of(block: Block) -> Words:
    """Runs of letters of one script, with hashes of 2 to 4 neighbouring bytes, ends of the word included."""
    script = scripts(block.data)
    starts, ends = block.runs(script > 0)
    change = np.flatnonzero(np.diff(script.astype(np.int16))) + 1
    change = change[(script[change] > 0) & (script[change - 1] > 0)]
    change = np.setdiff1d(change, block.starts)
    starts, ends = np.union1d(starts, change), np.union1d(ends, change)

    folded = Block(block.first, LOWER[block.data], block.starts)
    _, sample, spelling = np.unique(folded.hashes(starts, ends), return_index=True, return_inverse=True)
    a, size = starts[sample], (ends - starts)[sample]
    # Distinct spellings end to end, each with a blank before and after it.
    edge = np.concatenate(([0], np.cumsum(size + 2)))
    of = np.repeat(np.arange(len(size)), size + 2)
    inner = np.arange(edge[-1]) - edge[of] - 1
    letters = np.where((inner < 0) | (inner == size[of]), 32, folded.data[np.clip(a[of] + inner, 0, max(len(folded.data) - 1, 0))] if len(folded.data) else 32).astype(np.uint64)
    grams, owners, code = [], [], letters
    for n in range(2, 5):
        code = code[:-1] * np.uint64(257) + letters[n - 1 :]
        whole = of[: len(code)] == of[n - 1 :]
        grams.append((code[whole] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) >> np.uint64(48))
        owners.append(of[: len(code)][whole])
    return Words(starts, ends, script[starts], spelling, np.concatenate(grams).astype(np.int64) % BUCKETS, np.concatenate(owners))


@dataclass
class Model:
    """Log-likelihood of each letter sequence, and whether a script is used, per language."""

    languages: list[str]
    fit: np.ndarray  # BUCKETS x languages
    candidate: np.ndarray  # scripts x languages

    def scores(self, words: Words) -> np.ndarray:
        """How well each word fits each language; a language that doesn't use its script is ruled out."""
        n = int(words.spelling.max()) + 1 if len(words.spelling) else 0
        each = np.column_stack([np.bincount(words.feature_of, self.fit[words.features, k], minlength=n) for k in range(len(self.languages))])
        return np.where(self.candidate[words.script], each[words.spelling], each[words.spelling].min(1, keepdims=True) - 2 * PENALTY)


def best_until(scores: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """For each word and language, the score of the best labelling up to there that ends in it.

    ``penalty`` is what a change of language before the word costs. The words are cut into about as many
    chunks as a chunk has words. All chunks advance together, first from every possible language before
    them, which gives what each chunk adds; then, with the scores at the borders known, once more.
    """
    n, k = scores.shape
    size = max(1, int(np.sqrt(n)))
    chunks = -(-n // size)
    s = np.zeros((chunks * size, k))
    s[:n] = scores
    p = np.zeros(chunks * size)
    p[:n] = penalty
    s, p = s.reshape(chunks, size, k).swapaxes(0, 1), p.reshape(chunks, size).T

    added = np.where(np.eye(k, dtype=bool), 0.0, -np.inf)[None].repeat(chunks, 0)  # chunk, language before it, language now
    for t in range(size):
        added = np.maximum(added, added.max(2, keepdims=True) - p[t][:, None, None]) + s[t][:, None, :]
    border = np.zeros((chunks, k))
    for c in range(1, chunks):
        border[c] = (border[c - 1][:, None] + added[c - 1]).max(0)
    out = np.empty((size, chunks, k))
    now = border
    for t in range(size):
        now = np.maximum(now, now.max(1, keepdims=True) - p[t][:, None]) + s[t]
        out[t] = now
    return out.swapaxes(0, 1).reshape(-1, k)[:n]


def viterbi(scores: np.ndarray, new_text: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """The language of each word on the best labelling; changing it is free where a text begins.

    The best labelling through a word and language is what is best up to it and what is best from it on.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    scores = scores - scores.max(1, keepdims=True)
    before = np.where(new_text, 0.0, penalty)
    after = np.concatenate(([0.0], before[:0:-1]))
    return (best_until(scores, before) + best_until(scores[::-1], after)[::-1] - scores).argmax(1)


def learned(texts: DataFrame, lang: str, text: str = "text") -> Model | None:
    """A model of the languages in ``texts``, counted by Spark; None if there are none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch["lang"].unique().to_pylist():
                mine = batch.filter(pa.array([x == name for x in batch["lang"].to_pylist()]))
                total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for block in blocks(mine["text"]):
                    words = words_of(block)
                    times = np.bincount(words.spelling)
                    total[:BUCKETS] += np.bincount(words.features, times[words.feature_of], BUCKETS).astype(np.int64)
                    total[BUCKETS:] += np.bincount(words.script, words.ends - words.starts, len(SCRIPTS)).astype(np.int64)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "at", "n"])

    counts = (texts.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
              .mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["at"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, script = table[:BUCKETS] + 0.5, table[BUCKETS:]
    share = script / np.maximum(script.sum(0), 1)
    candidate = share >= LEAST_SHARE
    candidate[~candidate.any(1)] = True  # nobody's script says nothing
    return Model(languages, np.log(grams / grams.sum(0)), candidate)


def with_languages(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` covers most letters of the text (ties: the first in alphabetical order), ``score`` is its share
    of them; letters of a script that no known language uses fit any. ``spans`` lists the runs of words of one language: ``lang``, and ``start`` and ``length`` in bytes
    of the UTF-8 text. A null text, one without letters and, without a model, any text is ``und`` with score 0 and
    no spans. Columns of ``docs`` that carry one of these names are replaced. There is no shuffle.
    """
    added = ["lang_pred", "score", "spans"]
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(block: Block, letters: np.ndarray) -> list[pa.Array]:
        model, n = shared.value, block.rows
        words = words_of(block) if model else None
        if model is None or not len(words.starts):
            names = [model.languages[0] if model and x else UNKNOWN for x in letters]
            return [pa.array(names, pa.string()), pa.array(np.zeros(n)), pa.array([[]] * n, pa.list_(span))]
        rows, size = block.row_of(words.starts), words.ends - words.starts
        new = np.diff(rows, prepend=-1) > 0
        lang = viterbi(model.scores(words), new)
        covered = np.bincount(rows * len(model.languages) + lang, size, n * len(model.languages)).reshape(n, -1)
        total, best = covered.sum(1), covered.argmax(1)
        names = pa.array([*model.languages, UNKNOWN])
        first = np.flatnonzero(new | (np.diff(lang, prepend=-1) != 0))
        last = np.append(first[1:], len(lang)) - 1
        start = words.starts[first] - block.starts[rows[first]]
        spans = pa.StructArray.from_arrays([names.take(pa.array(lang[first])), pa.array(start), pa.array(words.ends[last] - words.starts[first])], fields=list(span))
        offsets = np.searchsorted(rows[first], np.arange(n + 1)).astype(np.int32)
        return [names.take(pa.array(np.where(letters, best, len(model.languages)))), pa.array(letters * covered.max(1) / np.maximum(total, 1)),
                pa.ListArray.from_arrays(pa.array(offsets), spans)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                letters, *rest = batch.slice(block.first, block.rows).columns[1:]
                yield pa.RecordBatch.from_arrays([*label(block, letters.to_numpy(zero_copy_only=False)), *rest], [*added, *batch.schema.names[2:]])

    has_letters = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(f"`{text}`").alias("_text"), has_letters.alias("_letters"), *[F.col(f"`{c}`") for c in docs.columns if c not in added])
    schema = ", ".join(["lang_pred string, score double, spans array<struct<lang: string, start: bigint, length: bigint>>",
                        *(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])])
    return rows.mapInArrow(each, schema)


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Learn from at most ``sample_rows`` of the documents whose ``lang`` is known, chosen by a hash of their id."""
    known = docs.where("lang is not null and text is not null")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    return learned(known.join(F.broadcast(chosen), "doc_id", "left_semi"), "lang")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document; a third of them, by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return with_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans")
