"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage before it kept, and returns
the columns of ``documents``; the last returns packed token sequences. ``docs`` is the previous stage's output,
``sf_dir`` the folder of the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decontaminate, lines, near_duplicates, packing, quality
from tripmart.llm.storage import Scratch, written
from tripmart.operators.joins import checked_broadcast

#: The column that numbers rows while near-duplicates are dropped.
ROW = "_row"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.judged(docs, labels).where("kept").select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that recur across documents; every document stays."""
    cleaned = lines.without_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def row_bits(numbers: DataFrame) -> DataFrame:
    """The row numbers in ``numbers`` as a bit each, 64 to a ``_word``: a table small enough to broadcast."""
    bit = F.expr(f"shiftleft(1L, cast({ROW} & 63 as int))")
    return numbers.groupBy(F.shiftright(ROW, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def without_rows(rows: DataFrame, bits: DataFrame) -> DataFrame:
    """``rows`` but those whose number ``row_bits`` holds. Texts stay where they are, however many rows go."""
    marked = rows.withColumn("_word", F.shiftright(ROW, 6)).join(checked_broadcast(bits), "_word", "left")
    return marked.where(f"coalesce(_bits, 0L) & shiftleft(1L, cast({ROW} & 63 as int)) = 0").select(rows.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by a number of their own, since an id may be missing or stand at several texts. Documents
    without words are no duplicates of anything, and stay.
    """
    with Scratch(spark) as tables:
        rows = tables.written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
        copies = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).where("not kept")
        bits = tables.written(row_bits(copies.select(F.col("doc_id").alias(ROW))), "copies")
        return written(without_rows(rows, bits).select(docs.columns), "unique")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.with_leaks(docs, benchmark).where("size(leaks) = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, each piece with its place in a training sequence."""
    return packing.packed(packing.pieces(docs, packing.default_vocabulary()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
