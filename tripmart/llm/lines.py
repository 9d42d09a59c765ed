"""Removal of lines that recur across documents: notices, menus, licence lines, log lines.

Lines are parsed by a tree of fixed depth: first by their number of tokens, then by their leading
tokens, with every token that holds a digit taken as a variable field. In a leaf, lines that agree
with its most frequent line in most places belong to one template, those that agree with the most frequent
of the others to the next, and so on; the places where they differ are variable fields too. A template found in many documents is boilerplate, where near-duplicates count as one document:
the lines of a much copied text are no boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.storage import Scratch, written

#: Documents that must hold a template before its lines go.
MIN_DOCS = 10
#: Leading tokens that lead to a leaf of the tree.
DEPTH = 3
#: Share of equal tokens from which a line belongs to a template of its leaf.
SIMILARITY = 0.7


def _masked(text: Column) -> Column:
    """``text`` with ``<*>`` for each token that holds a digit."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+", "<*>")).otherwise(text)


def _tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaf(line: Column) -> Column:
    return F.xxhash64(_tokens(line), F.substring_index(line, " ", DEPTH))


def _exploded(lines: DataFrame, array: Column, *keep: str) -> DataFrame:
    return (lines.select(*keep, F.explode(array).alias("line")).withColumn("line", F.trim("line"))
            .where("line <> ''").withColumn("leaf", _leaf(F.col("line"))))


def _templates(min_docs: int):
    """Groups the lines of a leaf, most frequent first, until no line left can gather ``min_docs`` documents."""
    def group(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by([("docs", "descending"), ("line", "ascending")])
        docs, hashes = leaf["docs"].to_numpy(), leaf["hash"].to_numpy()
        tokens = pc.list_flatten(pc.split_pattern(leaf["line"], " ")).combine_chunks().dictionary_encode().indices.to_numpy().reshape(len(docs), -1)
        width = tokens.shape[1]
        # A template of so many documents has at most so many that agree in one place.
        reach = sum(np.minimum(np.bincount(place, docs)[place], min_docs) for place in tokens.T)
        main, left = hashes.copy(), np.ones(len(docs), bool)
        for k in np.flatnonzero(reach + 1 > SIMILARITY * width * min_docs):
            if left[k]:
                rest = np.flatnonzero(left)
                alike = rest[(tokens[rest] == tokens[k]).sum(1) >= SIMILARITY * width]
                if docs[alike].sum() >= min_docs:
                    main[alike], left[alike] = hashes[k], False
        return pa.table({"leaf": leaf["leaf"], "line": hashes, "main": main}).filter(pa.array(~left))

    return group


def recurring_templates(docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """The masked lines (as ``leaf`` and ``template``, a hash) whose template ``min_docs`` different documents or more hold.

    Near-duplicates count as one document. Counting goes from coarse to fine: only lines of leaves that enough documents
    reach are looked at whole, and only documents with lines of templates that enough others hold are compared.
    """
    with Scratch(docs.sparkSession) as tables:
        texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("doc"), F.col(text).alias("text"))
        lines = _exploded(texts.select("doc", F.array_distinct(F.split(_masked(F.col("text")), "\n")).alias("lines")), F.col("lines"), "doc")
        leaves = tables.written(lines.groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf"), "leaves")
        held = tables.written(lines.join(leaves, "leaf").select("doc", "leaf", "line"), "lines")
        grouped = tables.written(held.groupBy("leaf", "line").agg(F.count("*").alias("docs")).withColumn("hash", F.xxhash64("line"))
                                 .groupBy("leaf").applyInArrow(_templates(min_docs), "leaf long, line long, main long"), "templates")
        members = held.select("doc", "leaf", F.xxhash64("line").alias("line")).join(grouped, ["leaf", "line"]).select("doc", "leaf", "main").distinct()
        enough = lambda members: members.groupBy("leaf", "main").count().where(F.col("count") >= min_docs).select("leaf", "main")
        members = tables.written(members.join(enough(members), ["leaf", "main"], "left_semi"), "members")
        alike = tables.written(texts.join(members.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]).withColumnRenamed("doc", "doc_id"), "holders")
        copies = near_duplicates(alike).select(F.col("doc_id").alias("doc"), "component_id")
        recurring = enough(members.join(copies, "doc").select("leaf", "main", "component_id").distinct())
        return written(grouped.join(recurring, ["leaf", "main"], "left_semi").select("leaf", F.col("line").alias("template")), "recurring")


def without_recurring_lines(docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_dropped_lines`` added.

    Other lines stay as they are, in order. Blank lines are never dropped. A null text stays null. Repeated rows, null ids and further columns pass through unchanged.
    """
    templates = recurring_templates(docs, text, min_docs)
    # Rows are matched by their content, since ids may be missing or repeated.
    key = [F.xxhash64(text).alias("_key"), F.hash(text, F.length(text)).alias("_check")]
    lines = (docs.where(F.col(text).isNotNull()).select(*key, F.posexplode(F.split(_masked(F.col(text)), "\n")).alias("_place", "line"))
             .withColumn("line", F.trim("line")).where("line <> ''")
             .select("_key", "_check", "_place", _leaf(F.col("line")).alias("leaf"), F.xxhash64("line").alias("template")))
    # Equal texts give equal places: a set, so that a text's many copies add nothing.
    places = (lines.join(templates, ["leaf", "template"], "left_semi").groupBy("_key", "_check")
              .agg(F.collect_set("_place").alias("_places")))
    # The row travels as one column, so that its names can't clash with those above.
    own = lambda c: F.col(f"_row.`{c}`")
    kept = F.array_join(F.filter(F.split(own(text), "\n"), lambda line, at: ~F.array_contains("_places", at)), "\n")
    drops = F.col("_places").isNotNull()
    columns = [F.when(drops, kept).otherwise(own(text)).alias(text) if c == text else own(c).alias(c)
               for c in docs.columns if c != "n_dropped_lines"]
    return (docs.select(F.struct("*").alias("_row"), *key).join(places, ["_key", "_check"], "left")
            .select(*columns, F.when(drops, F.size("_places")).otherwise(0).cast("long").alias("n_dropped_lines")))


def line_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document without its recurring lines."""
    return without_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
