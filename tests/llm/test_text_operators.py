"""Corpus operators on small texts, held against plain Python versions. All texts are made up for the tests."""

import collections
import random
import re
import string

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from tripmart.llm import decontaminate, lines, near_duplicates, quality, repeats
from tripmart.llm.components import components

WORDS = ["".join(random.Random(i).choices(string.ascii_lowercase, k=6)) for i in range(3000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: Null, empty, blank, repeated, non-ASCII and very long texts.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (905, "é 日本 😀 " * 9), (906, "ab" * 900), (907, prose(1, 30000))]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def edited(text, seed, n):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    rows = [(i + 10_000, t) for i, t in ODD]
    for g in range(12):
        text = prose(g, 150 + 20 * g)
        rows += [(100 * g + k, edited(text, k, k)) for k in range(9)] + [(100 * g + 50, text.upper())]
    sets = {i: shingles(t, 4) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(table(spark, rows), width=4).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_long_documents_that_are_too_unlike_are_no_candidates():
    shared, own = np.split(np.random.default_rng(5).integers(0, 2**63, 425 + 12 * 75, dtype=np.uint64), [425])
    sets = [np.concatenate((shared, part)) for part in own.reshape(12, 75)]  # 425 of 575 shared: 74 in a hundred
    marks = near_duplicates.marked(np.concatenate(sets), np.repeat(np.arange(12), 500), 12).reshape(12, -1)
    zeros = [0] * 12
    group = pa.RecordBatch.from_pydict({"band": zeros, "low": zeros, "high": zeros, "chunk": zeros, "a": range(12), "n": [500] * 12,
                                        "component": range(12), "marks": marks.view(np.int64).tolist()})
    assert sum(batch.num_rows for batch in near_duplicates._possible(80, True)([group])) == 0
    assert sum(batch.num_rows for batch in near_duplicates._possible(70, True)([group])) >= 66


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    rows = [(None, prose(1, 50)), (1, prose(1, 50)), (1, prose(1, 50))]
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(table(spark, rows)).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_repeated_strings_equal_brute_force(spark):
    shared = prose(5, 60)
    rows = [*ODD[:7], (1, shared), (2, shared[:260] + prose(6, 40)), (3, prose(7, 30) + shared[20:] + shared[20:]), (4, prose(8, 80)), (4, prose(8, 80)), (5, "ab" * 150)]
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = collections.Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if times[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    assert sorted(tuple(r)[:4] + (bytes(r.kept),) for r in repeats.without_repeats(table(spark, rows)).collect()) == sorted(expected)


def test_recurring_lines_go_and_copies_stay_whole(spark):
    own = {i: "\n".join(prose(1000 * i + k, 12) for k in range(8)) for i in range(30)}
    rows = [(i, f"{own[i]}\nServed in {i} ms by host{i}") for i in own] + [(100 + k, own[0]) for k in range(12)] + ODD
    got = {r.doc_id: r for r in lines.without_recurring_lines(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i in range(1, 30):
        assert (got[i].text, got[i].n_dropped_lines, got[i].kept) == (own[i], 1, "x")
    for i, text in [(100 + k, own[0]) for k in range(12)] + ODD:
        assert got[i].text == text


def test_short_documents_lose_their_notice(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(i, f"{prose(i, 9)}\n{notice}") for i in range(12)]
    docs = table(spark, rows).selectExpr("*", "doc_id as _key", "doc_id as _places", "doc_id as _row")
    found = lines.without_recurring_lines(docs)
    assert found.columns == [*docs.columns, "n_dropped_lines"]
    assert {r.doc_id: (r.text, r["_key"], r["_row"]) for r in found.collect()} == {i: (prose(i, 9), i, i) for i in range(12)}


def test_a_leaf_has_several_templates(spark):
    notices = ["This page was printed from the city archive"] * 15 + [f"This page was translated by {w} for readers" for w in WORDS[:12]]
    rows = [(i, f"{prose(i, 60)}\n{notice}") for i, notice in enumerate(notices)]
    assert {r.doc_id: r.text for r in lines.without_recurring_lines(table(spark, rows)).collect()} == {i: prose(i, 60) for i, _ in rows}


def test_alike_lines_of_one_document_stay(spark):
    rows = [(1, "\n".join(f"The price of {w} rose by two percent" for w in WORDS[:12]) + "\n" + prose(1, 300))]
    rows += [(2 + i, prose(i + 2, 50)) for i in range(12)]
    assert {r.doc_id: r.text for r in lines.without_recurring_lines(table(spark, rows)).collect()} == dict(rows)


def test_quality_counts_equal_brute_force(spark):
    texts = [t or "" for _, t in ODD] + ["a b c d e a b c d e x", "# a\n# a\n\n \nb", "x" * 20, prose(3, 50) + "\n" + prose(3, 50)]
    got = quality.text_counts(next(quality.blocks(pa.array(texts), 1 << 30)))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(grams)
        filled = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)),
                    len({i + d for i, g in enumerate(grams) if times[g] > 1 for d in range(5)}))
        assert tuple(int(got[c][k]) for c in quality.COUNTS[:5]) == expected


def test_quality_labels_meet_counts_and_no_texts(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    counted = quality.labelled_counts(table(spark, [(1, "one two"), (2, None), (3, "three")]), labels)
    assert {(r.doc_id, r.n_words, r._quality) for r in counted.collect()} == {(1, 2, 1), (2, 0, 0)}
    join = counted._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
    assert "MapInArrow" in join and "text" not in counted.columns


def test_quality_model_finds_held_out_junk(spark):
    junk = lambda i: " ".join(w + "###" for w in prose(i, 60).split())
    rows = [(i, junk(i) if i % 6 == 0 else prose(i, 30 + i % 90)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality.judged(table(spark, rows), labels).where("doc_id >= 300").collect()
    right = np.mean([r.kept == (r.doc_id % 6 > 0) for r in got])
    assert len(got) == 300 and right > 0.97
    odd = {r.doc_id: r.kept for r in quality.judged(table(spark, ODD), labels.limit(0)).collect()}
    assert odd == {i: i == 907 for i, _ in ODD}


def test_every_labelled_document_takes_part_in_the_forest(spark):
    symbols = F.when(F.col("id") == 12_345, 40).otherwise(0).cast("long").alias("n_symbols")
    alike = [symbols if c == "n_symbols" else F.lit(50).cast("long").alias(c) for c in quality.COUNTS]
    trees = quality.grown_trees(spark.range(30_000).select(F.col("id").alias("doc_id"), *alike), 30_000)
    assert len(trees) == quality.TREES and sum(len(column) > 1 for column, *_ in trees) == 1


def test_benchmark_items_are_found_in_any_case(spark):
    items = [(k, f"{prose(50 + k, 20)}. {prose(80 + k, 8)}.") for k in range(20)] + [(98, None), (99, " ")]
    docs = [(k, prose(k, 200) + " " + items[k][1].upper() + "### " + prose(k + 1, 200)) for k in range(10)] + [(200 + k, prose(300 + k, 300)) for k in range(20)]
    half = (500, prose(9, 100) + " " + items[3][1].split(".")[0])
    found = decontaminate.with_leaks(table(spark, docs + ODD + [half]), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect() if r.leaks} == {k: [k] for k in range(10)}
    assert found.count() == len(docs) + len(ODD) + 1
