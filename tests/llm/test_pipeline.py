"""Stages of the corpus pipeline on rows with repeated and missing ids. All texts are made up for the tests."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def prose(seed, n=80):
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n))


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(k) for k in range(4))
    texts = [(1, a), (1, a), (2, a + " end"), (1, b), (None, b), (None, c), (None, c), (3, d), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, "s", "en", len(t or ""), t) for i, t in texts], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [r.text for r in kept.collect()]
    assert sorted(t[:40] for t in found if t) == sorted(t[:40] for t in (a, b, c, d))
    assert found.count(None) == 2 and found.count("") == 1
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_dropping_rows_leaves_their_texts_in_place(spark):
    rows = spark.range(0, 300, 1, 3).selectExpr("id * 40 + if(id > 200, 1L << 33, 0) as _row", "'text' as text")
    dropped = rows.where("_row % 3 = 0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.without_rows(rows, corpus_pipeline.row_bits(dropped))
        assert sorted(r._row for r in kept.collect()) == sorted(r._row for r in rows.where("_row % 3 > 0").collect())
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
