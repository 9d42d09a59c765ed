"""Language spans: the search against a plain one, mixed texts, and accuracy on documents not learned from."""

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import language

# Made up for the test.
ENGLISH = "the weather in the harbour was rather windy this morning and nobody wanted to leave the house "
GERMAN = "das schöne Wetter hat uns gestern überrascht und wir sind noch lange durch den Wald gegangen "
RUSSIAN = "вчера вечером мы долго гуляли по старому городу и пили чай "


def plain_viterbi(scores, penalty):
    best, back = scores[0].copy(), []
    for row in scores[1:]:
        from_best = best.max() - penalty
        back.append(np.where(best >= from_best, np.arange(len(best)), best.argmax()))
        best = np.maximum(best, from_best) + row
    path = [best.argmax()]
    for step in reversed(back):
        path.append(step[path[-1]])
    return path[::-1]


def test_search_equals_a_plain_one():
    rng = np.random.default_rng(5)
    for sizes in [(1,), (2, 1), (50, 1, 700)]:
        parts = [rng.normal(0, 3, (n, 4)) for n in sizes]
        new = np.concatenate([np.arange(n) == 0 for n in sizes])
        assert language.viterbi(np.concatenate(parts), new, 5.0).tolist() == [int(x) for p in parts for x in plain_viterbi(p, 5.0)]


def test_mixed_and_odd_texts(spark):
    known = spark.createDataFrame([("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN), (None, "x"), ("fr", None)], "lang string, text string")
    model = language.learned(known, "lang")
    assert model.languages == ["de", "en", "ru"]
    mixed = ENGLISH * 3 + GERMAN
    rows = [(1, mixed, 0.5), (2, None, None), (3, "", None), (4, " 12 €! — ", None), (5, RUSSIAN, None), (5, RUSSIAN, None), (None, GERMAN * 5000, None), (7, "ﺍ", None), (8, "٣ \u0301", None), (9, "ℂ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    out = language.with_languages(df, model).collect()
    got = sorted((r.doc_id or 0, r.lang_pred) for r in out)
    assert got[:7] == [(0, "de"), (1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "ru"), (5, "ru")]
    # Letters that nobody uses still get a known language; digits and marks alone don't.
    assert [lang in model.languages for _, lang in got[7:]] == [True, False, True]
    (r,) = [r for r in out if r.doc_id == 1]
    assert [s.lang for s in r.spans] == ["en", "de"] and 0.7 < r.score < 0.8
    texts = [mixed.encode()[s.start : s.start + s.length].decode() for s in r.spans]
    assert texts == [(ENGLISH * 3).strip(), GERMAN.strip()]
    assert {r.lang_pred for r in language.with_languages(df, None).collect()} == {"und"}
    assert language.with_languages(df.limit(0), model).count() == 0


def test_accuracy_on_documents_not_learned_from(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out")
    right, total = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert total > 300 and right > 0.98
