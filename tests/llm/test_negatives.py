"""Hard negatives equal a plain search over all rows. All vectors are made up for the test."""

import math
import random

import numpy as np

from tripmart.llm.negatives import hard_negatives, strassen, window

SCHEMA = "vec_id long, label int, embedding array<float>, tile int, positives string"


def plain_search(rows):
    """Every negative by sorting all rows for each anchor."""
    whole = {i: (label, [math.floor(x * 256) for x in v]) for i, label, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, v) in whole.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(v, w)) for i, (_, w) in whole.items()}
        order = sorted(whole, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != anchor and whole[i][0] == label][:5]:
            hits = [i for i in order if whole[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hits[:10], 1)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark):
    rng = random.Random(3)
    # Few different components, so that many scores tie.
    rows = [(k, rng.randrange(3), [rng.choice([-0.25, 0.0, 0.5, 0.75]) for _ in range(8)], 0, "") for k in range(5000)]
    rows[7] = (7, None, rows[7][2], 0, "")
    rows[8], rows[9], rows[10] = (8, 1, None, 0, ""), (9, 1, [0.5, None], 0, ""), (10, 1, [math.inf] * 8, 0, "")
    rows[20], rows[21], rows[30] = (20, 1, [float("nan")] * 8, 0, ""), (21, 1, [0.75, 0.75], 0, ""), (30, 2, [], 0, "")
    rows = rows[:4200] + [(4200, 77, [0.5] * 8, 0, ""), (None, 1, [0.5] * 8, 0, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(df, "id % 10 = 0").repartition(1).collect()
    assert sorted(map(tuple, got)) == plain_search(rows)
    assert not [r for r in got if r.anchor_id == 4200]  # nobody shares its label


def test_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, 1, [0.5], 0, ""), (2, 1, [0.5], 0, ""), (2, 1, [0.5], 0, "")], SCHEMA)
    assert hard_negatives(df.limit(0), "true").count() == 0
    assert hard_negatives(df, "id = 5").count() == 0


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 64, 130), (100, 101, 67), (256, 64, 333)]:
        a, b = (rng.integers(-2**28, 2**28, s) for s in (shape[:2], shape[1:]))
        assert (strassen(a, b) == a @ b).all()


def test_window_of_any_size():
    for p in [0, 1, 7, 10, 11, -5, 2**62 + 3]:
        least, most = window(p)
        near = set(range(least - 2, least + 3)) | set(range(most - 2, most + 3))
        assert {n for n in near if 30 * p <= 100 * n <= 90 * p} == {n for n in near if least <= n <= most}
