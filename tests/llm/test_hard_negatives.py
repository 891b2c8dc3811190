import math
import random

import numpy as np
from pyspark.sql import functions as F

from bourse.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, score string, size string"


def brute(rows, is_anchor):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if label is not None and v is not None and all(x is not None and abs(x) < 32768 for x in v)}
    out = []
    for a, (vector, label) in usable.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (v, _) in usable.items() if i != a and len(v) == len(vector))
        for p, positive in [s for s in scores if usable[s[1]][1] == label][:5]:
            close = [(s, i) for s, i in scores if usable[i][1] != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(close[:5])]
    return out


def test_equals_brute_force(spark):
    rnd = random.Random(4)
    centres = [[rnd.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [c + rnd.gauss(0, 0.4) for c in centres[i % 4]], rnd.choice([i % 4, 5, 6]), "x", "y") for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3, "x", "y") for i in range(40)]  # the same vector many times: ties
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 8, [inf] * 8, [None] * 8, [1e300] * 8, [0.0] * 8, [1.0, 2.0], [2.0, 1.0], [3.0, 1.5], []]
    rows += [(400 + i, v, i % 2, "x", "y") for i, v in enumerate(odd)] + [(500, [1.0] * 8, None, "x", "y")]
    rows += [(600 + i, [30000.0 - i] * 8, i % 2, "x", "y") for i in range(6)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(brute(rows, lambda i: i % 3 == 0))
    assert len(found) > 500


def test_nothing_to_mine(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 3 == 0).collect() == []
    assert hard_negatives(spark.createDataFrame([(0, [1.0], 1, "", "")] * 3, SCHEMA), F.lit(True)).collect() == []


def test_bounds_hold_every_score():
    rnd = np.random.default_rng(1)
    vectors = rnd.integers(-300, 300, (200, 5))
    vectors[100:] = vectors[:100] * -2  # opposite directions, where rounding is worst
    norms = np.linalg.norm(vectors, axis=1)
    directions = vectors[:3] / norms[:3, None]
    angles = np.arccos(np.clip(vectors @ directions.T / norms[:, None], -1, 1))
    outside = 0
    for k in range(200):
        low, high = score_bounds(norms[k], angles[k], norms, angles)
        scores = vectors @ vectors[k]
        assert (low <= scores).all() and (scores <= high).all()
        outside += (high < norms * norms[k] / 2).sum()
    assert outside > 1000  # the bounds do exclude pairs
