import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import quality, vector_graph


def made_up_text(rnd, kind):
    """Prose, or one of three sorts of junk."""
    words = ["".join(rnd.choice(["an", "the", "or", "in", "es", "ti"]) for _ in range(rnd.randint(1, 4))) for _ in range(rnd.randint(30, 200))]
    if kind == 1:
        return " ".join(w for w in words[:9] for _ in range(20))
    if kind == 2:
        return " ".join(w.upper() + "!!" for w in words)
    if kind == 3:
        return " | ".join(w + w for w in words)
    return ". ".join(" ".join(words[k:k + 8]).capitalize() for k in range(0, len(words), 8)) + "."


def test_scorer_agrees_with_labels_it_never_saw(documents):
    rnd = random.Random(8)
    kinds = [rnd.choice([0, 0, 0, 0, 0, 1, 2, 3]) for _ in range(800)]
    docs = documents([made_up_text(rnd, k) for k in kinds])
    weights = quality.train(docs.where("doc_id < 600"))
    rows = quality.score(docs.where("doc_id >= 600"), *weights).collect()
    assert set(rows[0].asDict()) == {*docs.columns, "quality"}
    right = [(r["quality"] >= 0.5) == (kinds[r["doc_id"]] == 0) for r in rows]
    assert np.mean(right) >= 0.97


def test_odd_documents(documents):
    texts = [None, "", " ", "Short text.", "Good words, as always. " * 30, "a" * 300000]
    kept = {r["doc_id"] for r in quality.good_documents(documents(texts)).collect()}
    assert kept >= {3, 4} and not kept & {0, 1, 2}
    assert quality.good_documents(documents([])).collect() == []


def brute_nearest(vectors, k):
    ids = sorted(vectors)
    result = {}
    for q in ids:
        if q % 20 == 0:
            scored = sorted((-float(np.dot(vectors[i], vectors[q])), i) for i in ids if i != q and len(vectors[i]) == len(vectors[q]))
            result[q] = [(i, -s) for s, i in scored[:k]]
    return result


@pytest.mark.parametrize("scaled", [False, True])
def test_nearest_finds_nine_of_ten(spark, scaled):
    rnd = np.random.default_rng(9)
    vectors = {k: rnd.normal(size=24).astype(np.float32).astype(float) * (rnd.uniform(0.5, 2) if scaled else 1) for k in range(1500)}
    vectors |= {k: vectors[20] for k in range(1500, 1560)}  # copies: ties go to smaller ids
    rows = [(k, v.tolist(), "x") for k, v in vectors.items()]
    rows += [(2000, None, "x"), (2020, [0.0] * 24, "x"), (2040, [float("nan")] * 24, "x"), (2060, [1.0, None], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    got = {}
    for r in vector_graph.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute_nearest(vectors, 10)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]
    assert np.mean(hits) >= 0.9
    assert [i for i, _ in got[20]] == [i for i, _ in want[20]]
    for q, found in got.items():
        assert [s for _, s in found] == pytest.approx([float(np.dot(vectors[i], vectors[q])) for i, _ in found], abs=1e-12)


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    one = spark.createDataFrame([(0, [1.0, 2.0])], schema)
    assert vector_graph.nearest(one, F.col("vec_id") % 20 == 0).collect() == []
    assert vector_graph.nearest(one.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    two = spark.createDataFrame([(0, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [1.0])], schema)
    assert [tuple(r) for r in vector_graph.nearest(two, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 5, 5.0)]


def test_small_tables_give_every_candidate(spark):
    rnd = np.random.default_rng(20)
    vectors = {}
    for n in range(2, 21):  # n different vectors of n components; other lengths aren't compared
        vectors |= {100 * n + k: rnd.normal(size=n) for k in range(n)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = {i: [] for i in vectors}
    for r in vector_graph.nearest(table, F.lit(True)).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    for q, found in got.items():
        others = [i for i in vectors if i != q and i // 100 == q // 100]
        assert found == sorted(others, key=lambda i: -float(np.dot(vectors[i], vectors[q])))
