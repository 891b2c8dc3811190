import random

import pytest
from pyspark.sql import functions as F

from bourse.llm import bottomk, kd_shards


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_sketch_estimates(spark):
    rnd = random.Random(4)
    words = [str(rnd.randrange(10**6)) for _ in range(4000)]
    a, b, c = " ".join(words[:3000]), " ".join(words[1000:]), " ".join(words[500:1500])
    pairs = [(a, b), (a, a), (a, c), (c, a), ("", None), ("", a), ("one two", "one  two\n"), (a, "other")]
    rows = (spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "id int, a string, b string")
            .select("id", bottomk.sketch(F.col("a")).alias("a"), bottomk.sketch(F.col("b")).alias("b"))
            .select("id", bottomk.resemblance(F.col("a"), F.col("b")).alias("alike"), bottomk.containment(F.col("a"), F.col("b")).alias("inside"),
                    bottomk.distinct_shingles(F.col("a")).alias("n")).orderBy("id").collect())
    for r, (x, y) in zip(rows, pairs, strict=True):
        x, y = shingles(x), shingles(y)
        assert r["alike"] == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=0.12)
        assert r["inside"] == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=0.2)
        assert r["n"] == pytest.approx(len(x), rel=0.25)


def test_parts_merge_into_the_whole(spark):
    parts = spark.createDataFrame([(1, [5, 9]), (1, [1, 5]), (1, []), (2, [7]), (3, [])], "id int, sketch array<long>")
    assert {r["id"]: r["sketch"] for r in bottomk.merge_sketches(parts, "id", k=2).collect()} == {1: [1, 5], 2: [7]}


def sharded(rows, **how):
    dims = [kd_shards.category_coordinate("source").alias("_s"), kd_shards.size_coordinate("size").alias("_n")]
    return kd_shards.kd_shards(rows.select("*", *dims), ["_s", "_n"], **how).collect()


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rnd = random.Random(6)
    # A third of all rows have the same source and size, and some have no source.
    rows = [(k, "hot" if k % 3 == 0 else rnd.choice(["a", "b", None]), 100 if k % 3 == 0 else rnd.randint(1, 400), "x") for k in range(3000)]
    got = sharded(spark.createDataFrame(rows, "doc_id long, source string, size long, slot_ string"), shards=6)
    assert sorted((r["doc_id"], r["source"], r["size"], r["slot_"]) for r in got) == sorted(rows)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 0.05 * max(sizes)
    for s in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(1, "a", 5), (2, "a", 5)], "doc_id long, source string, size long")
    assert {r["doc_id"] for r in sharded(table, shards=16)} == {1, 2}
    assert sharded(table.limit(0), shards=4) == []
    assert len({r["shard"] for r in sharded(table, target_bytes=5)}) == 2
