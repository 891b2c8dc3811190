"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt into shards, and each shard is indexed as a graph. New
points search the graph built so far; the points met on the way are proposed
as neighbours, and pruning with a relaxed distance keeps those that lead in
different directions. A query runs a beam search in every shard, and the
best of all shards are its result. Nearness is the inner product: one more
dimension gives all vectors of a shard the same length, so that the largest
inner product is also the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.scratch import stored

#: Different vectors in a shard at most, on average.
SHARD_VECTORS = 8192
#: Queries that search a shard together.
QUERY_BLOCK = 50_000
DEGREE = 32
#: How much longer a detour over a kept neighbour may be than the direct way it replaces.
RELAXED = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 100
#: Points of the beam whose neighbours are visited in one step.
STEP = 4


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int,
                start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points met for each query, as numbers (-1: none) and inner products."""
    m, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((m, beam), -1, np.int32)
    near = np.full((m, beam), -np.inf, np.float32)
    found[:, 0], near[:, 0] = start, queries @ points[start]
    waiting = np.zeros((m, beam), bool)
    waiting[:, 0] = True
    seen = np.zeros((m, len(points)), bool)
    seen[:, start] = True
    order = np.zeros((m, len(points) + 1), np.int16)  # the last column takes the padding
    while waiting.any():
        best = np.argpartition(np.where(waiting, -near, np.inf), min(STEP, beam - 1), axis=1)[:, :STEP]
        used = waiting[rows, best]
        waiting[rows, best] = False
        new = np.where(used[:, :, None], edges[found[rows, best]], -1).reshape(m, -1)
        place = np.arange(new.shape[1], dtype=np.int16)[None]
        order[rows, new] = place  # of a point met twice in this step, one place stays
        fresh = (new >= 0) & ~seen[rows, new] & (order[rows, new] == place)
        at_row, at_place = np.nonzero(fresh)
        ids = new[at_row, at_place]
        seen[at_row, ids] = True
        products = np.full(new.shape, -np.inf, np.float32)
        products[at_row, at_place] = np.einsum("ij,ij->i", points[ids], queries[at_row])
        every, score = np.hstack([found, new]), np.hstack([near, products])
        keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        waiting = np.hstack([waiting, fresh])[rows, keep]
        found, near = every[rows, keep], score[rows, keep]
    return np.where(np.isneginf(near), -1, found), near


def prune(points: np.ndarray, proposed: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most DEGREE of each row's proposed neighbours, padded with -1.

    The nearest is kept, and those much nearer to it than to the row's own point
    go; then the next nearest, and so on. ``near`` holds inner products of unit vectors.
    """
    rows = np.arange(len(proposed))
    vectors = points[proposed]
    apart = 1 - vectors @ vectors.transpose(0, 2, 1)
    away = np.where(proposed >= 0, 1 - near, np.inf)
    kept = np.full((len(proposed), DEGREE), -1, np.int32)
    for k in range(DEGREE):
        nearest = away.argmin(axis=1)
        left = np.isfinite(away[rows, nearest])
        if not left.any():
            break
        kept[left, k] = proposed[rows, nearest][left]
        away[RELAXED * apart[rows, nearest] <= away] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of each of the unit vectors ``points``, which are all different; -1 pads."""
    edges = np.full((len(points), DEGREE), -1, np.int32)
    done = 1
    while done < len(points):
        batch = np.arange(done, min(len(points), 2 * done, done + 512))
        found, near = beam_search(points[:done], edges[:done], points[batch], min(BUILD_BEAM, done))
        edges[batch] = prune(points, found, near)
        source = np.repeat(batch, DEGREE).astype(np.int32)
        target = edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        products = np.einsum("ij,ij->i", points[source], points[target])
        order = np.lexsort((-products, target))
        source, target, products = source[order], target[order], products[order]
        owners, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        close = place < BUILD_BEAM
        back = np.full((len(owners), BUILD_BEAM), -1, np.int32)
        back[np.repeat(np.arange(len(owners)), counts)[close], place[close]] = source[close]
        for part in range(0, len(owners), 512):
            own = owners[part:part + 512]
            both = np.hstack([edges[own], back[part:part + 512]])
            both = both[:, : DEGREE + int(counts[part:part + 512].max())]
            few = (both >= 0).sum(axis=1) <= DEGREE
            near = np.einsum("ijk,ik->ij", points[both], points[own])
            edges[own] = np.where(few[:, None], -np.sort(-both, axis=1)[:, :DEGREE], prune(points, both, near))
        done = batch[-1] + 1
    return edges


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more dimension whose inner products with others keep their order."""
    longest = np.linalg.norm(vectors, axis=1).max()
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled * scaled).sum(axis=1)))
    return np.hstack([scaled, rest[:, None]]).astype(np.float32)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Add each vector's place in the shard and the graph's edges, as places.

    Long vectors are near to most queries. They come first, so that searches start
    from the longest and the others are linked to them.
    """
    lengths = np.linalg.norm(np.stack(rows["vector"]).astype(np.float64), axis=1)
    rows = rows.iloc[np.lexsort((rows["first_id"], -lengths))].reset_index(drop=True)
    edges = build_graph(equally_long(np.stack(rows["vector"]).astype(np.float64)))
    return rows.assign(place=np.arange(len(rows)), edges=list(edges))


def search_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a shard's vectors for each query, with exact inner products."""
    if shard.empty or queries.empty:
        return pd.DataFrame({"query": [], "first_id": [], "score": []})
    shard = shard.sort_values("place", ignore_index=True)
    vectors, asked = np.stack(shard["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
    points, edges = equally_long(vectors), np.stack(shard["edges"])
    directions = np.hstack([asked / np.linalg.norm(asked, axis=1, keepdims=True), np.zeros((len(asked), 1))]).astype(np.float32)
    ids, names = shard["first_id"].to_numpy(), queries["query"].to_numpy()
    results = []
    for part in range(0, len(asked), 256):
        found, _ = beam_search(points, edges, directions[part:part + 256], min(SEARCH_BEAM, len(points)))
        exact = np.einsum("ijk,ik->ij", vectors[found], asked[part:part + 256])
        exact[found < 0] = -np.inf
        best = np.argsort(-exact, axis=1, kind="stable")[:, :k]
        rows, columns = np.nonzero(np.take_along_axis(found, best, axis=1) >= 0)
        chosen = best[rows, columns]
        results.append(pd.DataFrame({"query": names[part + rows], "first_id": ids[found[rows, chosen]], "score": exact[rows, chosen]}))
    return pd.concat(results)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    ``vectors`` has a unique ``vec_id`` and an array ``embedding``. Columns:
    query_id, rank (from 1), vec_id, score (the inner product in double precision);
    ties go to the smaller vec_id. Null and zero vectors and those with null or
    non-finite components take no part, and vectors of different lengths aren't
    compared. Equal vectors are indexed once, so any number of them does no harm.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("_asks"))
    same = Window.partitionBy("vector")
    # A query needs at most k of the rows that equal a vector, beside itself.
    members = (rows.withColumn("_nth", F.row_number().over(same.orderBy("vec_id"))).where(F.col("_nth") <= k + 1)
               .withColumn("first_id", F.min("vec_id").over(same)))
    members = stored(members.select("first_id", "vec_id", "vector"), "vectors")
    different = members.where("vec_id = first_id").select("first_id", "vector")
    n = different.count()
    shards = max(1, math.ceil(n / SHARD_VECTORS))
    shard = F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int")
    index = stored(different.withColumn("shard", shard).withColumn("size", F.size("vector")).groupBy("shard", "size").applyInPandas(
        index_shard, "first_id long, vector array<double>, shard int, size int, place int, edges array<int>"), "graph")

    asking = stored(rows.where("_asks").select(F.col("vec_id").alias("query_id"), "vector"), "queries")
    questions = stored(asking.groupBy("vector").agg(F.min("query_id").alias("query")), "questions")
    blocks = max(1, math.ceil(questions.count() / QUERY_BLOCK))
    to_all = questions.select("query", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"),
                              F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["shard", "size", "block"]
    found = copies.groupBy(*keys).cogroup(to_all.groupBy(*keys)).applyInPandas(
        lambda shard_rows, queries: search_shard(shard_rows, queries, k + 1), "query long, first_id long, score double")
    best = found.withColumn("_nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))).where(
        F.col("_nth") <= k + 1)
    answers = (best.join(members.select("first_id", "vec_id"), "first_id")
               .join(asking.join(questions, "vector").select("query_id", "query"), "query").where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
