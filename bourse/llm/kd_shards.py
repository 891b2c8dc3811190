"""Balanced shards of rows with similar metadata: a k-d tree split at weighted medians.

Each node is split along the metadata dimension that varies most within it,
at the point that divides its bytes as its leaves need, until every leaf
holds about the target size. Points are found from histograms that Spark
aggregates, so no node is gathered in one place. Rows with equal metadata
can be split too: within a dimension they are ordered by a hash of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.numbering import with_number
from bourse.llm.scratch import stored

#: Histogram bins per dimension, and again among rows of one bin; divides bytes to 1 / BINS of such a bin.
BINS = 65536


def category_coordinate(column: str) -> Column:
    """A coordinate from 0 to BINS - 1 shared by all rows with the same value."""
    return F.pmod(F.xxhash64(column), F.lit(BINS)).cast("int")


def size_coordinate(column: str | Column) -> Column:
    """A coordinate from 0 to BINS - 1 that grows with the logarithm of a count."""
    size = F.greatest(F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0)), F.lit(0))
    return F.least(F.log2(size + 1.0) * (BINS // 48), F.lit(BINS - 1)).cast("int")


def _by_node(values: dict[int, Column], default: Column) -> Column:
    """The value for the row's node."""
    out = None
    for node, value in values.items():
        out = (F if out is None else out).when(F.col("_node") == node, value)
    return default if out is None else out.otherwise(default)


def _cut(rows: DataFrame, bins: Column, share: dict[int, float], before: dict[int, float]) -> dict[int, tuple[int, float]]:
    """For each node the bin in which its share of bytes is reached, and the bytes below that bin."""
    wanted = _by_node({n: F.lit(float(share[n] - before[n])) for n in share}, F.lit(None).cast("double"))
    counted = (rows.withColumn("_bin", bins).where(F.col("_bin").isNotNull())
               .groupBy("_node", "_bin").agg(F.sum("size").cast("double").alias("_bytes")))
    below = F.sum("_bytes").over(Window.partitionBy("_node").orderBy("_bin")) - F.col("_bytes")
    reached = (counted.withColumn("_below", below).where(F.col("_below") <= wanted)
               .groupBy("_node").agg(F.max(F.struct("_bin", "_below")).alias("_at")))
    return {r["_node"]: (r["_at"]["_bin"], r["_at"]["_below"]) for r in reached.collect()}  # a row for each node


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``rows`` needs a unique ``doc_id``, a positive ``size`` in bytes and the
    ``dimensions``, integer coordinates from 0 to BINS - 1; other columns are
    carried along, but columns called shard or slot are replaced. There are ``shards`` leaves, or as many as bring each near
    ``target_bytes``. Fewer rows than leaves leave some shards empty, and no
    rows give no result.
    """
    rows = stored(rows.drop("shard", "slot"), "kd-rows")
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("kd")), 48).cast("int")
    placed = rows.withColumn("_node", F.lit(0))
    leaves = {0: (0, shards)}  # node -> its first leaf and their number
    whole_spread = None
    while any(n > 1 for _, n in leaves.values()):
        open_nodes = {node: n for node, (_, n) in leaves.items() if n > 1}
        moments = [F.sum("size").cast("double").alias("bytes")]
        for d in dimensions:
            at = F.col(d) / BINS
            moments += [F.sum(at * F.col("size")).alias(f"{d}_1"), F.sum(at * at * F.col("size")).alias(f"{d}_2")]
        stats = {r["_node"]: r for r in placed.groupBy("_node").agg(*moments).collect()}  # at most ``shards`` rows
        spread = {node: [max(0.0, r[f"{d}_2"] / r["bytes"] - (r[f"{d}_1"] / r["bytes"]) ** 2) for d in dimensions]
                  for node, r in stats.items()}
        whole_spread = whole_spread or spread.get(0)
        widest = {node: max(range(len(dimensions)), key=lambda i, s=spread[node]: s[i] / (whole_spread[i] or 1.0))
                  for node in open_nodes if node in spread}
        share = {node: stats[node]["bytes"] * (open_nodes[node] // 2) / open_nodes[node] for node in widest}
        along = _by_node({node: F.col(dimensions[i]) for node, i in widest.items()}, F.lit(None).cast("int"))
        cut = _cut(placed, along, share, dict.fromkeys(share, 0.0))
        tied = _by_node({node: F.when(along == at, tie) for node, (at, _) in cut.items()}, F.lit(None).cast("int"))
        fine = _cut(placed, tied, share, {node: below for node, (_, below) in cut.items()})
        left = _by_node({node: (along < cut[node][0]) | ((along == cut[node][0]) & (tie < fine[node][0]))
                         for node in fine}, F.lit(True))
        grown, lefts, rights = {}, {}, {}
        for node, (first, n) in leaves.items():
            lefts[node], rights[node] = 2 * node + 1, 2 * node + 2
            if n > 1:
                grown[lefts[node]], grown[rights[node]] = (first, n // 2), (first + n // 2, n - n // 2)
            else:
                grown[lefts[node]] = (first, 1)
        # Stored for each level: as one expression the nested choices would double with every level.
        placed = stored(placed.withColumn("_node", F.when(left, 2 * F.col("_node") + 1).otherwise(2 * F.col("_node") + 2)),
                        "kd-level")
        leaves = grown
    shard = _by_node({node: F.lit(first) for node, (first, _) in leaves.items()}, F.lit(0)).cast("int")
    return with_number(placed.select(*rows.columns, shard.alias("shard")), "shard", ["doc_id"], "slot")
