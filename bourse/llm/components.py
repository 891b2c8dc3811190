"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.scratch import stored


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for tables with the same links; different ones differ, but for a chance of one in 2**62."""
    part = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(part, 32)), F.sum(part.bitwiseAND(0xFFFFFFFF))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest number reachable from each linked one: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Each pass joins every number's
    neighbours to the smallest among them, which at least halves the length of
    chains; hubs only ever keep one link for each neighbour. Each pass is
    stored, so a lost executor costs no more than that pass.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours are linked to the smallest neighbour, then smaller ones and the number itself.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = stored(small.where("a <> b").distinct(), "links")
        now = _fingerprint(new)
        if now == before:
            break
        links, before = new, now
    return links.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
