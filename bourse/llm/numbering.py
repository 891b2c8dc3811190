"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts into which every group is split for numbering, so that a hot group uses many tasks.
PARTS = 16


def with_number(rows: DataFrame, group: str, key: list[str], name: str = "number") -> DataFrame:
    """Add ``name``, a number from 0 without gaps within each ``group``.

    ``rows`` should be a stored table, as it is read twice, and ``key`` unique.
    Every group is split by a hash of the key; the parts are counted, and each
    numbers its own rows from where the parts before it end. The table of parts
    has at most PARTS rows per group and is joined by broadcast, so the number of
    groups must be bounded. Null is a group of its own.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int"))
    before = (parted.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(
                  Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_rows"))
    joined = parted.join(F.broadcast(before), parted[group].eqNullSafe(before["_group"]) & (F.col("_part") == F.col("_of")))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*key))
    return joined.withColumn(name, within - 1 + F.col("_before")).drop("_part", "_of", "_group", "_before")
