"""Tables that take each message of a stream once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.sources.stats_table import table_exists

#: A broker counts offsets separately in each partition.
MESSAGE_KEY = ["msg_partition", "msg_offset"]
#: Folder within a table for the ranges of offsets it has taken; readers of the table pass it over.
TAKEN = "_taken"
#: Neighbouring offsets whose ranges are kept together.
BLOCK = 1 << 20


def offset_ranges(messages: DataFrame) -> DataFrame:
    """``msg_partition, block, first, last``: the runs of offsets without a gap; ``messages`` has each offset once."""
    order = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    runs = messages.select("msg_partition", "block", "msg_offset", (F.col("msg_offset") - F.row_number().over(order)).alias("run"))
    return runs.groupBy("msg_partition", "block", "run").agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).drop("run")


def append_once(batch: DataFrame, wanted: Column, columns: list[str], day: Column, path: str, batch_id: int) -> None:
    """Append the ``wanted`` messages of a micro-batch to the table at ``path``, unless it has taken them before.

    The table is partitioned by ``date``, taken from ``day``, and by the batch. It remembers
    which offsets it has taken, wanted or not, as ranges: a partition read in order adds one a
    batch. A message may therefore come again or come late at any time, and no stored message
    is read to find out. Repeating a batch replaces its own rows. A query keeps its id in its
    checkpoint, so one that starts anew, even at the same path, replaces no rows of the one before.
    """
    spark = batch.sparkSession
    name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
    new = batch.dropDuplicates(MESSAGE_KEY).withColumn("block", F.floor(F.col("msg_offset") / BLOCK))
    blocks = [r["block"] for r in new.select("block").distinct().collect()]  # one for a million offsets
    if not blocks:
        return
    if table_exists(spark, f"{path}/{TAKEN}"):
        taken = spark.read.schema("msg_partition int, first long, last long, block long, batch string").parquet(f"{path}/{TAKEN}")
        taken = taken.where(F.col("block").isin(blocks) & (F.col("batch") != name)).alias("taken")
        same = [F.col(f"new.{c}") == F.col(f"taken.{c}") for c in ("msg_partition", "block")]
        new = new.alias("new").join(taken, [*same, F.col("msg_offset").between(F.col("first"), F.col("last"))], "left_anti")
    new = new.persist()
    try:
        rows = new.where(wanted).select(*columns, day.alias("date"), F.lit(name).alias("batch"))
        for part, folder, keys in ((rows, path, ["date", "batch"]), (offset_ranges(new).withColumn("batch", F.lit(name)), f"{path}/{TAKEN}", ["block", "batch"])):
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(folder)
    finally:
        new.unpersist()
