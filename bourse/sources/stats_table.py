"""The keyed quote statistics table on Parquet.

Rows are partitioned by the UTC date of ``time`` and keyed by
``(symbol, time)``; the row with the largest ``write_id`` wins. An upsert
appends its own rows and reads none, so a minute's statistics cost the same
late in the day as early. Reading settles which row of a key counts, and
replayed writes therefore change nothing. Once a date has many files, they are
merged: its rows are read, reduced to the last write per key, staged in the shared
checkpoint folder and swapped in with a dynamic partition overwrite.
Plain Parquet allows one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.statistics import STAT_COLUMNS, latest_writes
from bourse.session import fresh_dir

TABLE_COLUMNS = [*STAT_COLUMNS, "write_id"]
PARTITION = "date"
FILES_PER_DATE = 8
#: Files a date may have before it is compacted; about an hour of minute-by-minute writes.
MOST_FILES = 64
TABLE_SCHEMA = ("symbol string, time timestamp, open double, min double, max double, close double, "
                "mean double, per double, write_id bigint, date date")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.listStatus(hpath).__len__() > 0


def _files(spark: SparkSession, path: str) -> int:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return len(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """The last write of each key, without the table's bookkeeping columns."""
    return latest_writes(spark.read.schema(TABLE_SCHEMA).parquet(path).select(*TABLE_COLUMNS)).select(*STAT_COLUMNS)


def create_stats_table(spark: SparkSession, path: str) -> None:
    """Create an empty table with the right schema if none exists."""
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], TABLE_SCHEMA)
    empty.write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def _spread(rows: DataFrame) -> DataFrame:
    """Rows of a date together, but over several tasks and files."""
    part = F.pmod(F.xxhash64("symbol"), F.lit(FILES_PER_DATE))
    return rows.select(*TABLE_COLUMNS, PARTITION).repartition(PARTITION, part)


def upsert_stats(spark: SparkSession, writes: DataFrame, path: str, reset: bool = False,
                 most_files: int = MOST_FILES) -> None:
    """Apply statistics writes (``symbol, time, open, min, max, close, mean,
    per, write_id``) to the table at ``path``; the last write per key wins.

    Dates that these writes touch are compacted once they have over ``most_files`` files.
    """
    new = latest_writes(writes).withColumn(PARTITION, F.to_date("time"))
    if reset or not table_exists(spark, path):
        _spread(new).write.mode("overwrite").partitionBy(PARTITION).parquet(path)
        return
    new = new.persist()  # a micro-batch is evaluated once
    try:
        touched = [r[PARTITION] for r in new.select(PARTITION).distinct().collect()]
        if not touched:
            return
        _spread(new).write.mode("append").partitionBy(PARTITION).parquet(path)
    finally:
        new.unpersist()
    compact_stats(spark, path, [d for d in touched if _files(spark, f"{path}/{PARTITION}={d}") > most_files])


def compact_stats(spark: SparkSession, path: str, dates: list) -> None:
    """Keep only the last write of each key in the given dates, in few files."""
    if not dates:
        return
    # As literals the dates prune the scan to their partitions.
    held = spark.read.schema(TABLE_SCHEMA).parquet(path).where(F.col(PARTITION).isin(dates))
    stage = fresh_dir(spark, "stats-stage")
    last = latest_writes(held.select(*TABLE_COLUMNS)).withColumn(PARTITION, F.to_date("time"))
    _spread(last).write.mode("overwrite").partitionBy(PARTITION).parquet(stage)
    (spark.read.schema(TABLE_SCHEMA).parquet(stage).select(*TABLE_COLUMNS, PARTITION)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))
    _remove_own(spark, stage)
