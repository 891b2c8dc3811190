"""Intermediate tables below the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bourse.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The tables of each block of :func:`passing_tables` that hasn't ended.
_PASSING: list[list[str]] = []


def stored(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    This cuts the lineage, so that a lost executor costs a read and not a
    recomputation, and lets several later steps share one evaluation. The
    table stays until the folder's retention removes it, because the
    returned DataFrame reads it lazily. Within :func:`passing_tables`,
    only a ``lasting`` one stays, or lasts as long as the block around that.
    Shuffle files of the write are removed at once, since nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    blocks = _PASSING[:-1] if lasting else _PASSING
    if blocks:
        blocks[-1].append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored within the block when it ends."""
    made: list[str] = []
    _PASSING.append(made)
    try:
        yield
    finally:
        _PASSING.pop()
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
