"""Streaming sources: tick messages from Kafka or from files, and stored tables
read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["msg_offset", "msg_partition", "msg_key", "value", "received_at"]


def read_tick_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                     max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Tick messages as a stream of ``msg_offset, msg_partition, msg_key, value,
    received_at``; ``value`` is the message text exactly as sent.

    ``format="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers``
    and ``subscribe``); any file format reads new files under ``path``.
    """
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("partition").alias("msg_partition"),
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("received_at"))
    return read_file_stream(spark, path, format, max_files_per_trigger, **options).select(
        *MESSAGE_COLUMNS)


def read_file_stream(spark: SparkSession, path: str, format: str = "parquet",
                     max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Files under ``path`` (or a single file) as a stream, with the schema of
    the files already there."""
    schema = spark.read.format(format).options(**options).load(path).schema
    folder = path
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        options = dict(options, pathGlobFilter=name)
    reader = spark.readStream.format(format).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _is_file(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
