"""Bar CSV files and saved growth reports.

Vendor bar files are named ``daily_<SYMBOL>.csv`` and ``intraday_<N>min_<SYMBOL>.csv``
and hold ``time|timestamp,open,high,low,close,volume`` with a header line. One
scan reads any number of them: columns are taken by position (either header
spelling works) and the symbol and bar length come from each file's name via
the ``_metadata`` column, so no per-file loop runs on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.sources.stats_table import table_exists

DAILY_FILE = r"^daily_(.+)\.csv$"
INTRADAY_FILE = r"^intraday_([0-9]+)min_(.+)\.csv$"

DAILY_CSV_SCHEMA = T.StructType([
    T.StructField("time", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

INTRADAY_CSV_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    *DAILY_CSV_SCHEMA.fields[1:],
])

REPORT_CSV_SCHEMA = T.StructType([
    T.StructField("time", T.DateType()),
    T.StructField("growth", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("color", T.StringType()),
    T.StructField("symbol", T.StringType()),
])


def _csv(spark: SparkSession, schema: T.StructType, **options):
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("mode", "PERMISSIVE").options(**options))


def read_daily_bars(spark: SparkSession, path: str, pattern: str = "daily_*.csv") -> DataFrame:
    """Typed daily bars ``symbol, time, open, high, low, close, volume`` from
    every ``daily_<SYMBOL>.csv`` under ``path``."""
    df = _csv(spark, DAILY_CSV_SCHEMA, dateFormat="yyyy-MM-dd", pathGlobFilter=pattern).csv(path)
    sym = F.regexp_extract(F.col("_metadata.file_name"), DAILY_FILE, 1)
    return df.select(sym.alias("symbol"), *[f.name for f in DAILY_CSV_SCHEMA.fields])


def read_intraday_bars(spark: SparkSession, path: str, pattern: str = "intraday_*.csv") -> DataFrame:
    """Typed intraday bars ``symbol, ts, bar_minutes, open, ...`` from every
    ``intraday_<N>min_<SYMBOL>.csv`` under ``path``; times are exchange wall clock."""
    df = _csv(spark, INTRADAY_CSV_SCHEMA, timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
              pathGlobFilter=pattern).csv(path)
    name = F.col("_metadata.file_name")
    return df.select(F.regexp_extract(name, INTRADAY_FILE, 2).alias("symbol"), "ts",
                     F.regexp_extract(name, INTRADAY_FILE, 1).cast("int").alias("bar_minutes"),
                     "open", "high", "low", "close", "volume")


def read_tokens(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One row per ``sep``-separated field of every line of the text files under
    ``path``, header lines included; nothing is trimmed or typed."""
    lines = spark.read.text(path)
    return lines.select(F.explode(F.split("value", _literal_regex(sep), -1)).alias("token"))


def _literal_regex(sep: str) -> str:
    return re.escape(sep)


def write_growth_report(report: DataFrame, path: str) -> None:
    """Write ``time,growth,close,color`` CSV files partitioned by symbol, null as
    an empty field. Only the symbols present are replaced (dynamic partition
    overwrite), so reports of other symbols stay."""
    (report.select("symbol", "time", "growth", "close", "color")
     .repartition("symbol").sortWithinPartitions("symbol", F.col("time").desc())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .partitionBy("symbol").csv(path))


def read_growth_report(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Saved reports, typed; with ``symbol`` only that symbol's, in time order.
    A symbol without a report gives no rows."""
    reader = spark.read.schema(REPORT_CSV_SCHEMA).option("header", True)
    if symbol is None:
        return reader.csv(path).select("symbol", "time", "growth", "close", "color")
    # Only the symbol's own folder is listed, however many reports there are.
    folder = f"{path.rstrip('/')}/symbol={_folder_value(symbol)}"
    df = reader.option("basePath", path).csv(folder) if table_exists(spark, folder) else reader.csv(path)
    return (df.where(F.col("symbol") == F.lit(symbol))
            .select("time", "growth", "close", "color").orderBy("time"))


def _folder_value(value: str) -> str:
    """``value`` as it stands in the name of a partition's folder."""
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)
