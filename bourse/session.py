"""Session settings the jobs rely on and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

EXCHANGE_TZ = "America/New_York"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every operator treats ``timestamp`` values as instants and derives the
    exchange wall clock explicitly from a named zone, which is only
    unambiguous when the session zone itself is UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming checkpoints and intermediate tables
    here, because it is visible to every executor and survives the loss of
    any one of them. In local mode, where no shared folder exists, a fresh
    scratch folder is taken and recorded in the session; on a cluster an
    unset value is an error rather than a silent fall-back to a
    machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="bourse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` does.

    Only jobs that run Python on executors need it. The package is zipped once
    per session into the shared folder and added with ``addPyFile``; an
    installation that already provides the package on every node can skip it.
    """
    if spark.conf.get("bourse.shipped", "false") == "true":
        return
    import shutil

    import bourse

    pkg_dir = os.path.dirname(os.path.abspath(bourse.__file__))
    out = fresh_dir(spark, "pyfiles")
    local = out if "://" not in out else tempfile.mkdtemp(prefix="bourse-zip-")
    archive = shutil.make_archive(os.path.join(local, "bourse"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="bourse")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("bourse.shipped", "true")
