"""Session helpers: a tuned local session for tests and tools, scratch folders, shipping code.

Library functions never build their own session; they take the caller's.  Two things they do
need from it are handled here:

* ``ship_package`` makes the package importable on executors, because pandas UDFs and the
  workbook data source run package code in Python workers.
* ``scratch_dir`` returns a fresh folder under the session's ``spark.checkpoint.dir`` for
  staging tables and landing runs.  On a cluster that setting must name a shared file system;
  only a local-mode session without it gets a folder under the machine's temp directory.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_lock = threading.Lock()
_shipped: set[int] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sheetlake") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path, once per SparkContext."""
    sc = spark.sparkContext
    key = id(sc._jsc) if sc._jsc is not None else id(sc)
    with _lock:
        if key in _shipped:
            return
        folder = tempfile.mkdtemp(prefix="sheetlake-code-")
        archive = os.path.join(folder, "sheetlake.zip")
        root = os.path.dirname(_PACKAGE_DIR)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(_PACKAGE_DIR):
                if "__pycache__" in base:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session that lacks it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder of the cluster")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of one job."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/sheetlake-{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and return the written table, for results that are read several times."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
