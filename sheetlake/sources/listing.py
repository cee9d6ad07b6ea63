"""Landing-root listings: which sheet folders exist, how big they are, and which are committed.

A listing is a table of objects ``(output_path, object_key, size_bytes, modified_at)`` below
landing roots.  It comes either from a stored inventory (``landed_objects``) or from listing
real folders through the Hadoop file system of the session (``list_landing_roots``), which
reads only file metadata, never file contents.

A folder is the part of a key before its first ``/``, with HTML character references decoded
(object-store listings escape ``&`` as ``&amp;``).  A folder is *landed* when some object lies
directly in it with a name starting with neither ``_`` nor ``.``: a folder holding only
``_temporary/...``, ``_SUCCESS`` or ``_metadata`` files is the trace of an interrupted write.
"""

from __future__ import annotations

import html
import posixpath

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlake.operators.sink import hadoop_path, qualified
from sheetlake.operators.table_files import open_folder


@F.pandas_udf(T.StringType())
def html_unescape(names: pd.Series) -> pd.Series:
    """Decode HTML character references (``&amp;``, ``&#38;``, named entities)."""
    return names.map(lambda s: None if s is None else html.unescape(s))


def folder_objects(objects: DataFrame) -> DataFrame:
    """Per (output_path, raw folder name): counts, bytes, latest write, landed and temp flags.

    Aggregates before decoding names, so the Python step only sees one row per folder.
    """
    key = F.col("object_key")
    raw_folder = F.substring_index(key, "/", 1)
    rest = F.expr("substr(object_key, instr(object_key, '/') + 1)")
    direct_data = (~rest.contains("/")) & ~rest.startswith("_") & ~rest.startswith(".") & (rest != "")
    return (
        objects.where(key.contains("/"))
        .groupBy("output_path", raw_folder.alias("raw_folder"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size_bytes").cast("long").alias("n_bytes"),
            F.max(direct_data).alias("landed"),
            F.count(F.when(rest.startswith("_temporary/"), 1)).alias("n_temporary"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def landed_folders(objects: DataFrame) -> DataFrame:
    """One row per (output_path, decoded folder): n_files, n_bytes, landed, n_temporary, last_modified."""
    per_raw = folder_objects(objects)
    decoded = F.when(F.col("raw_folder").contains("&"), html_unescape("raw_folder")).otherwise(F.col("raw_folder"))
    return (
        per_raw.withColumn("folder", decoded)
        .groupBy("output_path", "folder")
        .agg(
            F.sum("n_files").cast("long").alias("n_files"),
            F.sum("n_bytes").cast("long").alias("n_bytes"),
            F.max("landed").alias("landed"),
            F.sum("n_temporary").cast("long").alias("n_temporary"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def complete_folders(objects: DataFrame) -> DataFrame:
    """The objects of those folders whose success marker, the last thing that a write adds, is there."""
    folder = F.substring_index("object_key", "/", 1)
    marked = objects.where(F.col("object_key") == F.concat(folder, F.lit("/_SUCCESS"))).select("output_path", folder.alias("marked"))
    return objects.join(marked.distinct(), (objects["output_path"] == marked["output_path"]) & (folder == F.col("marked")), "left_semi")


def quick_listing(folder: str) -> list[tuple] | None:
    """Key, size and time of every file below ``folder``, or None if Arrow can't list its file system.

    One call lists it all; Hadoop's listing takes several calls to the JVM for each file.  Checksum files are
    left out, as Hadoop does.
    """
    try:
        system, path = open_folder(folder)
        found = system.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
    except (pa.ArrowException, OSError):
        return None
    files = [info for info in found if info.type == fs.FileType.File and not (info.base_name.startswith(".") and info.extension == "crc")]
    return [(posixpath.relpath(info.path, path), info.size, info.mtime) for info in files]


def list_landing_roots(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """List real landing roots as ``(output_path, object_key, size_bytes, modified_at)``.

    ``roots`` maps each root as manifests name it to the folder holding it (the same path
    unless the run was mirrored below another folder); rows carry the manifest's name.

    Only file status is read, as Spark's own file index does.  ``_``-prefixed files and
    folders are listed too (Spark's sources hide them), because they decide whether a folder
    is committed.  Missing roots list as empty.
    """
    schema = "output_path string, object_key string, size_bytes bigint, modified_at timestamp"
    rows = []
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for root, location in roots.items():
        files = quick_listing(qualified(spark, location.rstrip("/")))
        if files is not None:
            rows.extend((root, *file) for file in files)
            continue
        path = hadoop_path(spark)(location.rstrip("/"))
        hadoop = path.getFileSystem(conf)
        if not hadoop.exists(path):
            continue
        it = hadoop.listFiles(path, True)
        prefix_len = len(hadoop.makeQualified(path).toString().rstrip("/")) + 1
        while it.hasNext():
            st = it.next()
            key = st.getPath().toString()[prefix_len:]
            rows.append((root, key, st.getLen(), pd.Timestamp(st.getModificationTime(), unit="ms", tz="UTC").to_pydatetime()))
    return spark.createDataFrame(rows, schema)
