"""Landing writes: one Parquet folder per table, and loads into relational databases."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_land(
    df: DataFrame,
    target: str,
    single_file: bool = True,
    success_marker: bool = False,
    summary: bool = True,
    order_by: str | None = None,
    keep: list[str] | None = None,
) -> None:
    """Write ``df`` to ``target``, replacing the folder whole.

    ``single_file`` narrows the final stage to one task so the folder holds one data file
    (the landing layout); turn it off for very large tables.  Summary files and the success
    marker are writer options, so the session's settings stay untouched.  ``order_by`` keeps a row order
    (such as the sheet's row number) inside each file; ``keep`` then names the columns written,
    so the ordering column itself can stay out of the table.
    """
    out = df.coalesce(1) if single_file else df
    if order_by is not None:
        out = out.sortWithinPartitions(order_by)
    if keep is not None:
        out = out.select(*[f"`{c}`" for c in keep])
    writer = out.write.mode("overwrite")
    writer = writer.option("parquet.summary.metadata.level", "ALL" if summary else "NONE")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true" if success_marker else "false")
    writer.parquet(target)


def write_tables(rows: DataFrame, table: str, order_by: str, path: str, n_tasks: int, rows_per_file: int | None = None) -> None:
    """Write many tables of the same columns in one job, each to its own folder ``<path>/<table>=<value>``.

    ``table`` names the column that tells the tables apart; neither it nor ``order_by``, the row order
    within a table, is written.  Each table is one file, or files of ``rows_per_file`` rows that are
    written by as many tasks.
    """
    rows = rows.withColumn(table, F.coalesce(F.col(f"`{table}`"), F.lit("")))
    keys, columns = [f"`{table}`"], [f"`{c}`" for c in rows.columns if c != order_by]
    if rows_per_file is not None:
        place = F.expr(f"row_number() OVER (PARTITION BY `{table}` ORDER BY `{order_by}`)")
        rows, keys = rows.withColumn("file-no", F.floor((place - 1) / rows_per_file)), [*keys, "`file-no`"]
    rows = rows.coalesce(1) if n_tasks == 1 else rows.repartition(n_tasks, *keys)
    # No table number is null, so the writer keeps this order instead of sorting by table once more.
    writer = rows.sortWithinPartitions(f"`{table}`", f"`{order_by}`").select(*columns).write.partitionBy(table)
    writer = writer.option("parquet.summary.metadata.level", "NONE").option("maxRecordsPerFile", str(rows_per_file or 0))
    writer.parquet(path)


@lru_cache(maxsize=1)
def hadoop_path(spark: SparkSession):
    """Hadoop's ``Path`` class.  Each look-up of a class by name searches the whole class path, so it is kept."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path


def file_system(spark: SparkSession, path: str) -> str:
    """The file system that holds ``path``; folders can only be moved within one."""
    where = hadoop_path(spark)(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().toString()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, as the session resolves it."""
    where = hadoop_path(spark)(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()


def replace_folder(spark: SparkSession, source: str, target: str, success_marker: bool = False, summary: bool = True) -> None:
    """Put the written Parquet folder ``source`` in the place of ``target``.

    ``summary`` adds the summary files; leave it out for a folder that has them.
    What ``target`` held is moved beside ``source``, and back if the new folder can't take its place.  The
    success marker comes last.
    """
    path = hadoop_path(spark)
    new, old, aside = (path(p) for p in (source, target, f"{source}-replaced-{uuid.uuid4().hex[:12]}"))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(new):
        raise FileNotFoundError(f"nothing was written for {target}")
    if summary:
        jvm = spark.sparkContext._jvm
        conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
        conf.set("parquet.summary.metadata.level", "ALL")
        jvm.org.apache.parquet.hadoop.ParquetOutputCommitter.writeMetaDataFile(conf, new)
    replaced = fs.exists(old)
    if not (fs.rename(old, aside) if replaced else fs.mkdirs(old.getParent())):
        raise OSError(f"{target} can't be replaced")
    if not fs.rename(new, old):
        if replaced:
            fs.rename(aside, old)
        raise OSError(f"{source} can't be moved to {target}")
    if success_marker:
        fs.create(path(old, "_SUCCESS"), True).close()


def jdbc_load(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` into a database table over JDBC.

    ``options`` go to Spark's JDBC writer (``driver``, ``batchsize``, ``numPartitions``,
    ``createTableColumnTypes``, ...), so any JDBC database works.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in options.items():
        writer = writer.option(key, str(value))
    writer.save()
