"""Reports over the upload notification feed (``workbook_uploads``).

The feed is at-least-once: about 3% of notifications arrive twice, identical, and some
arrive hours or days late.  Every report here first reduces the feed to distinct uploads
(or to the latest upload per path), with partial aggregation before each shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions.text import utc_date
from sheetlake.operators.columns import add_lineage, stringify
from sheetlake.sources.tables import Tables

_UPLOAD_COLUMNS = (
    "upload_id", "path", "version", "content_type", "size_bytes", "etag",
    "uploaded_at", "received_at", "uploader", "date_system",
)


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload_id (repeated notifications are identical copies)."""
    return uploads.dropDuplicates(["upload_id"])


def current_uploads(uploads: DataFrame) -> DataFrame:
    """The upload with the highest version of every path, with all its columns."""
    cols = [c for c in _UPLOAD_COLUMNS if c in uploads.columns]
    return (
        uploads.groupBy("path")
        .agg(F.max_by(F.struct(*cols), "version").alias("u"))
        .select("u.*")
    )


def latest_uploads_of(uploads: DataFrame) -> DataFrame:
    return (
        uploads.groupBy("path")
        .agg(
            F.max_by(F.struct("upload_id", "version", "uploaded_at"), "version").alias("u"),
            F.count_distinct("upload_id").alias("n_versions"),
            F.count(F.lit(1)).alias("n_notifications"),
        )
        .select("path", "u.upload_id", "u.version", "u.uploaded_at", "n_versions", "n_notifications")
    )


def latest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every path: its highest-version upload, with version and feed counts."""
    return latest_uploads_of(Tables(spark, root).workbook_uploads)


LATEST_UPLOADS_SQL = """
SELECT path,
       arg_max(upload_id, version) AS upload_id,
       max(version) AS version,
       arg_max(uploaded_at, version) AS uploaded_at,
       count(DISTINCT upload_id) AS n_versions,
       count(*) AS n_notifications
FROM workbook_uploads
GROUP BY path
"""


def daily_upload_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uploads, paths, bytes and re-uploads per UTC day of upload time."""
    u = distinct_uploads(Tables(spark, root).workbook_uploads.select("upload_id", "path", "version", "size_bytes", "uploaded_at"))
    return u.groupBy(utc_date(F.col("uploaded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("path").alias("n_paths"),
        F.sum("size_bytes").cast("long").alias("n_bytes"),
        F.count(F.when(F.col("version") > 1, 1)).alias("n_reuploads"),
    )


DAILY_UPLOAD_VOLUME_SQL = """
WITH u AS (SELECT DISTINCT upload_id, path, version, size_bytes, uploaded_at FROM workbook_uploads)
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_uploads,
       count(DISTINCT path) AS n_paths,
       CAST(sum(size_bytes) AS BIGINT) AS n_bytes,
       count(*) FILTER (WHERE version > 1) AS n_reuploads
FROM u
GROUP BY 1
"""


def late_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose notification came more than an hour after the upload itself."""
    u = distinct_uploads(Tables(spark, root).workbook_uploads.select("upload_id", "path", "uploaded_at", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("uploaded_at")
    return u.where(delay_us > 3_600_000_000).select(
        "upload_id", "path", "uploaded_at", "received_at",
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
    )


LATE_NOTIFICATIONS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, path, uploaded_at, received_at FROM workbook_uploads)
SELECT upload_id, path, uploaded_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(uploaded_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM u
WHERE epoch_us(received_at) - epoch_us(uploaded_at) > 3600000000
"""


def duplicate_content_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Content hashes that arrived under two or more paths, with the earliest upload."""
    u = distinct_uploads(Tables(spark, root).workbook_uploads.select("upload_id", "path", "etag", "uploaded_at"))
    return (
        u.groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.array_sort(F.collect_set("path")).alias("paths"),
            F.min(F.struct("uploaded_at", "upload_id")).alias("first"),
        )
        .where(F.size("paths") >= 2)
        .select("etag", "n_uploads", "paths", F.col("first.upload_id").alias("first_upload_id"))
    )


DUPLICATE_CONTENT_UPLOADS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, path, etag, uploaded_at FROM workbook_uploads)
SELECT etag,
       count(*) AS n_uploads,
       list_sort(list(DISTINCT path)) AS paths,
       (list(upload_id ORDER BY uploaded_at, upload_id))[1] AS first_upload_id
FROM u
GROUP BY etag
HAVING count(DISTINCT path) >= 2
"""


def workbook_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Latest uploads a workbook glob should open: ``.xlsx`` names, no lock/hidden files, not empty."""
    cur = current_uploads(Tables(spark, root).workbook_uploads.select("upload_id", "path", "version", "size_bytes"))
    file_name = F.regexp_extract("path", "[^/]*$", 0)
    keep = (
        F.lower(file_name).endswith(".xlsx")
        & ~file_name.startswith("~$")
        & ~file_name.startswith("_")
        & ~file_name.startswith(".")
        & (F.col("size_bytes") > 0)
    )
    return cur.where(keep).select("upload_id", "path", "version")


WORKBOOK_CANDIDATES_SQL = """
WITH cur AS (
  SELECT path, arg_max(upload_id, version) AS upload_id, max(version) AS version,
         arg_max(size_bytes, version) AS size_bytes
  FROM workbook_uploads GROUP BY path
), named AS (SELECT *, regexp_extract(path, '[^/]*$', 0) AS fname FROM cur)
SELECT upload_id, path, version FROM named
WHERE lower(fname) LIKE '%.xlsx' AND NOT starts_with(fname, '~$')
  AND NOT starts_with(fname, '_') AND NOT starts_with(fname, '.') AND size_bytes > 0
"""


def stringify_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The upload feed with every column as text, as a landed table would hold it."""
    return stringify(Tables(spark, root).workbook_uploads)


STRINGIFY_UPLOADS_SQL = """
SELECT CAST(upload_id AS VARCHAR) AS upload_id, path, CAST(version AS VARCHAR) AS version,
       content_type, CAST(size_bytes AS VARCHAR) AS size_bytes, etag,
       strftime(uploaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(uploaded_at) % 1000000 = 0 THEN ''
                 ELSE '.' || rtrim(lpad(CAST(microsecond(uploaded_at) % 1000000 AS VARCHAR), 6, '0'), '0') END
         AS uploaded_at,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(received_at) % 1000000 = 0 THEN ''
                 ELSE '.' || rtrim(lpad(CAST(microsecond(received_at) % 1000000 AS VARCHAR), 6, '0'), '0') END
         AS received_at,
       uploader, CAST(date_system AS VARCHAR) AS date_system
FROM workbook_uploads
"""

# Fixed lineage values of the asset-class example: a workbook path with a space and a dot,
# a non-ASCII sheet name, and a pinned clock.
EXAMPLE_SOURCE = "s3a://landing/dims v1.0.xlsx"
EXAMPLE_SHEET = "Größe – Übersicht"
EXAMPLE_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def asset_classes_with_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The asset class table with lineage columns for a fixed source, sheet and clock."""
    return add_lineage(Tables(spark, root).asset_classes, EXAMPLE_SOURCE, EXAMPLE_SHEET, EXAMPLE_AT)


ASSET_CLASSES_WITH_LINEAGE_SQL = """
SELECT *, 's3a://landing/dims v1.0.xlsx' AS source_file_name,
       'Größe – Übersicht' AS sheet_name,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingestion_timestamp
FROM asset_classes
"""
