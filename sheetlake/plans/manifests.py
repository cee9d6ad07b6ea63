"""Manifest checks and routing: validity, folders, pending entries, clashes, unreadable sources.

A manifest is a list of entries (one row each in ``manifest_entries``).  The five entry keys
are ``sheet_name``, ``header_row_index``, ``data_start_row_index``, ``input_path`` and
``output_path``; a null means the key is absent, and one absent key anywhere makes the whole
manifest invalid before any of its sheets is read.  Each entry lands in ``<root>/<folder>``:
the root is ``output_path`` without one trailing ``/``, the folder the sanitized sheet name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions.naming import _WS_CLASS, folder_name, strip_one_slash
from sheetlake.plans.uploads import distinct_uploads
from sheetlake.sources.listing import landed_folders
from sheetlake.sources.tables import Tables

ENTRY_KEYS = ("data_start_row_index", "header_row_index", "input_path", "output_path", "sheet_name")


def missing_keys():
    """``array<string>`` of the entry keys that are null in a row, sorted by name."""
    return F.filter(
        F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in ENTRY_KEYS]),
        lambda x: x.isNotNull(),
    )


def with_routing(entries: DataFrame) -> DataFrame:
    """Add ``manifest_valid``, ``root`` and ``folder`` to manifest entries."""
    any_missing = F.max(F.size(missing_keys()) > 0).over(Window.partitionBy("manifest_id"))
    return (
        entries.withColumn("manifest_valid", ~any_missing)
        .withColumn("root", strip_one_slash(F.col("output_path")))
        .withColumn("folder", folder_name(F.col("sheet_name")))
    )


def validate_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest: entry count, validity, first entry lacking a key and which keys it lacks."""
    entries = Tables(spark, root).manifest_entries
    e = entries.select("manifest_id", "entry_no", missing_keys().alias("missing"))
    bad = F.when(F.size("missing") > 0, F.struct("entry_no", "missing"))
    return (
        e.groupBy("manifest_id")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.min(bad).alias("first_bad"))
        .select(
            "manifest_id",
            "n_entries",
            F.col("first_bad").isNull().alias("valid"),
            F.col("first_bad.entry_no").alias("first_bad_entry"),
            F.coalesce(F.col("first_bad.missing"), F.array().cast("array<string>")).alias("missing_keys"),
        )
    )


VALIDATE_MANIFESTS_SQL = """
WITH e AS (
  SELECT manifest_id, entry_no,
         list_filter([CASE WHEN data_start_row_index IS NULL THEN 'data_start_row_index' END,
                      CASE WHEN header_row_index IS NULL THEN 'header_row_index' END,
                      CASE WHEN input_path IS NULL THEN 'input_path' END,
                      CASE WHEN output_path IS NULL THEN 'output_path' END,
                      CASE WHEN sheet_name IS NULL THEN 'sheet_name' END], lambda x: x IS NOT NULL) AS missing
  FROM manifest_entries)
SELECT manifest_id, count(*) AS n_entries,
       count(*) FILTER (WHERE len(missing) > 0) = 0 AS valid,
       min(entry_no) FILTER (WHERE len(missing) > 0) AS first_bad_entry,
       coalesce(arg_min(missing, entry_no) FILTER (WHERE len(missing) > 0), CAST([] AS VARCHAR[])) AS missing_keys
FROM e GROUP BY manifest_id
"""


def route_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Folder name and target location of every entry that names a sheet and a root."""
    e = Tables(spark, root).manifest_entries.where(F.col("sheet_name").isNotNull() & F.col("output_path").isNotNull())
    folder = folder_name(F.col("sheet_name"))
    return e.select(
        "manifest_id", "entry_no", folder.alias("folder"),
        F.concat_ws("/", strip_one_slash(F.col("output_path")), folder).alias("target"),
    )


ROUTE_SHEETS_SQL = """
SELECT manifest_id, entry_no,
       regexp_replace(sheet_name, '[^A-Za-z0-9_]', '_', 'g') AS folder,
       regexp_replace(output_path, '/$', '') || '/' || regexp_replace(sheet_name, '[^A-Za-z0-9_]', '_', 'g') AS target
FROM manifest_entries WHERE sheet_name IS NOT NULL AND output_path IS NOT NULL
"""

# Folders of a listing as DuckDB computes them (only '&amp;' occurs as an escape in listings).
_LANDED_FOLDERS_SQL = """
landed_folders AS (
  SELECT output_path,
         replace(split_part(object_key, '/', 1), '&amp;', '&') AS folder,
         count(*) AS n_files,
         CAST(sum(size_bytes) AS BIGINT) AS n_bytes,
         bool_or(NOT contains(substr(object_key, strpos(object_key, '/') + 1), '/')
                 AND NOT starts_with(substr(object_key, strpos(object_key, '/') + 1), '_')
                 AND NOT starts_with(substr(object_key, strpos(object_key, '/') + 1), '.')
                 AND substr(object_key, strpos(object_key, '/') + 1) <> '') AS landed,
         count(*) FILTER (WHERE starts_with(substr(object_key, strpos(object_key, '/') + 1), '_temporary/')) AS n_temporary,
         max(modified_at) AS last_modified
  FROM landed_objects WHERE contains(object_key, '/')
  GROUP BY 1, 2)
"""

_ENTRIES_SQL = """
entries AS (
  SELECT *, regexp_replace(output_path, '/$', '') AS root,
         regexp_replace(sheet_name, '[^A-Za-z0-9_]', '_', 'g') AS folder,
         bool_and(sheet_name IS NOT NULL AND header_row_index IS NOT NULL AND data_start_row_index IS NOT NULL
                  AND input_path IS NOT NULL AND output_path IS NOT NULL) OVER (PARTITION BY manifest_id) AS manifest_valid
  FROM manifest_entries)
"""


def landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Folders present under each landing root: files, bytes, and whether a table is committed."""
    return landed_folders(Tables(spark, root).landed_objects).select(
        "output_path", "folder", "n_files", "n_bytes", "landed"
    )


LANDED_TABLES_SQL = "WITH " + _LANDED_FOLDERS_SQL + """
SELECT output_path, folder, n_files, n_bytes, landed FROM landed_folders
"""


def incomplete_landings(spark: SparkSession, root: str) -> DataFrame:
    """Folders left by interrupted writes (nothing committed), with temp objects and last write."""
    return (
        landed_folders(Tables(spark, root).landed_objects)
        .where(~F.col("landed"))
        .select("output_path", "folder", F.col("n_files").alias("n_objects"), "n_temporary", "last_modified")
    )


INCOMPLETE_LANDINGS_SQL = "WITH " + _LANDED_FOLDERS_SQL + """
SELECT output_path, folder, n_files AS n_objects, n_temporary, last_modified FROM landed_folders WHERE NOT landed
"""


def orphan_landed_folders(spark: SparkSession, root: str) -> DataFrame:
    """Committed folders that no manifest entry routes to (clean-up candidates)."""
    t = Tables(spark, root)
    landed = landed_folders(t.landed_objects).where("landed")
    pointed = with_routing(t.manifest_entries).where(
        F.col("sheet_name").isNotNull() & F.col("output_path").isNotNull()
    ).select(F.col("root").alias("output_path"), "folder")
    return landed.join(pointed, ["output_path", "folder"], "left_anti").select("output_path", "folder", "n_bytes")


ORPHAN_LANDED_FOLDERS_SQL = "WITH " + _LANDED_FOLDERS_SQL + "," + _ENTRIES_SQL + """
SELECT l.output_path, l.folder, l.n_bytes FROM landed_folders l
WHERE l.landed AND NOT EXISTS (
  SELECT 1 FROM entries e WHERE e.sheet_name IS NOT NULL AND e.output_path IS NOT NULL
    AND e.root = l.output_path AND e.folder = l.folder)
"""


def pending_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Entries of valid manifests whose folder is not landed yet (the workbook is not opened)."""
    t = Tables(spark, root)
    landed = landed_folders(t.landed_objects).where("landed").select(F.col("output_path").alias("root"), "folder")
    e = with_routing(t.manifest_entries).where("manifest_valid")
    return e.join(landed, ["root", "folder"], "left_anti").select("manifest_id", "entry_no", "root", "folder")


PENDING_SHEETS_SQL = "WITH " + _LANDED_FOLDERS_SQL + "," + _ENTRIES_SQL + """
SELECT manifest_id, entry_no, root, folder FROM entries e
WHERE manifest_valid AND NOT EXISTS (
  SELECT 1 FROM landed_folders l WHERE l.landed AND l.output_path = e.root AND l.folder = e.folder)
"""


def folder_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Landing folders that two or more distinct sheet names would share after sanitizing."""
    e = with_routing(Tables(spark, root).manifest_entries).where(
        F.col("sheet_name").isNotNull() & F.col("output_path").isNotNull()
    )
    return (
        e.groupBy("root", "folder")
        .agg(F.array_sort(F.collect_set("sheet_name")).alias("sheet_names"), F.count(F.lit(1)).alias("n_entries"))
        .where(F.size("sheet_names") >= 2)
    )


FOLDER_CLASHES_SQL = "WITH " + _ENTRIES_SQL + """
SELECT root, folder, list_sort(list(DISTINCT sheet_name)) AS sheet_names, count(*) AS n_entries
FROM entries WHERE sheet_name IS NOT NULL AND output_path IS NOT NULL
GROUP BY root, folder HAVING count(DISTINCT sheet_name) >= 2
"""


def resolve_workbooks(entries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the workbook each entry reads: the highest version of ``input_path`` uploaded by
    ``submitted_at`` (``upload_id``, ``version``, ``date_system``; null when there is none).

    An equi-join on the path, a filter on time, and a max per entry; the uploads side is
    reduced to distinct uploads first.
    """
    u = distinct_uploads(uploads.select("upload_id", "path", "version", "uploaded_at", "date_system")).select(
        F.col("path").alias("_path"), F.col("upload_id").alias("_upload_id"), F.col("version").alias("_version"),
        F.col("uploaded_at").alias("_uploaded_at"), F.col("date_system").alias("_date_system"),
    )
    keys = ["manifest_id", "entry_no"]
    matched = (
        entries.select(*keys, "input_path", "submitted_at")
        .join(u, (F.col("input_path") == F.col("_path")) & (F.col("_uploaded_at") <= F.col("submitted_at")))
        .groupBy(*keys)
        .agg(F.max_by(F.struct("_upload_id", "_version", "_date_system"), "_version").alias("w"))
        .select(
            *keys,
            F.col("w._upload_id").alias("upload_id"),
            F.col("w._version").alias("version"),
            F.col("w._date_system").alias("date_system"),
        )
    )
    return entries.join(matched, keys, "left")


def missing_sources(spark: SparkSession, root: str) -> DataFrame:
    """Why entries of valid manifests cannot be read (no file, no sheets, no such sheet), with hints."""
    t = Tables(spark, root)
    e = resolve_workbooks(with_routing(t.manifest_entries).where("manifest_valid"), t.workbook_uploads)
    sheets = t.workbook_sheets.select("upload_id", "sheet_name")
    norm = lambda c: F.lower(F.regexp_replace(c, f"^{_WS_CLASS}+|{_WS_CLASS}+$", ""))
    per_workbook = (
        e.select("manifest_id", "entry_no", "upload_id", F.col("sheet_name").alias("want"))
        .join(sheets, "upload_id")
        .groupBy("manifest_id", "entry_no")
        .agg(
            F.max(F.col("sheet_name") == F.col("want")).alias("has_sheet"),
            F.max(norm(F.col("sheet_name")) == norm(F.col("want"))).alias("near_sheet"),
        )
    )
    paths = distinct_uploads(t.workbook_uploads.select("upload_id", "path")).select(F.lower("path").alias("lpath")).distinct()
    near_path = e.select("manifest_id", "entry_no", F.lower("input_path").alias("lpath")).join(paths, "lpath", "left_semi")
    out = (
        e.join(per_workbook, ["manifest_id", "entry_no"], "left")
        .join(near_path.select("manifest_id", "entry_no", F.lit(True).alias("near_path")), ["manifest_id", "entry_no"], "left")
    )
    problem = (
        F.when(F.col("upload_id").isNull(), "no_file")
        .when(F.col("has_sheet").isNull(), "no_sheets")
        .when(~F.col("has_sheet"), "no_sheet")
    )
    return out.select(
        "manifest_id", "entry_no", problem.alias("problem"),
        (F.col("upload_id").isNull() & F.coalesce(F.col("near_path"), F.lit(False))).alias("near_path"),
        (F.coalesce(~F.col("has_sheet"), F.lit(False)) & F.coalesce(F.col("near_sheet"), F.lit(False))).alias("near_sheet"),
    ).where(F.col("problem").isNotNull())


_RESOLVED_SQL = """
uploads AS (SELECT DISTINCT upload_id, path, version, uploaded_at, date_system FROM workbook_uploads),
resolved AS (
  SELECT e.*, w.upload_id, w.version, w.date_system
  FROM entries e LEFT JOIN LATERAL (
    SELECT u.upload_id, u.version, u.date_system FROM uploads u
    WHERE u.path = e.input_path AND u.uploaded_at <= e.submitted_at
    ORDER BY u.version DESC LIMIT 1) w ON TRUE)
"""

MISSING_SOURCES_SQL = "WITH " + _ENTRIES_SQL + "," + _RESOLVED_SQL + """,
checked AS (
  SELECT r.*,
         (SELECT count(*) FROM workbook_sheets s WHERE s.upload_id = r.upload_id) AS n_sheets,
         EXISTS (SELECT 1 FROM workbook_sheets s WHERE s.upload_id = r.upload_id AND s.sheet_name = r.sheet_name) AS has_sheet,
         EXISTS (SELECT 1 FROM workbook_sheets s WHERE s.upload_id = r.upload_id
                 AND lower(trim(s.sheet_name)) = lower(trim(r.sheet_name))) AS near_sheet,
         EXISTS (SELECT 1 FROM uploads u WHERE lower(u.path) = lower(r.input_path)) AS near_path
  FROM resolved r WHERE manifest_valid)
SELECT manifest_id, entry_no,
       CASE WHEN upload_id IS NULL THEN 'no_file' WHEN n_sheets = 0 THEN 'no_sheets' ELSE 'no_sheet' END AS problem,
       upload_id IS NULL AND near_path AS near_path,
       upload_id IS NOT NULL AND n_sheets > 0 AND NOT has_sheet AND near_sheet AS near_sheet
FROM checked WHERE upload_id IS NULL OR n_sheets = 0 OR NOT has_sheet
"""
