"""SQL statements (DuckDB dialect) of the landing rules, shared by the checks of several jobs.

They restate, independently of the Spark plans, how entries resolve to workbooks, where
headers and data rows are, how wide a sheet is, what each entry's outcome is, and how
header cells become unique column names.
"""

from sheetlake.plans.current import sql_clean, sql_render, sql_unique_names
from sheetlake.plans.manifests import _ENTRIES_SQL, _LANDED_FOLDERS_SQL, _RESOLVED_SQL

OUTCOMES_CTE = "WITH " + _LANDED_FOLDERS_SQL + "," + _ENTRIES_SQL + "," + _RESOLVED_SQL + """,
catalog AS (
  SELECT upload_id, sheet_name,
         max(CASE WHEN dimension IS NULL OR upper(regexp_extract(dimension, '([A-Za-z]+)[0-9]*$', 1)) = '' THEN NULL ELSE
             list_reduce(list_transform(string_split(upper(regexp_extract(dimension, '([A-Za-z]+)[0-9]*$', 1)), ''),
                                        lambda ch: ascii(ch) - 64), lambda a, b: a * 26 + b) END) AS declared
  FROM workbook_sheets GROUP BY 1, 2),
readable AS (
  SELECT r.*, c.declared FROM resolved r JOIN catalog c USING (upload_id, sheet_name) WHERE r.manifest_valid),
header AS (
  SELECT d.manifest_id, d.entry_no, arg_min(s.row_index, s.row_index) AS header_row, arg_min(len(s.cells), s.row_index) AS n_header
  FROM readable d JOIN sheet_rows s ON s.upload_id = d.upload_id AND s.sheet_name = d.sheet_name AND s.row_index >= d.header_row_index
  GROUP BY 1, 2),
shaped AS (
  SELECT d.*, h.header_row, greatest(h.n_header, coalesce(d.declared, 0)) AS width
  FROM readable d JOIN header h USING (manifest_id, entry_no)),
checks AS (
  SELECT d.manifest_id, d.entry_no, count(*) AS n_data_rows,
         bool_or(len(list_filter(s.cells[d.width + 1:], lambda x: x IS NOT NULL)) > 0) AS ragged
  FROM shaped d JOIN sheet_rows s ON s.upload_id = d.upload_id AND s.sheet_name = d.sheet_name
   AND s.row_index > d.header_row AND s.row_index >= d.data_start_row_index
  GROUP BY 1, 2),
own AS (
  SELECT r.manifest_id, r.entry_no, r.root, r.folder, r.input_path, r.sheet_name, r.upload_id, r.version,
         r.submitted_at, c.n_data_rows,
         CASE WHEN NOT r.manifest_valid THEN 'invalid'
              WHEN r.upload_id IS NULL THEN 'failed'
              WHEN NOT EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.upload_id = r.upload_id AND w.sheet_name = r.sheet_name) THEN 'failed'
              WHEN sh.header_row IS NULL OR c.n_data_rows IS NULL THEN 'too_short'
              WHEN c.ragged THEN 'failed'
              ELSE 'written' END AS own_status,
         CASE WHEN NOT r.manifest_valid THEN 'manifest lacks a required key'
              WHEN r.upload_id IS NULL THEN 'no upload of input_path by submitted_at'
              WHEN NOT EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.upload_id = r.upload_id AND w.sheet_name = r.sheet_name) THEN 'no sheet of that name in the workbook'
              WHEN sh.header_row IS NULL THEN 'no header row'
              WHEN c.n_data_rows IS NULL THEN 'no data row'
              WHEN c.ragged THEN 'a data row holds a value beyond the header width' END AS own_error
  FROM resolved r
  LEFT JOIN shaped sh USING (manifest_id, entry_no)
  LEFT JOIN checks c USING (manifest_id, entry_no)),
ordered AS (
  SELECT *,
         min(CASE WHEN own_status = 'written' THEN (submitted_at, manifest_id, entry_no) END)
           OVER (PARTITION BY root, folder) AS first_written,
         max(CASE WHEN own_status = 'written' THEN (submitted_at, manifest_id, entry_no) END)
           OVER (PARTITION BY root, folder) AS last_written
  FROM own),
outcomes AS (
  SELECT o.*,
         CASE WHEN o.own_status <> 'invalid' AND (
                   EXISTS (SELECT 1 FROM landed_folders l WHERE l.landed AND l.output_path = o.root AND l.folder = o.folder)
                   OR (submitted_at, manifest_id, entry_no) > o.first_written)
              THEN 'skipped' ELSE o.own_status END AS status
  FROM ordered o)
"""


def header_cells_cte() -> str:
    """Outcome CTEs plus ``positions``/``cleaned`` header cells of every readable entry and
    their unique names (``deduped``)."""
    raw = sql_render("s.cells[g.position]", "s.kinds[g.position]", "h.date_system")
    return OUTCOMES_CTE + """,
positions AS (
  SELECT h.manifest_id, h.entry_no, g.position, """ + raw + """ AS raw_name
  FROM shaped h JOIN sheet_rows s ON s.upload_id = h.upload_id AND s.sheet_name = h.sheet_name AND s.row_index = h.header_row,
       LATERAL (SELECT unnest(range(1, h.width + 1)) AS position) g),
cleaned AS (SELECT *, """ + sql_clean("raw_name") + """ AS name FROM positions),
""" + sql_unique_names("cleaned", "manifest_id, entry_no")


