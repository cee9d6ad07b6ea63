"""Continuous landing: manifests are landed as their entries stream in.

Entries arrive in submission order, and one manifest's entries may span micro-batches, so a
manifest is decided only once an entry of a later-submitted manifest has arrived (or when
the stream is drained and the caller flushes).  Each micro-batch:

1. appends its entries to a durable pending table (``entries/batch_id=<n>``, replaced whole
   if the batch is replayed);
2. lands every complete, not yet decided manifest with the batch landing run, the landing
   state being the inventory plus a listing of the folders this stream already wrote;
3. records the outcomes (``outcomes/batch_id=<n>``).

Outcomes of a replayed batch replace their own folder, and manifests already decided are
never landed again, so restarts neither report an entry twice nor rewrite a folder.  A batch that
was stopped while landing goes on with the decisions it had made (``runs/<n>``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlake.plans.landing import physical_root, run_landing
from sheetlake.sources.listing import list_landing_roots
from sheetlake.sources.tables import Tables

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("entry_no", T.IntegerType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("header_row_index", T.IntegerType()),
        T.StructField("data_start_row_index", T.IntegerType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

ENTRY_SCHEMA_TEXT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENTRY_SCHEMA)
OUTCOME_SCHEMA = "manifest_id bigint, entry_no int, folder string, status string, n_rows bigint"
#: Batch numbers of flushes start here, above those of the stream.
FLUSHES = 1_000_000_000


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with each row's batch_id, empty if nothing has been written there yet."""
    schema += ", batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ManifestStreamLander:
    """Lands manifests from a stream of entries; state lives below ``work_dir``."""

    def __init__(self, spark: SparkSession, tables_root: str, work_dir: str, landing_base: str | None = None):
        self.spark = spark
        self.tables_root = tables_root
        self.work_dir = work_dir.rstrip("/")
        self.landing_base = landing_base

    @property
    def entries_dir(self) -> str:
        return f"{self.work_dir}/entries"

    @property
    def outcomes_dir(self) -> str:
        return f"{self.work_dir}/outcomes"

    def outcomes(self) -> DataFrame:
        df = _read_or_empty(self.spark, self.outcomes_dir, OUTCOME_SCHEMA)
        return df.select("manifest_id", "entry_no", "folder", "status", "n_rows")

    def _decide(self, batch_id: int, drained: bool) -> None:
        spark = self.spark
        entries = _read_or_empty(spark, self.entries_dir, ENTRY_SCHEMA_TEXT).select(*ENTRY_SCHEMA.fieldNames())
        decided = self.outcomes().select("manifest_id").distinct()
        open_entries = entries.join(decided, "manifest_id", "left_anti")
        if not drained:
            latest = entries.agg(F.max("submitted_at")).first()[0]
            if latest is None:
                return
            open_entries = open_entries.where(F.col("submitted_at") < F.lit(latest))
        if open_entries.limit(1).count() == 0:
            return
        t = Tables(spark, self.tables_root)
        t.manifest_entries = open_entries
        roots = [r[0] for r in entries.select(F.regexp_replace("output_path", "/$", "")).distinct().collect() if r[0]]
        listing = list_landing_roots(spark, {r: physical_root(r, self.landing_base) for r in roots})
        state = t.landed_objects.select("output_path", "object_key", "size_bytes", "modified_at").unionByName(listing)
        run = run_landing(spark, t, landed=state, landing_base=self.landing_base, resume_dir=f"{self.work_dir}/runs/{batch_id}")
        run.report.select("manifest_id", "entry_no", "folder", "status", "n_rows").write.mode("overwrite").parquet(f"{self.outcomes_dir}/batch_id={batch_id}")

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.entries_dir}/batch_id={batch_id}")
        self._decide(batch_id, drained=False)

    def run_available(self, source_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
        """Process all entry files that have arrived, then stop (resumable from the checkpoint)."""
        stream = self.spark.readStream.schema(ENTRY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
        query = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def flush(self) -> None:
        """Decide the manifests still open once the stream is drained.

        A flush that was stopped must be repeated before more entries are streamed."""
        last = _read_or_empty(self.spark, self.entries_dir, ENTRY_SCHEMA_TEXT).agg(F.max("batch_id")).first()[0]
        if last is not None:
            self._decide(batch_id=FLUSHES + last, drained=True)


def _stream_outcomes_sql() -> str:
    from sheetlake.plans.statements import OUTCOMES_CTE

    return OUTCOMES_CTE + """
SELECT manifest_id, entry_no, folder, status, CASE WHEN status = 'written' THEN n_data_rows END AS n_rows
FROM outcomes
"""


# Once drained, every entry's outcome equals the batch landing run's (SQL, DuckDB dialect).
STREAM_OUTCOMES_SQL = _stream_outcomes_sql()
