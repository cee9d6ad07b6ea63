"""Streaming views of the upload notification feed.

The feed arrives as files in a folder (one or more per delivery).  Each job reads it with
the file source, keeps its state in a checkpoint folder and writes a Parquet file sink, whose
commit log makes output exactly-once across stops and restarts.  ``run_available`` processes
whatever has arrived and stops, so a job can be scheduled like a batch run and resume later.
Hourly counts use ``HourlyUploadCounter``, whose lateness rule follows feed order exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("uploader", T.StringType()),
        T.StructField("date_system", T.IntegerType()),
    ]
)

def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType = UPLOAD_SCHEMA, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``source_dir``, in name order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def dedupe_uploads(stream: DataFrame) -> DataFrame:
    """Exactly one event per upload_id: the first arrival; the seen ids live in the checkpoint."""
    return stream.dropDuplicates(["upload_id"]).select("upload_id", "path", "version", "uploaded_at", "received_at")


def sheets_of_new_uploads(stream: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sheets each newly notified upload offers: a stream-static join after deduplication."""
    uploads = stream.dropDuplicates(["upload_id"]).select("upload_id", "path", "version")
    return uploads.join(sheets.select("upload_id", "sheet_pos", "sheet_name", "state"), "upload_id")


def run_available(df: DataFrame, sink_dir: str, checkpoint_dir: str, mode: str = "append") -> None:
    """Process everything that has arrived into a Parquet sink, then stop (resumable)."""
    query = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Final results once the feed is drained, stated in SQL (DuckDB dialect) over the feed table.
UPLOAD_DEDUPE_SQL = """
SELECT DISTINCT upload_id, path, version, uploaded_at, received_at FROM workbook_uploads
"""

NEW_WORKBOOK_SHEETS_SQL = """
SELECT DISTINCT u.upload_id, u.path, u.version, s.sheet_pos, s.sheet_name, s.state
FROM workbook_uploads u JOIN workbook_sheets s USING (upload_id)
"""


class HourlyUploadCounter:
    """Distinct uploads per UTC hour of upload time, with an exact row-order lateness rule.

    A notification is dropped when its upload time is more than ``lateness`` before the
    largest upload time of all notifications before it in the feed.  Event-time watermarks
    advance only between micro-batches, so this operator works the rule out itself, per
    micro-batch (``foreachBatch``):

    * feed order is (file modification time, file name, row within the file), read from the
      file source's ``_metadata`` column;
    * the largest earlier upload time of a row is the larger of the maximum carried from
      earlier batches, the maxima of earlier files of this batch (one value per file), and a
      running maximum within its own file (a window partitioned by file);
    * accepted (hour, upload) pairs join the open windows of the state; windows that end at or
      before the current maximum minus ``lateness`` can receive nothing more, so their counts
      are final and their state is dropped.

    State lives below ``work_dir`` in one folder per micro-batch, written before its
    ``max`` marker, so a replayed batch rewrites its own folder and the result does not
    depend on batch sizes or restarts.
    """

    def __init__(self, spark: SparkSession, work_dir: str, lateness_seconds: int = 4 * 86400):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.lateness_us = lateness_seconds * 1_000_000

    def _committed(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.work_dir)
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        out = []
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "max/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _state(self, before: int):
        done = [b for b in self._committed() if b < before]
        if not done:
            return None, self.spark.createDataFrame([], "window_start timestamp, upload_id bigint")
        last = f"{self.work_dir}/batch_id={done[-1]}"
        top = self.spark.read.parquet(f"{last}/max").first()["max_us"]
        return top, self.spark.read.parquet(f"{last}/open")

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        from sheetlake.functions.text import utc_hour_start

        spark = self.spark
        carried, open_prev = self._state(batch_id)
        rows = batch.select(
            "upload_id", "uploaded_at", F.unix_micros("uploaded_at").alias("us"),
            F.col("_metadata.file_modification_time").alias("f_time"), F.col("_metadata.file_name").alias("f_name"),
            F.col("_metadata.row_index").alias("f_row"),
        )
        per_file = sorted(rows.groupBy("f_time", "f_name").agg(F.max("us").alias("m")).collect(), key=lambda r: (r["f_time"], r["f_name"]))
        before, running = [], carried
        for r in per_file:
            before.append((r["f_name"], running))
            if r["m"] is not None:
                running = r["m"] if running is None else max(running, r["m"])
        if not per_file:
            return
        earlier = spark.createDataFrame(before, "f_name string, earlier_us bigint")
        in_file = F.max("us").over(Window.partitionBy("f_name").orderBy("f_row").rowsBetween(Window.unboundedPreceding, -1))
        judged = rows.join(F.broadcast(earlier), "f_name").withColumn("prev_us", F.greatest(F.col("earlier_us"), in_file))
        accepted = judged.where(F.col("prev_us").isNull() | (F.col("us") >= F.col("prev_us") - F.lit(self.lateness_us)))
        pairs = accepted.select(utc_hour_start(F.col("uploaded_at")).alias("window_start"), "upload_id")
        open_all = open_prev.unionByName(pairs).distinct()
        out = f"{self.work_dir}/batch_id={batch_id}"
        window_end_us = F.unix_micros("window_start") + F.lit(3_600_000_000)
        bound = (running - self.lateness_us) if running is not None else None
        closed = window_end_us <= F.lit(bound) if bound is not None else F.lit(False)
        open_all.where(closed).groupBy("window_start").agg(F.count(F.lit(1)).alias("n_uploads")).write.mode("overwrite").parquet(f"{out}/final")
        open_all.where(~closed).write.mode("overwrite").parquet(f"{out}/open")
        spark.createDataFrame([(running,)], "max_us bigint").write.mode("overwrite").parquet(f"{out}/max")

    def run_available(self, source_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
        """Process every file that has arrived, then stop (resumable from the checkpoint)."""
        stream = read_stream(self.spark, source_dir, files_per_batch=files_per_batch).select(
            "upload_id", "uploaded_at", "_metadata"
        )
        query = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def counts(self) -> DataFrame:
        """Counts of closed windows from every batch plus those of the windows still open."""
        done = self._committed()
        schema = "window_start timestamp, n_uploads bigint"
        if not done:
            return self.spark.createDataFrame([], schema)
        finals = [self.spark.read.parquet(f"{self.work_dir}/batch_id={b}/final") for b in done]
        out = finals[0]
        for f in finals[1:]:
            out = out.unionByName(f)
        still = self.spark.read.parquet(f"{self.work_dir}/batch_id={done[-1]}/open").groupBy("window_start").agg(
            F.count(F.lit(1)).alias("n_uploads")
        )
        return out.unionByName(still).select("window_start", F.col("n_uploads").cast("long"))
