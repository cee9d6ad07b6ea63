"""Many landed tables from one job, whatever columns each of them has.

Spark's own writer has one list of columns per job, so tables with many different headers would need
as many jobs.  Here Spark deals the rows out by table and sorts them, and each task streams its tables
to Parquet files one after the other.  A task that is run again writes to folders of its own, and only
the folders it reports count.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from sheetlake.functions.naming import LINEAGE_COLUMNS

#: Bytes of cells that a task holds before it writes them as a row group.
ROW_GROUP_BYTES = 64 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named the way Spark names it, with its scheme."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def can_write(uri: str) -> bool:
    """Whether Arrow can write to the folder ``uri``, which is made for that; Spark knows more file systems."""
    try:
        system, path = open_folder(uri)
        system.create_dir(path, recursive=True)
        return True
    except (pa.ArrowException, OSError):
        return False


def _table_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Cut batches where the next table begins: its ``land_id`` and ``columns_no``, and some of its rows."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column("land_id")), 0
        for land_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield (land_id, batch.column("columns_no")[start].as_py()), batch.slice(start, end - start)
            start = end


def _file_pieces(rows: Iterable[pa.RecordBatch], rows_per_file: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut a table's rows where its next file begins; each piece comes with the number of its file."""
    done = 0
    for batch in rows:
        while batch.num_rows:
            number, before = divmod(done, rows_per_file)
            piece = batch.slice(0, min(batch.num_rows, rows_per_file - before))
            yield number, piece
            done += piece.num_rows
            batch = batch.slice(piece.num_rows)


def write_table(folder: str, names: list[str], rows: Iterable[pa.RecordBatch], rows_per_file: int | None = None) -> None:
    """Write ``rows`` (values, from_file, from_sheet) as one landed table with the header columns ``names``.

    The summary files ``_metadata`` and ``_common_metadata`` are written beside the data files.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    texts, time = [*names, *LINEAGE_COLUMNS[:2]], pa.timestamp("us", tz="UTC")
    schema = pa.schema([*[(name, pa.string()) for name in texts], (LINEAGE_COLUMNS[2], time)])
    loaded_at = pa.scalar(dt.datetime.now(dt.timezone.utc), time)

    def columns(piece: pa.RecordBatch) -> pa.RecordBatch:
        values = [pc.list_element(piece.column("values"), i) for i in range(len(names))]
        lineage = [piece.column("from_file"), piece.column("from_sheet"), pa.repeat(loaded_at, piece.num_rows)]
        return pa.RecordBatch.from_arrays([*values, *lineage], schema.names).cast(schema)

    footers: list[pq.FileMetaData] = []
    for number, pieces in groupby(_file_pieces(rows, rows_per_file or sys.maxsize), key=itemgetter(0)):
        name = f"part-{number:05d}-{uuid.uuid4().hex}.snappy.parquet"
        with pq.ParquetWriter(f"{path}/{name}", schema, filesystem=system, compression="snappy", store_schema=False, metadata_collector=footers) as writer:
            held: list[pa.RecordBatch] = []
            for _, piece in pieces:
                held.append(columns(piece))
                if sum(batch.nbytes for batch in held) >= ROW_GROUP_BYTES:
                    writer.write_table(pa.Table.from_batches(held))
                    held = []
            if held:
                writer.write_table(pa.Table.from_batches(held))
        footers[-1].set_file_path(name)
    pq.write_metadata(schema, f"{path}/_common_metadata", filesystem=system, store_schema=False)
    summary = footers[0]
    for footer in footers[1:]:
        summary.append_row_groups(footer)
    with system.open_output_stream(f"{path}/_metadata") as sink:
        summary.write_metadata_file(sink)


def write_all_tables(rows: DataFrame, columns: list[list[str]], path: str, n_tasks: int, rows_per_file: int | None = None) -> DataFrame:
    """Write every table in ``rows`` to a folder of its own below ``path``; returns ``land_id, folder, error``.

    ``rows`` has ``land_id, row_index, values, from_file, from_sheet, columns_no``, the last being the place of the
    table's header columns in ``columns``.  A table keeps its row order and is one file, or files of
    ``rows_per_file`` rows.  One that can't be written has an ``error`` and doesn't stop the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = uuid.uuid4().hex
        for (land_id, number), pieces in groupby(_table_pieces(batches), key=itemgetter(0)):
            folder, error = f"{path}/{attempt}/{land_id}", None
            try:
                write_table(folder, columns[number], (piece for _, piece in pieces), rows_per_file)
            except (pa.ArrowException, OSError) as exc:
                error = f"{type(exc).__name__}: {(str(exc).splitlines() or [''])[0][:300]}"
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (land_id, folder, error)], ["land_id", "folder", "error"])

    dealt = rows.repartition(n_tasks, "land_id").sortWithinPartitions("land_id", "row_index")
    return dealt.mapInArrow(run, "land_id string, folder string, error string")
