"""The nearest transformer of every service point, exactly and without comparing all pairs.

Places are compared, not rows, so copied workbooks and repeated points cost nothing more.  The
transformers' places are cut into tiles of bounded size that lie close together: ranges of x, each
cut along y.  Only the tiles' bounds are sent to all tasks, one row for ``TILE_PLACES`` places.

1. Each point is compared with the places of one tile near it, which bounds its distance.
2. It is then compared with every other tile that comes within that distance.

Points travel to a tile in packets of bounded size, so a tile in a busy town is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.current import CURRENT_KEY_CTE, CurrentSheets, asset_rows, sql_position
from sheetlake.session import written_once
from sheetlake.sources.tables import Tables

POINT_SHEET, TRANSFORMER_SHEET = "AST_SERVICE_POINT", "AST_DIST_TRANSFORMER"
X_NAMES, Y_NAMES = ("x", "x_coord", "easting"), ("y", "y_coord", "northing")
#: Places in a tile at most, a power of two, and points in a packet at most.
TILE_PLACES, PACKET_POINTS = 1024, 1024
#: Tiles near a packet among which each of its points chooses the first to be compared with.
FIRST_CHOICE = 16
_TARGET = ["upload_id", "row_index", "asset_id"]
_PACKETS = "tile long, px array<double>, py array<double>"
_FOUND = "x double, y double, tile long, distance double, upload_id long, row_index int, asset_id string"


def _coordinate(names: tuple[str, ...]) -> Column:
    """The number in the first column called one of ``names``; null if there is none."""
    positions = F.filter(F.array(*[F.array_position("names", n) for n in names]), lambda p: p > 0)
    at = (F.array_min(positions) - 1).cast("int")
    number = F.get("cells", at).try_cast("double")
    return F.when((F.get("kinds", at) == "n") & (F.abs(number) < float("inf")), number)


def located_assets(sheets: CurrentSheets, sheet_name: str) -> DataFrame:
    """``upload_id, row_index, asset_id, x, y`` of the current assets of one sheet name that have a location."""
    named = F.col("sheet_name") == sheet_name
    assets = asset_rows(sheets.rows.where(named), sheets.headers.where(named))
    placed = assets.select(*_TARGET, _coordinate(X_NAMES).alias("x"), _coordinate(Y_NAMES).alias("y"))
    return placed.where("x is not null and y is not null")


def _laid_out(places: DataFrame, tile_places: int) -> DataFrame:
    """Order places so that every ``tile_places`` neighbouring rows of a partition lie close together."""
    strips = max(1, round((places.count() / tile_places) ** 0.5))
    return places.repartitionByRange(strips, "x").sortWithinPartitions("y", "x")


def _gaps(low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(low - end, start - high), 0.0)


class TileBounds:
    """The bounds of all tiles."""

    def __init__(self, bounds: pd.DataFrame):
        self.tile, self.x0, self.x1, self.y0, self.y1 = (bounds[c].to_numpy() for c in ("tile", "x0", "x1", "y0", "y1"))

    def from_box(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The distance between each tile's bounds and those of the points."""
        return np.hypot(_gaps(self.x0, self.x1, x.min(), x.max()), _gaps(self.y0, self.y1, y.min(), y.max()))

    def from_points(self, x: np.ndarray, y: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        """The distance of each point (row) to the bounds of each of ``tiles`` (column); no place in a tile is nearer."""
        dx = _gaps(self.x0[tiles], self.x1[tiles], x[:, None], x[:, None])
        dy = _gaps(self.y0[tiles], self.y1[tiles], y[:, None], y[:, None])
        return np.sqrt(dx * dx + dy * dy)

    def first(self, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """A tile near each point, as (tile, numbers of points)."""
        centre = self.from_box(np.array([np.median(x)]), np.array([np.median(y)]))
        near = np.argsort(centre, kind="stable")[:FIRST_CHOICE]
        choice = self.from_points(x, y, near).argmin(axis=1)
        for k in np.unique(choice):
            yield int(self.tile[near[k]]), np.flatnonzero(choice == k)

    def within(self, x: np.ndarray, y: np.ndarray, reach: np.ndarray, done: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The tiles that come within each point's ``reach``, other than its tile in ``done``."""
        # The slack covers the rounding of the two ways to take a distance; points are checked exactly.
        for k in np.flatnonzero(self.from_box(x, y) <= reach.max() * (1 + 1e-9)):
            asked = (self.from_points(x, y, np.array([k]))[:, 0] <= reach) & (done != self.tile[k])
            if asked.any():
                yield int(self.tile[k]), np.flatnonzero(asked)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nearest place of a tile for each point of the packets sent to it."""
    for batch in batches:
        for row in batch.itertuples():
            dx, dy = row.px[:, None] - row.tx, row.py[:, None] - row.ty
            distance = np.sqrt(dx * dx + dy * dy)
            # Places are sorted by upload and row, and of equally near ones the first is taken.
            best = distance.argmin(axis=1)
            found = {"x": row.px, "y": row.py, "tile": row.tile, "distance": distance[np.arange(len(best)), best]}
            yield pd.DataFrame(found | {c: getattr(row, c)[best] for c in _TARGET})


def nearest_places(points: DataFrame, targets: DataFrame, tile_places: int = TILE_PLACES) -> DataFrame:
    """For each place (x, y) of ``points``, the nearest of ``targets`` (upload_id, row_index, asset_id, x, y).

    Of equally near targets, the one with the smallest upload_id, then row_index, is taken.  Without
    targets there are no rows.
    """
    first_there = F.min(F.struct(*_TARGET)).alias("first")
    places = written_once(targets.groupBy("x", "y").agg(first_there).select("x", "y", "first.*"), "target-places")
    # The low bits of these numbers count the rows of a partition, so a tile has neighbouring rows of one partition.
    tile = F.shiftright(F.monotonically_increasing_id(), tile_places.bit_length() - 1)
    places = written_once(_laid_out(places, tile_places).withColumn("tile", tile), "target-tiles")
    in_order = F.array_sort(F.collect_list(F.struct(*_TARGET, "x", "y"))).alias("p")
    tiles = places.groupBy("tile").agg(in_order).select("tile", F.col("p.x").alias("tx"), F.col("p.y").alias("ty"), *[f"p.{c}" for c in _TARGET])
    edges = places.groupBy("tile").agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    bounds = points.sparkSession.sparkContext.broadcast(TileBounds(edges.toPandas()))

    def packets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch) if len(bounds.value.tile) else 0, PACKET_POINTS):
                part = batch.iloc[start : start + PACKET_POINTS]
                x, y = part["x"].to_numpy(), part["y"].to_numpy()
                seen = "distance" in part
                sent = bounds.value.within(x, y, part["distance"].to_numpy(), part["tile"].to_numpy()) if seen else bounds.value.first(x, y)
                for number, which in sent:
                    yield pd.DataFrame({"tile": [number], "px": [x[which]], "py": [y[which]]})

    def compared(asked: DataFrame) -> DataFrame:
        return asked.mapInPandas(packets, _PACKETS).join(tiles, "tile").mapInPandas(_compare, _FOUND)

    distinct = written_once(points.select("x", "y").distinct(), "point-places")
    found = written_once(compared(_laid_out(distinct, tile_places)), "nearest-in-tile")
    others = compared(found.select("x", "y", "distance", "tile"))
    best = F.min(F.struct("distance", *_TARGET)).alias("best")
    return found.union(others).groupBy("x", "y").agg(best).select("x", "y", "best.*")


def nearest_transformers(spark: SparkSession, root: str) -> DataFrame:
    """The distribution transformer nearest to each current service point, in whichever workbook."""
    sheets = CurrentSheets(Tables(spark, root))
    points = written_once(located_assets(sheets, POINT_SHEET), "service-points")
    nearest = nearest_places(points, located_assets(sheets, TRANSFORMER_SHEET))
    names = {"upload_id": "transformer_upload_id", "row_index": "transformer_row_index", "asset_id": "transformer_id"}
    return points.join(nearest.withColumnsRenamed(names), ["x", "y"]).select(*_TARGET, *names.values(), "distance")


def _located_sql(sheet_name: str) -> str:
    def number(position: str) -> str:
        return f"CASE WHEN kinds[{position}] = 'n' THEN TRY_CAST(cells[{position}] AS DOUBLE) END"

    return f"""
  SELECT upload_id, row_index, asset_id, {number("xp")} AS x, {number("yp")} AS y
  FROM (SELECT *, {sql_position(*X_NAMES)} AS xp, {sql_position(*Y_NAMES)} AS yp FROM assetrow WHERE sheet_name = '{sheet_name}')
  WHERE x IS NOT NULL AND y IS NOT NULL AND abs(x) < 'inf'::DOUBLE AND abs(y) < 'inf'::DOUBLE"""


NEAREST_TRANSFORMERS_SQL = f"""WITH {CURRENT_KEY_CTE},
points AS ({_located_sql(POINT_SHEET)}),
transformers AS ({_located_sql(TRANSFORMER_SHEET)}),
nearest AS (
  SELECT p.upload_id, p.row_index, p.asset_id,
         min(struct_pack(d := sqrt((p.x - t.x) * (p.x - t.x) + (p.y - t.y) * (p.y - t.y)), u := t.upload_id, r := t.row_index, a := t.asset_id)) AS n
  FROM points p, transformers t GROUP BY 1, 2, 3)
SELECT upload_id, row_index, asset_id, n.u AS transformer_upload_id, n.r AS transformer_row_index, n.a AS transformer_id, n.d AS distance
FROM nearest
"""
