"""Nearest places against comparing every pair."""

import math
import random

import pytest

from sheetlake.plans.nearest import nearest_places


@pytest.mark.parametrize("spread", [1, 40, 10_000])
def test_nearest_of_all_pairs(spark, spread):
    rng = random.Random(spread)
    # A crowded town, a wide country, and places far away from everything.
    near = [(rng.gauss(0, spread), rng.gauss(0, 5)) for _ in range(300)] + [(float(rng.randrange(20)), float(rng.randrange(20))) for _ in range(300)]
    targets = [(rng.randrange(5), i, f"T{i}", *p) for i, p in enumerate(near + near[:50])]
    points = [(rng.uniform(-3, 3) * spread, rng.uniform(-20, 20)) for _ in range(500)] + near[250:350] + [(1e7, -1e7), (0.5, 0.5), (0.5, 0.5)]
    got = nearest_places(
        spark.createDataFrame(points, "x double, y double"),
        spark.createDataFrame(targets, "upload_id long, row_index int, asset_id string, x double, y double"), tile_places=16,
    )
    want = {p: min((math.sqrt((p[0] - x) * (p[0] - x) + (p[1] - y) * (p[1] - y)), *t) for *t, x, y in targets) for p in points}
    assert sorted(map(tuple, got.collect())) == sorted((*p, *w) for p, w in want.items())


def test_without_targets_there_are_no_rows(spark):
    none = spark.createDataFrame([], "upload_id long, row_index int, asset_id string, x double, y double")
    assert nearest_places(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), none).isEmpty()
