"""The stream lander stopped at bad moments: outcomes stay those of one undisturbed batch run."""

import os

import pytest

from sheetlake.plans import landing
from sheetlake.session import scratch_dir
from sheetlake.streaming import manifests
from tests.conftest import tables_dir


def test_a_stop_after_landing_changes_no_outcome(spark, monkeypatch):
    root, work = tables_dir("sf0.001"), scratch_dir(spark, "test-stream")
    entries = spark.read.parquet(f"{root}/manifest_entries.parquet")
    entries.coalesce(1).write.parquet(f"{work}/source")
    lander = manifests.ManifestStreamLander(spark, root, f"{work}/state", landing_base=f"{work}/landing")
    land, runs = manifests.run_landing, []

    def stopped(*args, **options):
        runs.append(land(*args, **options))
        raise RuntimeError("stopped before the outcomes were recorded")

    monkeypatch.setattr(manifests, "run_landing", stopped)
    with pytest.raises(Exception, match="stopped before"):
        lander.run_available(f"{work}/source", f"{work}/checkpoint")
    monkeypatch.setattr(manifests, "run_landing", land)

    def written() -> dict:
        return {path: os.stat(path.removeprefix("file:")).st_mtime_ns for path in runs[0].targets.values()}

    before = written()
    lander.run_available(f"{work}/source", f"{work}/checkpoint")
    lander.flush()
    assert written() == before and before
    got = lander.outcomes()
    want = landing.ingest_manifests(spark, root).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_unreadable_state_is_an_error(spark):
    work = scratch_dir(spark, "test-state")
    lander = manifests.ManifestStreamLander(spark, tables_dir("sf0.001"), work)
    assert lander.outcomes().count() == 0
    # A file made up for this test that is no Parquet file.
    folder = f"{lander.outcomes_dir}/batch_id=0".removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "wb") as f:
        f.write(b"cut off")
    with pytest.raises(Exception):
        lander.outcomes().collect()
