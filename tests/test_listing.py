"""Listings of landing roots."""

import os

from sheetlake.session import scratch_dir
from sheetlake.sources import listing


def test_a_root_lists_the_same_without_asking_the_jvm_for_each_file(spark, monkeypatch):
    base = scratch_dir(spark, "test-listing").removeprefix("file:")
    # Names made up for this test: odd characters, an interrupted write, a checksum file.
    for name in ("a b%20#c/part-0.parquet", "a b%20#c/.part-0.parquet.crc", "T/_temporary/0/part-1", "_x/_SUCCESS"):
        os.makedirs(os.path.dirname(f"{base}//r é/{name}"), exist_ok=True)
        with open(f"{base}/r é/{name}", "w") as f:
            f.write(name)
    roots = {"lake://r": f"{base}//r é/", "lake://none": f"{base}/none"}
    quick = listing.quick_listing
    monkeypatch.setattr(listing, "quick_listing", lambda folder: None)
    slow = listing.list_landing_roots(spark, roots).drop("modified_at").collect()
    calls = []
    monkeypatch.setattr(listing, "quick_listing", lambda folder: calls.append(quick(folder)) or calls[-1])
    assert sorted(listing.list_landing_roots(spark, roots).drop("modified_at").collect()) == sorted(slow)
    assert len(slow) == 3 and [len(files) for files in calls] == [3, 0]
