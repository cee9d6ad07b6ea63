"""Results must not depend on the session time zone: instants are rendered and bucketed in UTC."""

import pytest

from sheetlake.plans import sheets, uploads
from tests.conftest import tables_dir


@pytest.mark.parametrize(
    "fn", [uploads.stringify_uploads, uploads.daily_upload_volume, sheets.render_cells_report], ids=lambda f: f.__name__
)
def test_same_result_in_another_session_zone(spark, fn):
    root = tables_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(map(tuple, fn(spark, root).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        other = sorted(map(tuple, fn(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
