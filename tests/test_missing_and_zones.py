"""Rows without a header or a planned batch fail, and ages don't depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from snapmart.operators.quality import check_freshness
from snapmart.sources import exports

HEADER = "file_name string, columns array<struct<fieldName:string,dataTypeName:string>>"
CELLS = [str(i) for i in range(9)]


def test_rows_without_header_or_batch_fail(spark):
    headers = spark.createDataFrame([("a.json", [("make", "text")])], HEADER)
    rows = spark.createDataFrame([("a.json", 0, CELLS), ("b.json", 0, CELLS)], "file_name string, row_index long, cells array<string>")
    with pytest.raises(Exception, match="without a header: b.json"):
        exports.decode_rows(headers, rows).collect()
    plan = exports.batch_plan(spark, {"b.json": ("id", datetime(2024, 1, 1))})
    first = rows.where("file_name = 'a.json'")
    assert exports.decode_rows(headers, first).count() == 1
    with pytest.raises(Exception, match="without a planned load time: a.json"):
        exports.land_exports(headers, first, plan).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_age_limit_is_exact_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        loaded = spark.sql("select timestamp_ntz'2024-02-20 12:00:00' as t")  # the clocks change within the 30 days
        for late, status in ((0, "pass"), (1, "fail")):
            as_of = datetime(2024, 2, 20, 12) + timedelta(days=30, seconds=late)
            row = check_freshness(loaded, "t", as_of).first()
            assert (row.age_seconds, row.status) == (30 * 86_400 + late, status)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
