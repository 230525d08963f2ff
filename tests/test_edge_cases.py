"""Hand-written edge cases for the column helpers, the version ranking, the checks and the plans.

All rows here are made up for the tests; values are chosen to hit the awkward
cases (NULLs, empty and blank text, over-long text, padded integers, exact
decimals, repeated keys).
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapmart import jobs
from snapmart.functions.columns import (
    NULL_KEY_SENTINEL,
    bounded_text,
    default_if_empty,
    parse_point,
    recode,
    strict_integer,
    surrogate_key,
)
from snapmart.operators.quality import Rule, check_freshness, quality_report
from snapmart.operators.snapshots import latest_per_key, snapshot_diff
from snapmart.plans import registrations as reg


def test_bounded_text_cuts_by_characters(spark):
    df = spark.createDataFrame([("WASH",), ("Séattle-Tacoma",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(bounded_text("s", 2)).collect()]
    assert got == ["WA", "Sé", None, ""]


def test_strict_integer_trims_spaces_and_rejects_other_text(spark):
    ok = spark.createDataFrame([(" 2021 ",), ("0042",), (None,)], "s string")
    assert [r[0] for r in ok.select(strict_integer("s")).collect()] == [2021, 42, None]
    for bad in ["", "12.5", "abc"]:
        df = spark.createDataFrame([(bad,)], "s string")
        with pytest.raises(PySparkException):
            df.select(strict_integer("s")).collect()


def test_surrogate_key_matches_md5_of_dashed_text_with_null_sentinel(spark):
    df = spark.createDataFrame([(123, "b-1"), (None, "b-1"), (7, None)], "v bigint, b string")
    got = [r[0] for r in df.select(surrogate_key("v", "b")).collect()]
    texts = ["123-b-1", f"{NULL_KEY_SENTINEL}-b-1", f"7-{NULL_KEY_SENTINEL}"]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]


def test_default_if_empty_only_replaces_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("King",)], "s string")
    got = [r[0] for r in df.select(default_if_empty("s", "Unknown")).collect()]
    assert got == ["Unknown", "Unknown", " ", "King"]


def test_recode_is_exact_and_defaults_everything_else(spark):
    df = spark.createDataFrame(
        [("Clean Alternative Fuel Vehicle Eligible",), ("clean alternative fuel vehicle eligible",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(recode("s", reg.ELIGIBILITY, "Unknown")).collect()]
    assert got == ["Eligible", "Unknown", "Unknown"]


def test_parse_point_keeps_exact_decimals(spark):
    df = spark.createDataFrame([("POINT (-122.12345678901234 47.61)",), (None,)], "s string")
    got = [tuple(r[0]) for r in df.select(parse_point("s")).collect()]
    assert got[0] == (Decimal("-122.123456789012"), Decimal("47.610000000000"))
    assert got[1] == (None, None)


def test_parse_point_rejects_unparseable_text(spark):
    df = spark.createDataFrame([("POINT(-122.1 47.6)",)], "s string")
    with pytest.raises(PySparkException):
        df.select(parse_point("s")).collect()


def test_latest_version_puts_missing_update_time_first(spark):
    rows = [
        (1, 100, datetime(2025, 1, 1), "dated"),
        (1, None, datetime(2024, 1, 1), "undated"),
        (2, 100, datetime(2025, 1, 1), "older load"),
        (2, 100, datetime(2025, 2, 1), "newer load"),
        (None, 5, datetime(2025, 1, 1), "null id a"),
        (None, 9, datetime(2025, 1, 1), "null id b"),
    ]
    df = spark.createDataFrame(rows, "id bigint, updated bigint, loaded timestamp_ntz, tag string")
    got = {r.id: r.tag for r in latest_per_key(df, ["id"], ["updated", "loaded"]).collect()}
    assert got == {1: "undated", 2: "newer load", None: "null id b"}


def test_snapshot_diff_ignores_repeats(spark):
    prev = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    cur = spark.createDataFrame([(2,), (3,), (3,)], "id bigint")
    got = {r.id: r.status for r in snapshot_diff(prev, cur, ["id"]).collect()}
    assert got == {1: "removed", 2: "retained", 3: "added"}


def test_each_check_kind_counts_what_it_should(spark):
    child = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (2, None, "y"), (3, "b", None), (None, "c", "zz"), (None, "c", "zz")],
        "k bigint, v string, t string",
    )
    parent = spark.createDataFrame([("x",), ("y",)], "t string")
    rules = [
        Rule("child", "not_null", ("v",)),
        Rule("child", "unique", ("k",)),
        Rule("child", "unique_combination", ("k", "v")),
        Rule("child", "accepted_values", ("t",), values=("x", "y")),
        Rule("child", "relationships", ("t",), parent="parent", parent_key="t"),
    ]
    got = {r.check_name: (r.failures, r.status) for r in quality_report({"child": child, "parent": parent}, rules).collect()}
    assert got == {
        "not_null": (1, "fail"),
        "unique": (1, "fail"),
        "unique_combination": (2, "fail"),
        "accepted_values": (1, "fail"),
        "relationships": (2, "fail"),
    }


def test_freshness_limit_is_exact_and_empty_fails(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 1, 0, 0, 0),)], "ts timestamp_ntz")
    on_limit = check_freshness(df, "ts", datetime(2025, 1, 31, 0, 0, 0)).first()
    past_limit = check_freshness(df, "ts", datetime(2025, 1, 31, 0, 0, 1)).first()
    empty = check_freshness(df.limit(0), "ts", datetime(2025, 1, 31)).first()
    assert (on_limit.status, past_limit.status, empty.status) == ("pass", "fail", "fail")


def _landing_row(vehicle, batch, loaded, **fields):
    record = {"dol_vehicle_id": str(vehicle), "socrata_updated_at": fields.pop("updated", None), **fields}
    return (json.dumps(record), loaded, loaded.date(), "ev_data_20250101_000000.json", batch)


def test_vehicle_whose_older_version_wins_is_not_live(spark):
    rows = [
        _landing_row(1, "b1", datetime(2025, 1, 1), updated=200, county="King"),
        _landing_row(1, "b2", datetime(2025, 2, 1), updated=100, county="Pierce"),
        _landing_row(2, "b2", datetime(2025, 2, 1), updated=150, county=""),
    ]
    landing = spark.createDataFrame(rows, reg.LANDING_SCHEMA)
    current = reg.current(reg.silver(reg.bronze(landing))).collect()
    assert [(r.dol_vehicle_id, r.county) for r in current] == [(2, "Unknown")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_limit_windows_early(spark, small_dir):
    silver_plan = _plan(jobs._silver(spark, small_dir))
    assert "WindowGroupLimit" in silver_plan
    for name in ["build_bronze", "current_vehicles", "registrations_by_year_and_ev_type", "quality_report_job"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_load_date_filter_prunes_bronze_partitions(spark, small_dir):
    bronze_rows = jobs.build_bronze(spark, small_dir)
    newest = bronze_rows.agg(F.max(reg.LOADED_AT)).first()[0]
    plan = _plan(bronze_rows.where(F.col("el_loaded_date") >= F.lit(newest.date())))
    assert "PartitionFilters: [isnotnull(el_loaded_date" in plan
