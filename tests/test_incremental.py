"""Incremental bronze and silver loads equal full builds, whatever the cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapmart import jobs
from snapmart.plans import incremental
from snapmart.plans import registrations as reg
from tests.helpers import spark_bag


@pytest.mark.parametrize("cut_place", [0, 1, 4, 9])
def test_bronze_incremental_equals_full_build(spark, small_dir, cut_place):
    full = jobs.build_bronze(spark, small_dir)
    got = jobs.bronze_incremental_load(spark, small_dir, cut_place=cut_place)
    assert got.columns == list(reg.BRONZE_COLUMNS)
    assert spark_bag(got) == spark_bag(full)


def test_bronze_rerun_without_new_batches_changes_nothing(spark, odd_dir):
    full = jobs.build_bronze(spark, odd_dir)
    again = incremental.bronze_increment(full, jobs.landing(spark, odd_dir))
    assert spark_bag(again) == spark_bag(full)


def test_bronze_skips_batches_not_newer_than_target(spark, small_dir):
    rows = jobs.landing(spark, small_dir)
    newest = rows.agg(F.max(reg.LOADED_AT)).first()[0]
    target = reg.bronze(rows.where(F.col(reg.LOADED_AT) == newest))
    out = incremental.bronze_increment(target, rows)
    assert spark_bag(out) == spark_bag(target)


@pytest.mark.parametrize("cut_place", [0, 3, 9])
def test_silver_incremental_equals_full_build(spark, small_dir, cut_place):
    full = jobs.build_silver(spark, small_dir)
    got = jobs.silver_incremental_refresh(spark, small_dir, cut_place=cut_place)
    assert got.columns == list(reg.SILVER_COLUMNS)
    assert spark_bag(got) == spark_bag(full)


def test_silver_refresh_on_odd_rows(spark, odd_dir):
    full = jobs.build_silver(spark, odd_dir)
    assert spark_bag(jobs.silver_incremental_refresh(spark, odd_dir, cut_place=2)) == spark_bag(full)


def test_refresh_warehouse_stops_after_failing_layer(spark, small_dir):
    out = jobs.refresh_warehouse(spark, small_dir).collect()
    by_check = {(r.table_name, r.check_name, r.column_names): r for r in out}
    fresh = by_check[("ev_raw_data", "freshness", "el_loaded_timestamp")]
    assert fresh.failures in (0, 1)
    tables = {r.table_name for r in out}
    bronze_dupes = by_check[("bronze_ev_data", "unique_combination", "dol_vehicle_id,el_batch_id")]
    if bronze_dupes.failures > 0:
        assert tables == {"ev_raw_data", "bronze_ev_data"}
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in out)
