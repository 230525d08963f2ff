"""Streams drain to the same result as the batch builds, across restarts and replays."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from snapmart import jobs
from snapmart.plans import registrations as reg
from snapmart.sources import exports
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming import landing as stream_landing
from snapmart.streaming import silver as stream_silver
from tests.helpers import spark_bag


def _split_landing(spark, tables_dir, folder, seed):
    """Landing rows shuffled into two groups of files: the first arrives before a restart."""
    rows = jobs.landing(spark, tables_dir).withColumn("_r", F.rand(seed))
    first = rows.where(F.col("_r") < 0.5).drop("_r")
    second = rows.where(F.col("_r") >= 0.5).drop("_r")
    return first, second, folder


def _two_runs(spark, tables_dir, scratch, run):
    first, second, src = _split_landing(spark, tables_dir, f"{scratch}/source", 7)
    first.repartition(3).write.mode("append").parquet(src)
    run(src, 1)
    second.repartition(4).write.mode("append").parquet(src)
    return run(src, 2)


def test_typed_landing_stream_equals_bronze(spark, odd_dir, scratch_dir):
    def run(src, _):
        return stream_landing.stream_typed_landing(
            spark, src, f"{scratch_dir}/store", files_per_trigger=2
        )

    got = _two_runs(spark, odd_dir, scratch_dir, run)
    assert got.columns == list(reg.BRONZE_COLUMNS)
    assert spark_bag(got) == spark_bag(jobs.build_bronze(spark, odd_dir))


def test_latest_vehicles_stream_equals_silver(spark, odd_dir, scratch_dir):
    def run(src, _):
        return stream_silver.stream_latest_vehicles(
            spark, src, f"{scratch_dir}/store", files_per_trigger=1
        )

    got = _two_runs(spark, odd_dir, scratch_dir, run)
    assert got.columns == list(reg.SILVER_COLUMNS)
    assert spark_bag(got) == spark_bag(jobs.build_silver(spark, odd_dir))


def test_versions_are_added_without_touching_others_and_merged_by_level(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(stream_silver, "MERGED", 3)
    store, rows = Warehouse(spark, scratch_dir), jobs.landing(spark, small_dir)
    levels = lambda: sorted(f.rsplit("=", 1)[1] for f in store.folders(stream_silver.VERSIONS))
    seen = []
    for i in range(9):
        before = store.folders(stream_silver.VERSIONS) if i else []
        stream_silver.add_versions(store, rows.where(F.pmod(F.xxhash64("value"), F.lit(9)) == i))
        seen.append("".join(levels()))
        if (i + 1) % 3:
            assert set(before) < set(store.folders(stream_silver.VERSIONS))
    assert seen == ["0", "00", "1", "01", "001", "11", "011", "0011", "2"]
    assert spark_bag(stream_silver.latest_vehicles(store)) == spark_bag(jobs.build_silver(spark, small_dir))


@pytest.mark.parametrize("committed", [False, True])
def test_stream_stopped_around_its_commit_takes_each_row_once(spark, small_dir, scratch_dir, monkeypatch, committed):
    src, commit, left = f"{scratch_dir}/source", Warehouse.commit, [1]
    jobs.landing(spark, small_dir).repartition(3).write.parquet(src)

    def stop(self):
        left[0] -= 1
        if left[0] >= 0 or committed:
            commit(self)
        if left[0] < 0:
            raise RuntimeError("stopped")

    run = lambda: stream_landing.stream_typed_landing(spark, src, f"{scratch_dir}/store", files_per_trigger=1)
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert spark_bag(run()) == spark_bag(jobs.build_bronze(spark, small_dir))


def test_refresh_after_the_stream_lands_rows_once(spark, small_dir, scratch_dir):
    as_of = jobs.DEFAULT_AS_OF
    first = jobs.stream_refresh_gold(spark, small_dir, scratch_dir)
    assert first.where("check_name = 'freshness'").first().failures == 0
    again = jobs.stream_refresh_gold(spark, small_dir, scratch_dir)
    assert spark_bag(again) == spark_bag(first)
    want = jobs.refresh_warehouse(spark, small_dir, as_of)
    assert first.columns == want.columns
    assert spark_bag(first) == spark_bag(want)


def test_batch_inventory_stream_equals_batch_summary(spark, odd_dir, scratch_dir):
    def run(src, _):
        return stream_landing.stream_batch_inventory(
            spark, src, f"{scratch_dir}/counts", f"{scratch_dir}/ck", files_per_trigger=2
        )

    got = _two_runs(spark, odd_dir, scratch_dir, run)
    want = jobs.landing_batch_inventory(spark, odd_dir)
    assert got.columns == want.columns
    assert spark_bag(got) == spark_bag(want)


def _parsed(value):
    return {k: None if v is None else str(v) for k, v in json.loads(value).items()}


def test_land_exports_stream_keeps_one_batch_per_file(spark, small_dir, scratch_dir):
    rows = jobs.export_rows(spark, small_dir).withColumn("_r", F.rand(3))
    src = f"{scratch_dir}/rows"
    rows.where("_r < 0.3").drop("_r").repartition(3).write.mode("append").parquet(src)

    def run():
        return stream_landing.stream_land_exports(
            spark, jobs.headers(spark, small_dir), src, f"{scratch_dir}/landing",
            f"{scratch_dir}/registry", f"{scratch_dir}/ck", files_per_trigger=1,
        )

    run()
    rows.where("_r >= 0.3").drop("_r").repartition(3).write.mode("append").parquet(src)
    got = run()

    per_file = got.groupBy("el_input_filename").agg(
        F.countDistinct("el_batch_id").alias("ids"), F.countDistinct("el_loaded_timestamp").alias("times")
    ).collect()
    assert all(r.ids == 1 and r.times == 1 for r in per_file)
    assert got.where(~F.col("el_batch_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0

    h = jobs.headers(spark, small_dir)
    want = exports.land_exports(h, jobs.export_rows(spark, small_dir), exports.batch_plan_from_names(h))
    def key(df):
        return sorted(
            (r.el_input_filename, json.dumps(_parsed(r.value), sort_keys=True))
            for r in df.select("el_input_filename", "value").collect()
        )
    assert key(got) == key(want)
