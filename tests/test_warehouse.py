"""A stored warehouse equals full builds after new, late and taken-back batches and after stopped runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapmart import jobs
from snapmart.operators.extract import Field, extract_typed
from snapmart.plans import registrations as reg
from snapmart.plans import reports
from snapmart.plans import warehouse as stored
from snapmart.sources import exports
from snapmart.sources.warehouse import Warehouse
from tests.helpers import spark_bag


def star_of(landing):
    return spark_bag(reports.Gold.from_current(reg.current(reg.silver(reg.bronze(landing)))).star())


def test_new_exports_extend_the_tables_of_the_run_before(spark, small_dir, scratch_dir):
    first = jobs.extend_warehouse(spark, small_dir, scratch_dir)
    store = Warehouse(spark, scratch_dir)
    landed = store.read(stored.LANDING)
    assert landed.count() == jobs.landing(spark, small_dir).count() + jobs.export_rows(spark, small_dir).count()
    assert spark_bag(first) == star_of(landed)
    assert spark_bag(jobs.extend_warehouse(spark, small_dir, scratch_dir)) == spark_bag(first)
    assert Warehouse(spark, scratch_dir).version == store.version

    report = jobs.registrations_by_year(spark, small_dir, scratch_dir)
    assert "from_json" not in report._jdf.queryExecution().toString()
    assert spark_bag(report) == spark_bag(reports.registrations_by_year(stored.gold(store)))


def test_stopped_run_changes_nothing(spark, small_dir, scratch_dir, monkeypatch):
    rows = jobs.landing(spark, small_dir)
    newest = rows.agg(F.max(reg.LOADED_AT)).first()[0]
    store = Warehouse(spark, scratch_dir)
    stored.add_batches(store, rows.where(F.col(reg.LOADED_AT) < newest))
    before = spark_bag(stored.gold(store).star())

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.add_batches(Warehouse(spark, scratch_dir), rows.where(F.col(reg.LOADED_AT) == newest))
    again = Warehouse(spark, scratch_dir)
    assert spark_bag(stored.gold(again).star()) == before
    stored.add_batches(again, rows.where(F.col(reg.LOADED_AT) == newest))
    assert spark_bag(stored.gold(Warehouse(spark, scratch_dir)).star()) == star_of(rows)


def test_small_batch_leaves_other_files_alone(spark, small_dir, scratch_dir):
    rows = jobs.landing(spark, small_dir)
    store = Warehouse(spark, scratch_dir)
    stored.add_batches(store, rows)
    before = {name: set(store.folders(name)) for name in (stored.LANDING, stored.BRONZE, stored.SILVER)}
    one = rows.where("value like '%dol_vehicle_id%'").orderBy(F.desc(reg.LOADED_AT), "value").limit(1)
    later = one.withColumn(reg.BATCH_ID, F.lit("b-new")).withColumn(reg.LOADED_AT, F.expr("timestamp_ntz'2031-01-01'"))
    later = later.withColumn("el_loaded_date", F.to_date(reg.LOADED_AT))
    stored.add_batches(store, later)
    assert len(before[stored.SILVER]) > 50
    assert len(before[stored.SILVER] - set(store.folders(stored.SILVER))) == 1
    assert all(before[n] < set(store.folders(n)) for n in (stored.LANDING, stored.BRONZE))
    assert spark_bag(store.read(stored.SILVER)) == spark_bag(reg.silver(reg.bronze(rows.unionByName(later))))


def test_default_roll_back_takes_one_batch(spark, small_dir, scratch_dir):
    first = spark_bag(jobs.roll_back_batch(spark, small_dir, warehouse=scratch_dir))
    store = Warehouse(spark, scratch_dir)
    assert spark_bag(jobs.roll_back_batch(spark, small_dir, warehouse=scratch_dir)) == first
    assert Warehouse(spark, scratch_dir).removed == store.removed and len(store.removed) == 1
    for name in (stored.LANDING, stored.BRONZE):
        assert store.read(name).where(F.col(reg.BATCH_ID) == store.removed[0]).isEmpty()


@pytest.mark.parametrize("place", [1, 5, 9])
def test_batch_taken_back_was_never_there(spark, odd_dir, scratch_dir, place):
    rows = jobs.landing(spark, odd_dir)
    batch = rows.select(jobs.batch_at(rows, place)).first()[0]
    got = jobs.roll_back_batch(spark, odd_dir, batch, scratch_dir)
    rest = rows.where(F.col(reg.BATCH_ID).isNull() | (F.col(reg.BATCH_ID) != batch))
    assert spark_bag(got) == star_of(rest)
    version = Warehouse(spark, scratch_dir).version
    jobs.roll_back_batch(spark, odd_dir, batch, scratch_dir)
    assert Warehouse(spark, scratch_dir).version == version


def test_late_exports_enter_silver(spark, small_dir, scratch_dir):
    got = jobs.backfill_late_exports(spark, small_dir, scratch_dir)
    rows, h = jobs.landing(spark, small_dir), jobs.headers(spark, small_dir)
    newest = rows.agg(F.max(reg.LOADED_AT)).scalar()
    names = [r[0] for r in exports.late_files(h, newest).where("late").select("file_name").collect()]
    known = {r[0] for r in rows.select("el_input_filename").distinct().collect()}
    some = F.col("file_name").isin([n for n in names if n not in known])
    late = exports.land_exports(
        h.where(some), jobs.export_rows(spark, small_dir).where(some), exports.batch_plan_from_names(h.where(some))
    )
    whole = reg.silver(reg.bronze(rows.unionByName(late.select(*rows.columns))))
    assert spark_bag(got) == spark_bag(whole)
    again = jobs.backfill_late_exports(spark, small_dir, scratch_dir)
    assert spark_bag(again) == spark_bag(got)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_snapshot_after_each_batch(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = jobs.current_vehicles_by_batch_window(spark, tables).cache()
    land = jobs.landing(spark, tables)
    for place in (1, 4, 9):
        batch = land.select(jobs.batch_at(land, place)).first()[0]
        mine = rows.where(F.col("as_of_batch") == batch).drop("as_of_batch", "as_of_loaded_timestamp")
        want = jobs.current_vehicles_as_of(spark, tables, place)
        compared = [c for c in want.columns if c in ("dol_vehicle_id", "model_year", "make", "county")]
        assert spark_bag(mine.select(*compared)) == spark_bag(want.select(*compared))
    rows.unpersist()


def test_history_gives_back_every_snapshot(spark, small_dir):
    periods = jobs.build_vehicle_history(spark, small_dir).cache()
    bronze = reg.bronze(jobs.landing(spark, small_dir)).where("dol_vehicle_id is not null").cache()
    for (t,) in bronze.select(reg.LOADED_AT).distinct().collect():
        at = F.lit(t.isoformat(" ")).cast("timestamp_ntz")
        valid = periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        held = bronze.where(F.col(reg.LOADED_AT) == at).select("dol_vehicle_id").distinct()
        assert spark_bag(valid.select("dol_vehicle_id")) == spark_bag(held)
        attributes = [c for c in periods.columns if c not in ("valid_from", "valid_to", "snapshots")]
        versions = bronze.where(F.col(reg.LOADED_AT) == at).select(*attributes)
        assert valid.select(*attributes).exceptAll(versions).isEmpty()
    assert periods.agg(F.sum("snapshots")).first()[0] == bronze.select("dol_vehicle_id", reg.LOADED_AT).distinct().count()


def test_text_that_is_no_json_fails(spark):
    fields = [Field("make")]
    good = spark.createDataFrame([('{"make": "A"}',), ("{}",), (None,)], "value string")
    assert [r.make for r in extract_typed(good, "value", fields).collect()] == ["A", None, None]
    bad = spark.createDataFrame([('{"make": "A"',)], "value string")  # cut off on purpose
    with pytest.raises(Exception, match="(?i)malformed"):
        extract_typed(bad, "value", fields).collect()
