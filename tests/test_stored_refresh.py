"""A stored warehouse that is refreshed and checked layer by layer."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from snapmart import jobs
from snapmart.operators.quality import quality_report
from snapmart.plans import registrations as reg
from snapmart.plans import warehouse as stored
from snapmart.sources import exports
from snapmart.sources.warehouse import Warehouse
from tests.helpers import spark_bag


def clean_tables(spark, folder):
    """A made-up register of two vehicles, and two exports of it without any fault."""
    value = {"vin_1_10": "V1", "model_year": "2020", "make": "M", "model": "X", "ev_type": reg.EV_TYPES[0], "state": "WA"}
    names = [*value, "dol_vehicle_id"]
    columns = [(f"m{i}", "meta_data") for i in range(8)] + [(n, "text") for n in names]
    files = ["ev_data_20260101_000000.json", "ev_data_20260201_000000.json"]
    day = datetime.datetime(2026, 1, 1)
    headers = spark.createDataFrame([(f, columns, day) for f in files], exports.HEADER_SCHEMA)
    cells = lambda i: ["s", f"id{i}", "0", "0", None, "5", None, None, *value.values(), str(i)]
    rows = spark.createDataFrame([(f, i, cells(i)) for f in files for i in (1, 2)], exports.ROWS_SCHEMA)
    headers.write.parquet(f"{folder}/export_headers.parquet")
    rows.write.parquet(f"{folder}/export_rows.parquet")
    first = exports.land_exports(headers, rows, exports.batch_plan(spark, {f: (f"b{n}", day) for n, f in enumerate(files)}))
    first.where("el_batch_id = 'b0'").write.parquet(f"{folder}/ev_raw_data.parquet")


def test_clean_exports_pass_every_layer_also_after_a_stop(spark, tmp_path, monkeypatch):
    clean_tables(spark, tmp_path / "in")
    folder, warehouse = str(tmp_path / "in"), str(tmp_path / "warehouse")
    jobs.open_warehouse(spark, folder, warehouse)
    commit, left = Warehouse.commit, [5]

    def stop_later(self):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        commit(self)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "commit", stop_later)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.refresh_stored_warehouse(spark, folder, warehouse)
    found = jobs.refresh_stored_warehouse(spark, folder, warehouse).collect()
    assert len(found) == 2 * (1 + len(reg.QUALITY_RULES)) and all(r.status == "pass" for r in found)
    store = Warehouse(spark, warehouse)
    assert store.read(stored.LANDING).count() == 6
    assert stored.gold(store).star().count() == 2
    jobs.refresh_stored_warehouse(spark, folder, warehouse)
    assert Warehouse(spark, warehouse).read(stored.LANDING).count() == 10


def test_faults_stop_the_layers_behind(spark, small_dir, scratch_dir):
    store = jobs.open_warehouse(spark, small_dir, scratch_dir)
    silver = store.folders(stored.SILVER)
    found = jobs.refresh_stored_warehouse(spark, small_dir, scratch_dir)
    store = Warehouse(spark, scratch_dir)
    last = found.agg(F.max("file_name")).first()[0]
    rules = [r for r in reg.QUALITY_RULES if r.table == stored.BRONZE]
    want = quality_report({stored.BRONZE: reg.bronze(store.read(stored.LANDING))}, rules)
    assert want.where("failures > 0").count() > 0
    own = found.where((F.col("file_name") == last) & (F.col("table_name") != stored.LANDING)).drop("file_name")
    assert spark_bag(own) == spark_bag(want)
    assert store.folders(stored.SILVER) == silver
