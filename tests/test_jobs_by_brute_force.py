"""Jobs checked against plain Python versions, exact round trips or stated error bounds."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snapmart import jobs
from snapmart.plans import registrations as reg
from snapmart.plans import sql
from snapmart.sources import exports
from tests.helpers import duckdb_over, run_sql, spark_bag

TABLES = ["small_dir", "odd_dir"]


def _expected_records(spark, tables_dir):
    """Each export row decoded by hand from its file's header."""
    names = {
        r.file_name: [c.fieldName for c in r.columns if c.dataTypeName != "meta_data"]
        for r in jobs.headers(spark, tables_dir).collect()
    }
    out = {}
    for r in jobs.export_rows(spark, tables_dir).collect():
        record = {}
        for name, cell in zip(names[r.file_name], r.cells[8:]):
            record[name] = cell
        record["socrata_id"] = r.cells[1]
        record["socrata_updated_at"] = r.cells[5]
        out[(r.file_name, r.row_index)] = record
    return out


def _as_text(record):
    return {k: None if v is None else str(v) for k, v in record.items()}


@pytest.mark.parametrize("which", TABLES)
def test_decode_export_rows_by_hand(spark, request, which):
    tables = request.getfixturevalue(which)
    want = _expected_records(spark, tables)
    got = {(r.file_name, r.row_index): dict(r.record) for r in jobs.decode_export_rows(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", TABLES)
def test_replay_export_archive_round_trip(spark, request, which):
    tables = request.getfixturevalue(which)
    want = _expected_records(spark, tables)
    landed = jobs.replay_export_archive(spark, tables).collect()
    rows = Counter(jobs.export_rows(spark, tables).select("file_name").collect())
    assert len(landed) == sum(rows.values())
    got = Counter((r.el_input_filename, json.dumps(_as_text(json.loads(r.value)), sort_keys=True)) for r in landed)
    expected = Counter()
    for r in jobs.export_rows(spark, tables).collect():
        expected[(r.file_name, json.dumps(_as_text(want[(r.file_name, r.row_index)]), sort_keys=True))] += 1
    assert got == expected
    per_batch = defaultdict(set)
    for r in landed:
        per_batch[r.el_batch_id].add((r.el_input_filename, r.el_loaded_timestamp, r.el_loaded_date))
    assert all(len(v) == 1 for v in per_batch.values())
    files = sorted(next(iter(v)) for v in per_batch.values())
    assert [f[1] for f in files] == sorted(f[1] for f in files)
    for name, loaded_at, loaded_date in files:
        stamp = name.split("_", 2)[2].removesuffix(".json")
        assert loaded_at.strftime("%Y%m%d_%H%M%S") == stamp and loaded_at.microsecond == 0
        assert loaded_date == loaded_at.date()


@pytest.mark.parametrize("which", TABLES)
def test_type_export_rows_equals_bronze_of_landed_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    h, r = jobs.headers(spark, tables), jobs.export_rows(spark, tables)
    plan = exports.batch_plan_from_names(h, salt="landing:")
    want = reg.bronze(exports.land_exports(h, r, plan))
    got = jobs.type_export_rows(spark, tables)
    assert got.columns == list(reg.BRONZE_COLUMNS)
    assert spark_bag(got) == spark_bag(want)


@pytest.mark.parametrize("which", TABLES)
def test_approx_distinct_vehicles_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    bronze_rows = jobs.build_bronze(spark, tables).select("state", "county", "dol_vehicle_id").collect()
    exact = defaultdict(set)
    for r in bronze_rows:
        exact[(r.state, r.county)]
        if r.dol_vehicle_id is not None:
            exact[(r.state, r.county)].add(r.dol_vehicle_id)
    got = {(r.state, r.county): r.vehicles for r in jobs.approx_distinct_vehicles_by_county(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("which", TABLES)
def test_approx_median_range_within_one_percent_of_positions(spark, request, which):
    tables = request.getfixturevalue(which)
    ranges = defaultdict(list)
    for r in jobs.current_vehicles(spark, tables).where(F.col("electric_range") > 0).collect():
        ranges[r.make].append(r.electric_range)
    got = {r.make: r for r in jobs.approx_median_range_by_make(spark, tables).collect()}
    assert set(got) == set(ranges)
    for make, values in ranges.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        slack = max(1, math.floor(0.01 * n))
        allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert got[make].researched == n
        assert got[make].median_range in allowed


def _current_over(tables_dir, landing_file):
    con = duckdb_over(tables_dir, names=("export_headers", "export_rows"))
    con.execute(f"CREATE VIEW ev_raw_data AS SELECT * FROM read_parquet('{landing_file}/*.parquet')")
    return run_sql(con, sql.statement("current_vehicles"))


def _landing_up_to(spark, tables_dir, place, folder):
    rows = jobs.landing(spark, tables_dir)
    cut = jobs.load_time_at(rows, place)
    rows.where(F.col(reg.LOADED_AT) <= cut).write.mode("overwrite").parquet(folder)
    return folder


def test_current_vehicles_as_of_newest_is_current(spark, odd_dir):
    assert spark_bag(jobs.current_vehicles_as_of(spark, odd_dir, place=-1)) == spark_bag(
        jobs.current_vehicles(spark, odd_dir)
    )


@pytest.mark.parametrize("which", TABLES)
def test_quality_report_counts_by_hand(spark, request, which):
    tables = request.getfixturevalue(which)
    report = {(r.table_name, r.check_name, r.column_names): r for r in jobs.quality_report_job(spark, tables).collect()}
    assert len(report) == len(reg.QUALITY_RULES) == 35
    built = {name: [r.asDict() for r in df.collect()] for name, df in reg.layer_tables(jobs.landing(spark, tables)).items()}
    for rule in reg.QUALITY_RULES:
        rows = built[rule.table]
        cols = rule.columns
        if rule.kind == "not_null":
            want = sum(1 for r in rows if r[cols[0]] is None)
        elif rule.kind == "unique":
            c = Counter(r[cols[0]] for r in rows if r[cols[0]] is not None)
            want = sum(1 for v in c.values() if v > 1)
        elif rule.kind == "unique_combination":
            c = Counter(tuple(r[k] for k in cols) for r in rows)
            want = sum(1 for v in c.values() if v > 1)
        elif rule.kind == "accepted_values":
            want = len({r[cols[0]] for r in rows if r[cols[0]] is not None and r[cols[0]] not in rule.values})
        else:
            keys = {r[rule.parent_key] for r in built[rule.parent]}
            want = sum(1 for r in rows if r[cols[0]] is not None and r[cols[0]] not in keys)
        got = report[(rule.table, rule.kind, ",".join(cols))]
        assert got.failures == want, rule
        assert got.status == ("pass" if want == 0 else "fail")
