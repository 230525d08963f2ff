"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder holding the input tables
(``ev_raw_data.parquet``, ``export_headers.parquet``, ``export_rows.parquet``)
and returns a DataFrame. Jobs that build a table write it under the
session's table root (``spark.checkpoint.dir``) and return it read back, so
the written files, not a recomputed plan, feed anything after them. Jobs with
parameters choose them from the data when none are given: batches are
referred to by their place in load order, resolved inside the plan.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.quality import check_freshness, quality_report
from snapmart.plans import checks, history, incremental, refresh, reports
from snapmart.plans import registrations as reg
from snapmart.plans import warehouse as stored
from snapmart.plans.reports import Gold
from snapmart.plans.totals import live_totals
from snapmart.sources import exports
from snapmart.sources.documents import read_documents
from snapmart.sources.tables import (
    dealt,
    new_location,
    overwrite_layer,
    read_jdbc,
    write_jdbc,
)
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming import landing as stream_landing
from snapmart.streaming import silver as stream_silver

LANDING = "ev_raw_data"
HEADERS = "export_headers"
ROWS = "export_rows"
# Moment the freshness job checks against when no other is given.
DEFAULT_AS_OF = datetime(2025, 9, 1, 0, 0, 0)
# Bronze is stored by load date and batch, so a batch is one folder.
BRONZE_PARTITIONS = ("el_loaded_date", "el_batch_id")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dealt(reg.read_landing(spark, table_path(tables_dir, LANDING)))


def headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_headers(spark, table_path(tables_dir, HEADERS))


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dealt(exports.read_rows(spark, table_path(tables_dir, ROWS)))


def _bronze(spark, d):
    return reg.bronze(landing(spark, d))


def _silver(spark, d):
    return reg.silver(_bronze(spark, d))


def written_silver(spark: SparkSession, landing_rows: DataFrame) -> DataFrame:
    """Silver of ``landing_rows`` written under the table root and read back.

    The current snapshot filters silver by silver's own newest load time; over
    the written table that is a one-column scan instead of a second typing
    and ranking of every landing row.
    """
    return overwrite_layer(reg.silver(reg.bronze(landing_rows)), new_location(spark, "silver", "silver_ev_data"))


def _current(spark, d):
    return reg.current(written_silver(spark, landing(spark, d)))


def _current_as_of(spark: SparkSession, land: DataFrame, place: int) -> DataFrame:
    """Current snapshot over the landing rows loaded at or before the batch at ``place``."""
    cut = land.where(F.col(reg.BATCH_ID) == batch_at(land, place)).agg(F.max(reg.LOADED_AT)).scalar()
    return reg.current(written_silver(spark, land.where(F.col(reg.LOADED_AT) <= cut)))


def _gold(spark, d) -> Gold:
    return Gold.from_current(_current(spark, d))


def batch_at(landing_rows: DataFrame, place: int) -> Column:
    """Scalar subquery: id of the batch at ``place`` in load order (1 = oldest, -1 = newest)."""
    listed = history.batches(landing_rows)
    if place < 0:
        n = listed.agg(F.max("batch_no")).scalar()
        return listed.where(F.col("batch_no") == n + F.lit(place + 1)).agg(F.max(reg.BATCH_ID)).scalar()
    return listed.where(F.col("batch_no") == F.lit(place)).agg(F.max(reg.BATCH_ID)).scalar()


# Landing and typing ----------------------------------------------------------


def land_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every pending export as its own batch into a landing table and return the landed rows."""
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    plan = exports.batch_plan_from_names(h, salt="landing:")
    landed = exports.land_exports(h, r, plan)
    path = new_location(spark, "landing", LANDING)
    landed.write.mode("append").partitionBy("el_loaded_date").parquet(path)
    return reg.read_landing(spark, path).select(*reg.LANDING_SCHEMA.fieldNames())


def replay_export_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a whole folder of exports in one job, one batch per file, load time from the file name."""
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    landed = exports.land_exports(h, r, exports.batch_plan_from_names(h))
    path = new_location(spark, "landing", "replay")
    landed.write.mode("append").partitionBy("el_loaded_date").parquet(path)
    return reg.read_landing(spark, path).select(*reg.LANDING_SCHEMA.fieldNames())


def new_batches(store: Warehouse, file_names: list[str]) -> dict[str, tuple[str, datetime]]:
    """A new batch id and load time for each file, later by file name and later than all rows landed before."""
    twice = {n for n in file_names if file_names.count(n) > 1}
    if twice:
        raise ValueError(f"several exports share a file name: {sorted(twice)}")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    if stored.LANDING in store:
        newest = store.read(stored.LANDING).agg(F.max(reg.LOADED_AT)).first()[0]
        now = max(now, newest + timedelta(seconds=1)) if newest else now
    return {n: (str(uuid.uuid4()), now + timedelta(milliseconds=i)) for i, n in enumerate(sorted(file_names))}


def land_export_documents(spark: SparkSession, documents: str, warehouse: str | None = None) -> DataFrame:
    """Land a folder of JSON export documents, each as a new batch of a stored landing table.

    Landing a document again adds another batch. Returns the rows that this run added;
    if one document is broken, it adds none.
    """
    store = Warehouse(spark, warehouse or new_location(spark, "warehouse", "landing"))
    h, r = read_documents(spark, documents, new_location(spark, "landing", "documents"))
    batches = new_batches(store, [row[0] for row in h.select("file_name").collect()])  # one row per file
    landed = exports.land_exports(h, r, exports.batch_plan(spark, batches))
    rows = store.write(stored.LANDING, landed, add=True, partition_by=stored.BY_BATCH)
    store.commit()
    return rows


def type_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    plan = exports.batch_plan_from_names(h, salt="landing:")
    return exports.type_exports(
        h, r, plan, reg.BRONZE_FIELDS, (reg.VEHICLE_ID, reg.BATCH_ID), reg.FILENAME_LIMIT
    ).select(*reg.BRONZE_COLUMNS)


def discover_export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.discover_columns(headers(spark, tables_dir))


def decode_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.decode_rows(headers(spark, tables_dir), export_rows(spark, tables_dir))


def export_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.header_drift(headers(spark, tables_dir))


def malformed_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose cell count does not match their header, written to a quarantine table."""
    bad = exports.malformed_rows(headers(spark, tables_dir), export_rows(spark, tables_dir))
    return overwrite_layer(bad, new_location(spark, "quarantine", "malformed_export_rows"))


def late_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    newest = landing(spark, tables_dir).agg(F.max(reg.LOADED_AT)).scalar()
    return exports.late_files(headers(spark, tables_dir), newest)


def pending_export_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending file: vehicles added, removed and retained against the newest landed batch."""
    from snapmart.functions.columns import strict_integer

    decoded = decode_export_rows(spark, tables_dir)
    file_ids = decoded.select(
        "file_name", strict_integer(F.col("record").getItem(reg.VEHICLE_ID), "bigint").alias(reg.VEHICLE_ID)
    ).where(F.col(reg.VEHICLE_ID).isNotNull()).distinct()
    land = landing(spark, tables_dir)
    newest = land.agg(F.max(reg.LOADED_AT)).scalar()
    ref = history.presence(history.landing_ids(land.where(F.col(reg.LOADED_AT) == newest))).select(reg.VEHICLE_ID)
    ref_size = ref.agg(F.count(F.lit(1))).scalar()
    retained = file_ids.join(ref, reg.VEHICLE_ID, "left_semi").groupBy("file_name").agg(F.count(F.lit(1)).alias("_r"))
    sizes = file_ids.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    files = headers(spark, tables_dir).select("file_name")
    out = files.join(sizes, "file_name", "left").join(retained, "file_name", "left")
    r = F.coalesce("_r", F.lit(0))
    return out.select(
        "file_name",
        (F.coalesce("_n", F.lit(0)) - r).cast("bigint").alias("added"),
        (F.coalesce(ref_size, F.lit(0)) - r).cast("bigint").alias("removed"),
        r.cast("bigint").alias("retained"),
    )


# Layers --------------------------------------------------------------------------


def build_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every landed record and write the bronze table, partitioned by load date and batch."""
    return overwrite_layer(
        _bronze(spark, tables_dir), new_location(spark, "bronze", "bronze_ev_data"),
        partition_by=BRONZE_PARTITIONS,
    )


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_layer(_silver(spark, tables_dir), new_location(spark, "silver", "silver_ev_data"))


def current_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir)


def _written_gold(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All four gold tables written from one current snapshot that is computed once."""
    current_path = new_location(spark, "gold", "_current_snapshot")
    current_rows = overwrite_layer(_current(spark, tables_dir), current_path)
    return {
        name: overwrite_layer(df, new_location(spark, "gold", name))
        for name, df in reg.gold(current_rows).items()
    }


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_layer(reg.dim_location(_current(spark, tables_dir)), new_location(spark, "gold", "dim_location"))


def build_dim_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_layer(reg.dim_vehicle(_current(spark, tables_dir)), new_location(spark, "gold", "dim_vehicle"))


def build_dim_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_layer(reg.dim_utility(_current(spark, tables_dir)), new_location(spark, "gold", "dim_utility"))


def build_fact_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all four gold tables from one current snapshot and return the fact."""
    return _written_gold(spark, tables_dir)["fact_ev_registrations"]


def star_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir).star()


# Reports ----------------------------------------------------------------------
#
# With ``warehouse``, the folder of a stored warehouse, a report reads its gold
# tables; without it, gold is first built from the landing table.


def _report(fn):
    def job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
        return fn(stored.gold(Warehouse(spark, warehouse)) if warehouse else _gold(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


registrations_by_year_and_ev_type = _report(reports.registrations_by_year_and_ev_type)
registrations_by_year = _report(reports.registrations_by_year)
registrations_year_over_year = _report(reports.registrations_year_over_year)
registrations_by_make = _report(reports.registrations_by_make)
registrations_by_county = _report(reports.registrations_by_county)
registrations_by_city = _report(reports.registrations_by_city)
registrations_by_utility = _report(reports.registrations_by_utility)
registrations_by_eligibility = _report(reports.registrations_by_eligibility)
make_year_over_year = _report(reports.make_year_over_year)
top_models_by_county = _report(reports.top_models_by_county)
top_models = _report(reports.top_models)
bev_share_by_county = _report(reports.bev_share_by_county)
ev_type_share_by_year = _report(reports.ev_type_share_by_year)
registrations_by_location = _report(reports.registrations_by_location)
registrations_by_legislative_district = _report(reports.registrations_by_legislative_district)
out_of_state_registrations = _report(reports.out_of_state_registrations)
utility_share_by_county = _report(reports.utility_share_by_county)


def range_by_make_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.range_by_make_year(_current(spark, tables_dir))


def approx_median_range_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_median_range_by_make(_current(spark, tables_dir))


def approx_distinct_vehicles_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_vehicles_by_county(_bronze(spark, tables_dir))


# Checks ---------------------------------------------------------------------------


def check_landing_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return check_freshness(landing(spark, tables_dir), reg.LOADED_AT, as_of)


def bronze_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.bronze_null_violations(_bronze(spark, tables_dir))


def bronze_duplicate_vehicle_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.bronze_duplicate_vehicle_batch(_bronze(spark, tables_dir))


def bronze_unaccepted_ev_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.bronze_unaccepted_ev_type(_bronze(spark, tables_dir))


def silver_duplicate_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.silver_duplicate_vehicles(_silver(spark, tables_dir))


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _gold(spark, tables_dir)
    return checks.fact_orphan_keys(g.fact, g.dim_location, g.dim_vehicle, g.dim_utility)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared checks over full builds of every layer, each layer written once and checked as written."""
    bronze_rows = build_bronze(spark, tables_dir)
    silver_rows = overwrite_layer(reg.silver(bronze_rows), new_location(spark, "silver", "silver_ev_data"))
    current_rows = overwrite_layer(reg.current(silver_rows), new_location(spark, "gold", "_current_snapshot"))
    gold = {
        name: overwrite_layer(df, new_location(spark, "gold", name)) for name, df in reg.gold(current_rows).items()
    }
    tables = {"bronze_ev_data": bronze_rows, "silver_ev_data": silver_rows, **gold}
    return quality_report(tables, reg.QUALITY_RULES)


def bronze_failing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every bronze row that breaks a bronze rule, with the rules it breaks."""
    bad = checks.bronze_failing_rows(_bronze(spark, tables_dir))
    return overwrite_layer(bad, new_location(spark, "quarantine", "bronze_failing_rows"))


def landing_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.landing_field_profile(landing(spark, tables_dir))


def truncated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.truncated_values(landing(spark, tables_dir))


def invalid_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.invalid_geocodes(_bronze(spark, tables_dir))


# History ---------------------------------------------------------------------------


def landing_batch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.batch_inventory(landing(spark, tables_dir))


def soft_deleted_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.soft_deleted_vehicles(_silver(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str, previous: int = -2, current: int = -1) -> DataFrame:
    """Vehicles added, removed or retained between two batches given by place in load order."""
    land = landing(spark, tables_dir)
    return history.snapshot_diff(history.landing_ids(land), batch_at(land, previous), batch_at(land, current))


def snapshot_churn_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = landing(spark, tables_dir)
    return history.snapshot_churn_by_batch(history.landing_ids(land), history.batches(land))


def first_seen_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = landing(spark, tables_dir)
    return history.first_seen_by_batch(history.landing_ids(land), history.batches(land))


def live_registrations_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = landing(spark, tables_dir)
    return history.live_registrations_by_batch(history.landing_ids(land), history.batches(land))


def batch_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vehicles of each landed batch are still live in the current snapshot."""
    land = landing(spark, tables_dir)
    return history.batch_survival(history.landing_ids(land), history.batches(land), _current(spark, tables_dir))


def vehicles_lost_from_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    s = overwrite_layer(reg.silver(b), new_location(spark, "silver", "silver_ev_data"))
    return history.vehicles_lost_from_current(b, s, reg.current(s))


def update_time_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.update_time_regressions(_bronze(spark, tables_dir))


def conflicting_vehicle_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.conflicting_vehicle_versions(_bronze(spark, tables_dir))


def vehicle_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.vehicle_attribute_changes(_bronze(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reloaded_files(landing(spark, tables_dir))


def current_vehicles_as_of(spark: SparkSession, tables_dir: str, place: int = 3) -> DataFrame:
    """The current snapshot right after the batch at ``place`` in load order."""
    return _current_as_of(spark, landing(spark, tables_dir), place)


def registrations_by_make_between_batches(
    spark: SparkSession, tables_dir: str, from_place: int = 1, to_place: int = -1
) -> DataFrame:
    land = landing(spark, tables_dir)
    return history.registrations_between(
        _current_as_of(spark, land, from_place), _current_as_of(spark, land, to_place), "make"
    )


def current_vehicles_by_batch_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot as it stood after every landed batch."""
    land = landing(spark, tables_dir)
    return history.current_by_batch(reg.bronze(land), history.batches(land))


def build_vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the periods during which each vehicle's record stayed the same."""
    periods = history.vehicle_history(_bronze(spark, tables_dir))
    return overwrite_layer(periods, new_location(spark, "silver", "vehicle_history"))


def location_coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _current(spark, tables_dir)
    return history.location_coordinate_conflicts(c, reg.dim_location(c))


# Incremental loads and the whole refresh ------------------------------------------


def load_time_at(landing_rows: DataFrame, place: int) -> Column:
    """Scalar subquery: load time of the batch at ``place`` in load order (NULL for place 0)."""
    listed = history.batches(landing_rows)
    return listed.where(F.col("batch_no") == F.lit(place)).agg(F.max(reg.LOADED_AT)).scalar()


def bronze_incremental_load(spark: SparkSession, tables_dir: str, cut_place: int = 5) -> DataFrame:
    """Bronze built up to a cut, then brought up to date by an incremental load.

    The starting target is a full build over the batches loaded at or before
    the load time of the batch at ``cut_place`` (0: an empty target). The
    incremental load adds every later batch; the result is written to a new
    folder, so the starting target stays intact until the new one is complete.
    """
    rows = landing(spark, tables_dir)
    cut = load_time_at(rows, cut_place)
    target = overwrite_layer(
        reg.bronze(rows.where(F.col(reg.LOADED_AT) <= cut)),
        new_location(spark, "bronze", "bronze_ev_data"),
        partition_by=BRONZE_PARTITIONS,
    )
    return overwrite_layer(
        incremental.bronze_increment(target, rows),
        new_location(spark, "bronze", "bronze_ev_data"),
        partition_by=BRONZE_PARTITIONS,
    )


def silver_incremental_refresh(spark: SparkSession, tables_dir: str, cut_place: int = 5) -> DataFrame:
    """Silver built up to a cut, then refreshed from the full bronze table.

    Only vehicles seen in bronze rows newer than the starting target are
    re-ranked, each over its whole bronze history.
    """
    bronze_rows = build_bronze(spark, tables_dir)
    cut = load_time_at(bronze_rows.select(reg.BATCH_ID, reg.LOADED_AT), cut_place)
    target = overwrite_layer(
        reg.silver(bronze_rows.where(F.col(reg.LOADED_AT) <= cut)), new_location(spark, "silver", "silver_ev_data")
    )
    return overwrite_layer(
        incremental.silver_increment(target, bronze_rows), new_location(spark, "silver", "silver_ev_data")
    )


def open_warehouse(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> Warehouse:
    """The stored warehouse at ``warehouse`` (default: a new folder), built from the landing table if it is empty."""
    store = Warehouse(spark, warehouse or new_location(spark, "warehouse", "register"))
    if not store.version:
        stored.add_batches(store, landing(spark, tables_dir))
    return store


def extend_warehouse(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land every pending export as a batch of its own in a stored warehouse; return its gold as one table.

    A file's batch is newer than all before it. A file that this job landed
    already is left alone, so a stopped run can simply be started again.
    """
    store = open_warehouse(spark, tables_dir, warehouse)
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    plan = exports.batch_plan_from_names(h, salt="landing:").select("file_name", reg.BATCH_ID).distinct()
    for name, batch in plan.orderBy("file_name").collect():  # one row per pending file
        if stored.has_batch(store, batch):
            continue
        newest = store.read(stored.LANDING).agg(F.max(reg.LOADED_AT)).first()[0]
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        loaded = max(now, newest + timedelta(seconds=1)) if newest else now
        one = F.col("file_name") == name
        stored.add_batches(
            store, exports.land_exports(h.where(one), r.where(one), exports.batch_plan(spark, {name: (batch, loaded)}))
        )
    return stored.gold(store).star()


def backfill_late_exports(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Add exports older than the newest batch, which an incremental load skips, to a stored warehouse.

    Each late file not landed yet becomes a batch loaded at the time in its name.
    Returns silver.
    """
    store = open_warehouse(spark, tables_dir, warehouse)
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    landed = store.read(stored.LANDING)
    known = landed.select(F.col("el_input_filename").alias("file_name")).distinct()
    newest = landed.agg(F.max(reg.LOADED_AT)).scalar()
    late = exports.late_files(h, newest).where("late").join(known, "file_name", "left_anti").select("file_name").distinct()
    late = exports.batch_plan_from_names(late).where(~F.col(reg.BATCH_ID).isin(store.removed))
    names = [row[0] for row in late.select("file_name").collect()]  # one row per late file
    if names:
        some = F.col("file_name").isin(names)
        plan = exports.batch_plan_from_names(h.where(some))
        stored.add_batches(store, exports.land_exports(h.where(some), r.where(some), plan))
    return store.read(stored.SILVER)


def roll_back_batch(
    spark: SparkSession, tables_dir: str, batch: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Take one batch out of every layer of a stored warehouse; return its gold as one table.

    The default is the newest batch ever landed, so that a second run takes back no other one.
    """
    store = open_warehouse(spark, tables_dir, warehouse)
    batch = batch or stored.newest_batch(store)
    if batch is not None:
        stored.take_back(store, batch)
    return stored.gold(store).star()


def maintain_registration_totals(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stored registration totals as exports are landed, come late and are taken back; the totals after each step.

    Step 0 is the warehouse as it was. Then each new export is a step in name order,
    then each late one, and the last step takes back the newest batch. A step and its
    record are committed together, so a stopped run goes on where it was and finished steps
    aren't repeated.
    """
    store = open_warehouse(spark, tables_dir, warehouse)
    h, r, land = headers(spark, tables_dir), export_rows(spark, tables_dir), landing(spark, tables_dir)
    known = land.select(F.col("el_input_filename").alias("file_name"), F.lit(True).alias("known")).distinct()
    files = (
        exports.late_files(h, land.agg(F.max(reg.LOADED_AT)).scalar())
        .join(known, "file_name", "left")
        .where("not late or known is null")
        .join(exports.batch_plan_from_names(h), "file_name")
        .select("late", "file_name", reg.BATCH_ID, reg.LOADED_AT)
        .distinct()
        .orderBy("late", "file_name")
        .collect()  # one row per export file
    )
    name = "registration_total_steps"
    # Each finished step has one row without a count, so that a step without live vehicles is known too.
    done = {row[0] for row in store.read(name).where("registrations is null").select("step").collect()} if name in store else set()
    for step, file in enumerate([None, *files, None]):
        if step in done:
            continue
        if file:
            one, plan = F.col("file_name") == file.file_name, {file.file_name: (file[reg.BATCH_ID], file[reg.LOADED_AT])}
            if not stored.has_batch(store, file[reg.BATCH_ID]):
                landed = exports.land_exports(h.where(one), r.where(one), exports.batch_plan(spark, plan))
                stored.add_batches(store, landed, commit=False)
        elif step:
            newest = stored.newest_batch(store)
            if newest is not None:
                stored.take_back(store, newest, commit=False)
        totals = live_totals(store)
        mark = spark.createDataFrame([(None,) * len(totals.columns)], totals.schema)
        named = F.lit(file.file_name if file else None).cast("string").alias("file_name")
        store.write(name, totals.union(mark).select(F.lit(step).alias("step"), named, "*"), add=True)
        store.commit()
    return store.read(name).where("registrations is not null")


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the pending exports, check freshness, then build and check every layer in order.

    Pending files get batch ids derived from their names and load times read
    from their names, which increase in file-name order. Tables are written
    under a fresh folder of the session's table root.
    """
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    plan = exports.batch_plan_from_names(h, salt="landing:")
    root = new_location(spark, "refresh", "run")
    results, _ = refresh.refresh_warehouse(
        spark, [table_path(tables_dir, LANDING)], h, r, plan, root, as_of
    )
    return results


def refresh_stored_warehouse(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring a stored warehouse up to date with each pending export in turn, checking every layer.

    Every call lands all exports again as new batches, unless the call before stopped
    midway: then it finishes that one. Returns the check results of all its runs.
    """
    store = open_warehouse(spark, tables_dir, warehouse)
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    runs = store.read("refresh_runs").orderBy("file_name").collect() if "refresh_runs" in store else []
    if all(refresh.finished(store, run.el_batch_id) for run in runs):
        batches = new_batches(store, [row[0] for row in h.select("file_name").collect()])  # one row per file
        runs = store.write("refresh_runs", exports.batch_plan(spark, batches)).orderBy("file_name").collect()
        store.commit()
    for name, batch, loaded in runs:
        one = F.col("file_name") == name
        landed = exports.land_exports(h.where(one), r.where(one), exports.batch_plan(spark, {name: (batch, loaded)}))
        refresh.refresh_stored(store, landed, name, batch, loaded)
    if not runs:
        return spark.createDataFrame([], refresh.CHECK_SCHEMA)
    return store.read(refresh.CHECKS).where(F.col(reg.BATCH_ID).isin([run.el_batch_id for run in runs])).select(*refresh.CHECK_COLUMNS)


# Streams ----------------------------------------------------------------------------


# Each keeps its tables and its progress in one folder. Given the same folder again, it takes in
# only what has arrived since; by default it starts in a new one.


def stream_typed_landing(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Type the landing table as a stream into stored bronze, draining all available rows."""
    folder = folder or new_location(spark, "streams", "bronze")
    return stream_landing.stream_typed_landing(spark, table_path(tables_dir, LANDING), folder)


def stream_latest_vehicles(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the latest version of each vehicle from the landing stream; return them once the stream drains."""
    folder = folder or new_location(spark, "streams", "silver")
    return stream_silver.stream_latest_vehicles(spark, table_path(tables_dir, LANDING), folder)


def stream_batch_inventory(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per batch landing summary maintained from the landing stream."""
    base = folder or new_location(spark, "streams", "batch_counts")
    return stream_landing.stream_batch_inventory(spark, table_path(tables_dir, LANDING), f"{base}/table", f"{base}/checkpoint")


def _streamed_exports(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    return stream_landing.stream_land_exports(
        spark,
        headers(spark, tables_dir),
        table_path(tables_dir, ROWS),
        f"{base}/table",
        f"{base}/registry",
        f"{base}/checkpoint",
        earlier=landing(spark, tables_dir),
    )


def stream_land_exports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land pending export rows as a stream; once drained, rebuild gold over all landed rows.

    Returns the rows the stream landed.
    """
    base = folder or new_location(spark, "streams", "landing")
    landed = _streamed_exports(spark, tables_dir, base)
    everything = landing(spark, tables_dir).unionByName(landed)
    current_rows = overwrite_layer(reg.current(written_silver(spark, everything)), new_location(spark, "gold", "_current", base))
    for name, df in reg.gold(current_rows).items():
        overwrite_layer(df, new_location(spark, "gold", name, base))
    return landed


def stream_refresh_gold(
    spark: SparkSession, tables_dir: str, folder: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Land pending export rows as a stream; once drained, build and check every layer over all landed rows.

    Returns one row for each check that ran. Nothing is built after a layer with failures.
    Freshness is judged at ``as_of`` (UTC), by default the moment the stream has drained.
    """
    base = folder or new_location(spark, "streams", "refresh")
    everything = landing(spark, tables_dir).unionByName(_streamed_exports(spark, tables_dir, base))
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    return refresh.build_checked(spark, everything, new_location(spark, "refresh", "run", base), as_of)[0]


# Relational database copies ----------------------------------------------------------
#
# These need a database that every executor can reach; they are library entry
# points for deployments that have one, and take its JDBC URL and properties.


GOLD_TABLES = ("dim_location", "dim_vehicle", "dim_utility", "fact_ev_registrations")


def write_gold_to_database(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table_names: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace the database copies of the four gold tables and read the fact table back.

    The gold tables are built once and written to the table root first, so
    every database write reads the same files; each table is written with
    batched inserts, one connection per partition.
    """
    names = table_names or {t: t for t in GOLD_TABLES}
    written = _written_gold(spark, tables_dir)
    for name in GOLD_TABLES:
        write_jdbc(written[name], url, names[name], mode="overwrite", properties=properties)
    return read_jdbc(spark, url, names["fact_ev_registrations"], properties)


def land_exports_to_database(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str,
    batches: dict[str, tuple[str, object]],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append the pending exports to a landing table in a database; read the new batches back.

    ``batches`` maps each file name to its batch id and load time.
    """
    h, r = headers(spark, tables_dir), export_rows(spark, tables_dir)
    landed = exports.land_exports(h, r, exports.batch_plan(spark, batches))
    write_jdbc(landed.select(*reg.LANDING_SCHEMA.fieldNames()), url, table, mode="append", properties=properties)
    ids = [b for b, _ in batches.values()]
    return read_jdbc(spark, url, table, properties).where(F.col(reg.BATCH_ID).isin(ids))
