"""The whole warehouse refresh as one job.

Order of work: land the pending exports into the landing table, check that
the landing table is fresh, then build bronze, silver and the four gold
tables in layer order. After each layer is written its declared checks run;
the first layer with a failing check is left written and stops the run, so
no later layer is built from data that failed. The result lists the
freshness check and every check that ran, in the quality report's form.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.quality import check_freshness, quality_report
from snapmart.operators.snapshots import newer_than_target
from snapmart.plans import registrations as reg
from snapmart.plans import warehouse as stored
from snapmart.sources import exports
from snapmart.sources.tables import append_landing, new_location, overwrite_layer
from snapmart.sources.warehouse import Warehouse

LAYERS = (
    ("bronze", ("bronze_ev_data",)),
    ("silver", ("silver_ev_data",)),
    ("gold", ("dim_location", "dim_vehicle", "dim_utility", "fact_ev_registrations")),
)


def freshness_row(landing: DataFrame, as_of: datetime) -> DataFrame:
    """The freshness check in quality report form: failures 0 when fresh, 1 when stale."""
    checked = check_freshness(landing, reg.LOADED_AT, as_of)
    failed = (F.col("status") != F.lit("pass")).cast("bigint")
    return checked.select(
        F.lit("ev_raw_data").alias("table_name"),
        F.lit("freshness").alias("check_name"),
        F.lit(reg.LOADED_AT).alias("column_names"),
        failed.alias("failures"),
        F.col("status"),
    )


def refresh_warehouse(
    spark: SparkSession,
    landing_paths: list[str],
    headers: DataFrame,
    rows: DataFrame,
    plan: DataFrame,
    root: str,
    as_of: datetime,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the refresh; return the check results and the tables written.

    ``landing_paths`` are the existing landing folders or files; pending
    exports are appended to a landing folder under ``root`` that joins
    them. ``plan`` gives each pending file its batch id and load time.
    """
    pending_landing = f"{root}/landing/ev_raw_data"
    append_landing(exports.land_exports(headers, rows, plan), pending_landing)
    return build_checked(spark, reg.read_landing(spark, *landing_paths, pending_landing), root, as_of)


def build_checked(
    spark: SparkSession, landing: DataFrame, root: str, as_of: datetime
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Check that landing rows are fresh, then build and check layer after layer under ``root``.

    Nothing is built after a failure. Returns the check results and the tables written.
    """
    # Check results are one small row per check; they are gathered as rows so
    # the decision to go on never recomputes a layer.
    fresh = freshness_row(landing, as_of)
    results = spark.createDataFrame(fresh.collect(), fresh.schema)
    written: dict[str, DataFrame] = {}
    if results.first()["failures"] != 0:
        return results, written

    builders: dict[str, Callable[[], dict[str, DataFrame]]] = {
        "bronze": lambda: {"bronze_ev_data": reg.bronze(landing)},
        "silver": lambda: {"silver_ev_data": reg.silver(written["bronze_ev_data"])},
        "gold": lambda: reg.gold(
            overwrite_layer(reg.current(written["silver_ev_data"]), new_location(spark, "gold", "_current", root))
        ),
    }
    for layer, names in LAYERS:
        for name, df in builders[layer]().items():
            written[name] = overwrite_layer(df, new_location(spark, layer, name, root))
        rules = [r for r in reg.QUALITY_RULES if r.table in names]
        layer_checks = quality_report(written, rules)
        layer_checks = spark.createDataFrame(layer_checks.collect(), layer_checks.schema)
        results = results.unionByName(layer_checks)
        if layer_checks.where(F.col("failures") > 0).count() > 0:
            break
    return results, written


CHECKS = "refresh_checks"
CHECK_COLUMNS = ("file_name", "table_name", "check_name", "column_names", "failures", "status")
CHECK_SCHEMA = ", ".join(f"{c} {'long' if c == 'failures' else 'string'}" for c in CHECK_COLUMNS)


def _extend_bronze(store: Warehouse) -> None:
    """Type the landed batches that bronze doesn't hold yet; no other folder is read."""
    part = lambda folder: folder.rsplit("/", 1)[-1]
    missing = set(map(part, store.folders(stored.LANDING))) - set(map(part, store.folders(stored.BRONZE)))
    if missing:
        store.write(stored.BRONZE, reg.bronze(store.read(stored.LANDING, missing)), add=True, partition_by=stored.BY_BATCH)


def _extend_silver(store: Warehouse) -> None:
    """Rank the vehicles in bronze batches newer than silver again."""
    new = reg.silver_columns(newer_than_target(store.read(stored.BRONZE), store.read(stored.SILVER), reg.LOADED_AT))
    stored.update_silver(store, new, new)


EXTEND: dict[str, Callable[[Warehouse], None]] = {
    "bronze": _extend_bronze, "silver": _extend_silver, "gold": stored.replace_gold,
}


def refresh_stored(store: Warehouse, landed: DataFrame, file_name: str, batch: str, as_of: datetime) -> None:
    """Land one export in a stored warehouse, then extend and check layer after layer up to the first that fails.

    Every layer becomes current together with its check results, which cover the whole layer.
    Layers behind a failure stay as they were; a later run makes up for them. A run that
    stopped goes on behind the last layer it finished, and lands its batch only once.
    """
    if not stored.has_batch(store, batch):
        store.write(stored.LANDING, landed.select(*reg.LANDING_SCHEMA.fieldNames()), add=True, partition_by=stored.BY_BATCH)
        store.commit()
    results = store.read(CHECKS).where(F.col(reg.BATCH_ID) == batch).collect() if CHECKS in store else []
    for layer, names in (("landing", (stored.LANDING,)), *LAYERS):
        own = [r for r in results if r.table_name in names]
        if not own:
            if layer == "landing":
                report = freshness_row(store.read(stored.LANDING), as_of)
            else:
                EXTEND[layer](store)
                tables = {n: store.read(n) for n in names}
                report = quality_report(tables, [r for r in reg.QUALITY_RULES if r.table in names])
            report = report.select(F.lit(file_name).alias("file_name"), *report.columns, F.lit(batch).alias(reg.BATCH_ID))
            own = store.write(CHECKS, report.coalesce(1), add=True).collect()  # one row per check
            store.commit()
        if any(r.failures for r in own):
            break


def finished(store: Warehouse, batch: str) -> bool:
    """Whether the run of a batch has reached a failure or the end."""
    rows = store.read(CHECKS).where(F.col(reg.BATCH_ID) == batch) if CHECKS in store else None
    return rows is not None and not rows.where(F.col("failures").cast("boolean") | (F.col("table_name") == LAYERS[-1][1][-1])).isEmpty()
