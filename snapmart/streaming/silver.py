"""Latest version of every vehicle, kept up to date from a stream of landing rows.

Each micro-batch adds the best version of each of its own vehicles to a stored log and
reads nothing else, so it costs as much as its own rows. Readers rank what the log
holds. So that they never rank much more than one row for each vehicle, ``MERGED``
folders of one level are merged into one of the next level; a row is written again only
once for each level. Because the ranking looks only at the update time and the load
time, the result doesn't depend on how rows were grouped or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.snapshots import latest_per_key
from snapmart.plans import registrations as reg
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.landing import read_landing_stream
from snapmart.streaming.stored import stream_into

VERSIONS = "vehicle_versions"
LEVEL, MERGED = "_level", 8


def _best(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, [reg.VEHICLE_ID], reg.VERSION_ORDER)


def add_versions(store: Warehouse, rows: DataFrame) -> None:
    """Add the best versions in landing rows to the log, and merge levels that are full."""
    best, level, parts = _best(reg.silver_columns(reg.bronze(rows))), 0, []
    while True:
        store.write(VERSIONS, best.withColumn(LEVEL, F.lit(level)), partition_by=(LEVEL,), parts=parts)
        parts = [f"{LEVEL}={level}"]
        if sum(f.endswith(f"/{parts[0]}") for f in store.folders(VERSIONS)) < MERGED:
            return
        best, level = _best(store.read(VERSIONS, parts)), level + 1


def latest_vehicles(store: Warehouse) -> DataFrame:
    """The best version of each vehicle that the log has seen."""
    return _best(store.read(VERSIONS)).select(*reg.SILVER_COLUMNS)


def stream_latest_vehicles(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Add newly landed rows to the log of versions in a stored warehouse; return the latest of each vehicle."""
    store = Warehouse(spark, store_path)
    if VERSIONS not in store:
        add_versions(store, spark.createDataFrame([], reg.LANDING_SCHEMA))
    stream_into(store, VERSIONS, read_landing_stream(spark, landing_path, files_per_trigger), add_versions, available_now)
    return latest_vehicles(store)
