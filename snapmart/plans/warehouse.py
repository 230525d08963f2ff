"""Changes to a stored register: new batches, late batches, and batches taken back.

Landing and bronze are stored by batch, so a new batch only adds folders and a batch
taken back only removes its own. Silver is stored in buckets of vehicles. It holds the
best version of each vehicle so far, which is all that a new batch has to be compared
with, in whatever order batches come in, and only the buckets of vehicles in the
batch are written. Gold is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.snapshots import latest_per_key, touched_history
from snapmart.plans import registrations as reg
from snapmart.plans.reports import Gold
from snapmart.plans.totals import update_totals
from snapmart.sources.warehouse import Warehouse

LANDING, BRONZE, SILVER, CURRENT = "ev_raw_data", "bronze_ev_data", "silver_ev_data", "current_vehicles"
REMOVED = "removed_batches"
BY_BATCH = ("el_loaded_date", reg.BATCH_ID)
BUCKET, BUCKETS = "_bucket", 64


def gold(store: Warehouse) -> Gold:
    """The stored gold tables, for any report."""
    return Gold(*(store.read(n) for n in ("dim_location", "dim_vehicle", "dim_utility", "fact_ev_registrations")))


def _in_buckets(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(reg.VEHICLE_ID), F.lit(BUCKETS)).cast("int"))


def _buckets_of(rows: DataFrame) -> list[str]:
    return [f"{BUCKET}={r[0]}" for r in _in_buckets(rows).select(BUCKET).distinct().collect()]  # at most BUCKETS rows


def update_silver(store: Warehouse, touched: DataFrame, versions: DataFrame, without: str | None = None) -> None:
    """Rank stored silver again together with ``versions``, in the buckets of ``touched`` vehicles alone.

    Silver rows of the batch ``without`` don't take part.
    """
    buckets, old = _buckets_of(touched), None
    if SILVER in store:
        old = store.read(SILVER, buckets)
        versions = (old.where(F.col(reg.BATCH_ID) != without) if without else old).unionByName(versions)
    best = latest_per_key(versions, [reg.VEHICLE_ID], reg.VERSION_ORDER)
    # One file for each bucket, however many tasks rank.
    new = store.write(SILVER, _in_buckets(best).repartition(BUCKET), partition_by=(BUCKET,), parts=buckets)
    update_totals(store, SILVER, old, new)


def replace_gold(store: Warehouse) -> None:
    current = store.write(CURRENT, reg.current(store.read(SILVER)))
    for name, rows in reg.gold(current).items():
        store.write(name, rows)


def has_batch(store: Warehouse, batch: str) -> bool:
    """Whether the batch was ever landed, taken back since or not."""
    return batch in store.removed or any(f"{reg.BATCH_ID}={batch}" in f.split("/") for f in store.folders(LANDING))


def add_batches(store: Warehouse, landed: DataFrame, commit: bool = True) -> None:
    """Add landing rows of new batches, older or newer than the stored ones, to every layer.

    The first call builds the warehouse. The tables change together at the end, or
    without ``commit`` when the caller commits them with tables of its own.
    """
    new = store.write(LANDING, landed.select(*reg.LANDING_SCHEMA.fieldNames()), add=True, partition_by=BY_BATCH)
    versions = reg.silver_columns(store.write(BRONZE, reg.bronze(new), add=True, partition_by=BY_BATCH))
    update_silver(store, versions, versions)
    replace_gold(store)
    if commit:
        store.commit()


def newest_batch(store: Warehouse) -> str | None:
    """The batch with the newest load time ever landed, taken back since or not."""
    landed = store.read(LANDING).select(reg.BATCH_ID, reg.LOADED_AT)
    if REMOVED in store:
        landed = landed.unionByName(store.read(REMOVED))
    return landed.agg(F.max_by(reg.BATCH_ID, reg.LOADED_AT)).first()[0]


def take_back(store: Warehouse, batch: str, commit: bool = True) -> None:
    """Leave every table as if the batch had never been landed.

    Only vehicles whose silver version came from the batch are ranked again. A
    batch that was taken back already, or never landed, changes nothing.
    """
    if batch in store.removed or not has_batch(store, batch):
        return
    part = f"{reg.BATCH_ID}={batch}"
    loaded = store.read(LANDING, [part]).select(reg.BATCH_ID, reg.LOADED_AT).distinct()
    store.write(REMOVED, loaded, add=True)
    store.removed.append(batch)
    for name in (LANDING, BRONZE):
        store.remove(name, part)
    lost = store.read(SILVER).where(F.col(reg.BATCH_ID) == batch)
    history = touched_history(reg.silver_columns(store.read(BRONZE)), lost, [reg.VEHICLE_ID])
    update_silver(store, lost, history, without=batch)
    replace_gold(store)
    if commit:
        store.commit()
