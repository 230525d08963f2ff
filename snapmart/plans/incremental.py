"""Incremental loads of bronze and silver.

Both steps read the target's newest load time (one small aggregate), take
only what is strictly newer from their source, and produce the whole target
afterwards as a plan. Callers write that plan to a new folder and switch to
it, so a run that stops half way leaves the previous target in place and a
rerun starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.snapshots import newer_than_target, refresh_latest
from snapmart.plans import registrations as reg
from snapmart.sources.tables import delete_insert


def _incoming_batches(newer: DataFrame) -> list[str]:
    """Ids of the batches in ``newer``: one per landed file, a short list.

    Filtering by this list prunes the bronze partitions statically and keeps
    whole batches, which are large by nature, out of any shuffle by batch id.
    """
    return [r[0] for r in newer.select(reg.BATCH_ID).distinct().collect()]


def bronze_changes(target: DataFrame | None, landing: DataFrame) -> DataFrame:
    """The batches an incremental bronze load writes, complete: old rows kept plus new rows.

    New rows are the landing rows loaded strictly after the target's newest
    load, typed as in a full build. The surrogate key hashes (vehicle,
    batch), so a new row can only replace target rows of its own batch: the
    delete reads only the target's partitions of the incoming batches and the
    rest of the target is neither read nor rewritten.
    """
    newer = newer_than_target(landing, target, reg.LOADED_AT)
    new_rows = reg.bronze(newer)
    if target is None:
        return new_rows
    incoming = _incoming_batches(newer)
    same_batches = target.where(F.col(reg.BATCH_ID).isin(incoming)).select(*reg.BRONZE_COLUMNS)
    return delete_insert(same_batches, new_rows, ["surrogate_key"])


def bronze_increment(target: DataFrame | None, landing: DataFrame) -> DataFrame:
    """The whole bronze target after adding landing batches loaded strictly after its newest load.

    Target rows whose surrogate key occurs among the new rows are deleted and
    every new row is inserted, repeats included. A missing or empty target is
    a first run over all of landing. Writers that keep bronze partitioned by
    batch only need ``bronze_changes``.
    """
    changes = bronze_changes(target, landing)
    if target is None:
        return changes
    incoming = _incoming_batches(newer_than_target(landing, target, reg.LOADED_AT))
    untouched = target.where(~F.col(reg.BATCH_ID).isin(incoming) | F.col(reg.BATCH_ID).isNull())
    return untouched.select(*reg.BRONZE_COLUMNS).unionByName(changes)


def silver_increment(target: DataFrame | None, bronze_rows: DataFrame) -> DataFrame:
    """The silver target after re-ranking the vehicles seen in bronze rows newer than it.

    Each touched vehicle is ranked over its whole bronze history and its
    winner replaces the target row; untouched vehicles keep theirs.
    """
    history = reg.silver_columns(bronze_rows)
    return refresh_latest(
        None if target is None else target.select(*reg.SILVER_COLUMNS),
        history,
        [reg.VEHICLE_ID],
        reg.VERSION_ORDER,
        reg.LOADED_AT,
    )
