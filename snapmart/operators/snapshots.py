"""Operators over a history of full snapshots.

A history table holds one row per entity and snapshot (batch), each batch
stamped with its load time. These operators pick the latest version of each
entity, keep only what the newest snapshot still holds, refresh such tables
incrementally, and compare snapshots with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, ts: str) -> Column:
    """The greatest value of ``ts`` as a scalar subquery; NULL on empty input.

    The subquery runs once, and its result is used as a constant by the plan
    that embeds it.
    """
    return df.agg(F.max(ts)).scalar()


def newer_than_target(source: DataFrame, target: DataFrame | None, ts: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's newest ``ts``.

    A missing or empty target counts as a first run and keeps every row.
    """
    if target is None:
        return source
    mark = high_water_mark(target, ts)
    return source.where(mark.isNull() | (F.col(ts) > mark))


def version_order(order: Sequence[str], nulls_first: bool = True) -> list[Column]:
    """Descending sort on each column, NULL first unless told otherwise."""
    return [F.desc_nulls_first(c) if nulls_first else F.desc_nulls_last(c) for c in order]


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "_version_rank") -> DataFrame:
    """Number each key's versions from 1, newest first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*version_order(order))
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row ranked first per key (top 1 per group).

    The filter sits directly on ``row_number`` so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, which also tames a key that holds many rows.
    """
    ranked = rank_versions(df, keys, order, "_version_rank")
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


def current_snapshot(df: DataFrame, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the table's newest ``ts`` (soft delete of the rest)."""
    return df.where(F.col(ts) == high_water_mark(df, ts))


def soft_deleted(df: DataFrame, ts: str) -> DataFrame:
    """Rows the current snapshot leaves out: those older than the newest ``ts``."""
    return df.where(F.col(ts) < high_water_mark(df, ts))


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def touched_history(history: DataFrame, new_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every version, old or new, of the keys that occur in ``new_rows`` (a semi join).

    Keys match NULL-safely, so NULL keys, which rank as one group, are
    re-ranked together too.
    """
    touched = new_rows.select(*keys).distinct()
    return history.join(touched, _null_safe(history, touched, keys), "left_semi")


def refresh_latest(
    target: DataFrame | None,
    history: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
) -> DataFrame:
    """Incrementally refresh a latest-version table.

    Keys seen in ``history`` rows newer than the target's newest ``ts`` are
    re-ranked over their whole history; their winners replace the target's
    rows, and all other target rows stay. A missing or empty target is a
    first run over the whole history.
    """
    new_rows = newer_than_target(history, target, ts)
    winners = latest_per_key(touched_history(history, new_rows, keys), keys, order)
    if target is None:
        return winners.select(*history.columns)
    winners = winners.select(*target.columns)
    replaced = winners.select(*keys)
    kept = target.join(replaced, _null_safe(target, replaced, keys), "left_anti")
    return kept.unionByName(winners)


def presence(df: DataFrame, keys: Sequence[str], batch: str) -> DataFrame:
    """Distinct (keys, batch) pairs: which entity is present in which snapshot."""
    return df.select(*keys, batch).distinct()


def snapshot_diff(previous: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots by key: ``added``, ``removed`` or ``retained``.

    Both inputs are reduced to distinct keys before the full outer join, so
    repeated rows do not multiply.
    """
    p = previous.select(*keys).distinct().withColumn("_in_previous", F.lit(True))
    c = current.select(*keys).distinct().withColumn("_in_current", F.lit(True))
    joined = p.join(c, list(keys), "full_outer")
    status = (
        F.when(F.col("_in_previous").isNull(), F.lit("added"))
        .when(F.col("_in_current").isNull(), F.lit("removed"))
        .otherwise(F.lit("retained"))
    )
    return joined.select(*keys, status.alias("status"))
