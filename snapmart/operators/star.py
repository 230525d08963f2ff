"""Star-schema operators: dimensions with hashed keys, facts, star joins and measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import surrogate_key


def build_dimension(
    df: DataFrame,
    attrs: Sequence[str],
    key: str,
    aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct tuple of ``attrs`` (NULL is a member), keyed by its hash.

    The rows are grouped first and hashed after, so the hash runs once per
    dimension row. Grouping uses partial aggregation before the shuffle, so a
    tuple that holds a large share of the rows costs one row per map task.
    """
    if aggs:
        grouped = df.groupBy(*attrs).agg(*[c.alias(n) for n, c in aggs.items()])
    else:
        grouped = df.select(*attrs).distinct()
    extra = list(aggs) if aggs else []
    return grouped.select(surrogate_key(*attrs).alias(key), *attrs, *extra)


def build_fact(
    df: DataFrame,
    keep: Sequence[str],
    dimensions: Mapping[str, Sequence[str]],
    measure: str,
) -> DataFrame:
    """One row per input row with its dimension keys recomputed by hashing (no lookup join)."""
    keys = [surrogate_key(*attrs).alias(name) for name, attrs in dimensions.items()]
    return df.select(*keep, *keys, F.lit(1).alias(measure))


def join_star(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Many-to-one inner joins of the fact to each dimension on its key column.

    Join strategy is left to Spark's planner and adaptive execution: a small
    dimension is broadcast from measured sizes, a large one is shuffled.
    """
    out = fact
    for key, dim in dimensions.items():
        out = out.join(dim, key, "inner")
    return out


def measure_by(star: DataFrame, attrs: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Sum ``measure`` by the given attributes, as a ``bigint``."""
    total = F.sum(measure).cast("bigint").alias(name or measure)
    return star.groupBy(*attrs).agg(total)


def period_change(
    df: DataFrame,
    period: str,
    measure: str,
    by: Sequence[str] = (),
    step: int = 1,
) -> DataFrame:
    """Change of ``measure`` against the period ``step`` before, within each ``by`` group.

    ``previous`` is the measure of exactly ``period - step``; when that period
    is absent, previous, change and percent are NULL. Percent is
    ``100 * change / previous`` (NULL when previous is 0).

    The input is an aggregate with one row per (by, period), so the window
    partitions hold few rows. A self join on ``period - step`` would also do;
    the window avoids a second shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(period))
    prev_period = F.lag(F.col(period)).over(w)
    prev_value = F.lag(F.col(measure)).over(w)
    previous = F.when(prev_period == F.col(period) - F.lit(step), prev_value)
    out = df.withColumn("previous", previous)
    change = F.col(measure) - F.col("previous")
    percent = F.try_divide(change.cast("double") * F.lit(100.0), F.col("previous").cast("double"))
    percent = F.when(F.col("previous") == 0, F.lit(None).cast("double")).otherwise(percent)
    return out.withColumn("change", change).withColumn("percent", percent)


def rollup_star(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    measure: str,
    name: str = "registrations",
    uses: Sequence[str] = (),
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Sum ``measure`` of the star schema by dimension attributes, aggregating before joining.

    The result equals grouping ``join_star(fact, dimensions)`` by ``by``, but
    the fact is first reduced to one row per combination of the dimension keys
    that hold a needed attribute (``by`` plus ``uses``, the attributes read by
    ``aggs``). Only those dimensions are joined, each to the reduced fact, so the
    join moves a fraction of the fact's rows however large it grows.

    In ``aggs``, ``_measure`` is the summed measure and ``_rows`` the number of
    fact rows behind each reduced row; an aggregate that counts star rows must
    sum ``_rows``.
    """
    needed = set(by) | set(uses)
    keys = [k for k, dim in dimensions.items() if needed & (set(dim.columns) - {k})]
    fact_attrs = [a for a in needed if a in fact.columns and all(a not in d.columns for d in dimensions.values())]
    reduced = fact.groupBy(*keys, *fact_attrs).agg(
        F.sum(measure).alias("_measure"), F.count(F.lit(1)).alias("_rows")
    )
    out = reduced
    for key in keys:
        dim = dimensions[key]
        cols = [c for c in dim.columns if c in needed and c != key]
        out = out.join(dim.select(key, *cols), key, "inner")
    return out.groupBy(*by).agg(F.sum("_measure").cast("bigint").alias(name), *aggs)


def rank_within(df: DataFrame, by: Sequence[str], value: str, top: int, name: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending) within ``by`` is at most ``top``; ties kept.

    The filter sits directly on ``rank()``, so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards only its
    local top rows per group (ties included), also when ``by`` is empty.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    ranked = df.withColumn(name, F.rank().over(w))
    return ranked.where(F.col(name) <= top).withColumn(name, F.col(name).cast("int"))
