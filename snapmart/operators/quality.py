"""Data-quality checks that return their violations.

Each check passes when it finds nothing. What counts as one violation
differs by check, following common data-test conventions:

* not null: one per NULL row (an empty string passes);
* unique: one per repeated non-NULL value;
* unique combination: one per repeated tuple, NULLs comparing equal;
* accepted values: one per distinct unlisted non-NULL value;
* relationship: one per child row whose non-NULL key has no parent.

``quality_report`` runs a list of rules over a set of tables and returns one
row per rule. All not-null rules of a table share a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Key tuples that occur more than once, with their row count; NULLs compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def check_unique(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once."""
    return duplicate_keys(df.where(F.col(col).isNotNull()), [col], name)


def check_unique_combination(df: DataFrame, cols: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Tuples of ``cols`` that occur more than once; NULLs compare equal."""
    return duplicate_keys(df, cols, name)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``, with their row count."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``pk`` of ``parent`` (an anti join)."""
    keys = parent.select(F.col(pk).alias("_parent_key")).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_parent_key"), "left_anti")


check_relationship = orphans


def check_freshness(
    df: DataFrame,
    ts: str,
    as_of: datetime,
    error_after_seconds: int = 30 * 24 * 3600,
) -> DataFrame:
    """One row: newest ``ts``, age in whole seconds and ``pass``/``fail``.

    The age limit compares exact intervals, fractions of a second included;
    an empty table fails. Neither time has a zone, so the session's doesn't matter.
    """
    as_of_lit = F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    newest = df.agg(F.max(F.col(ts)).alias("max_loaded_timestamp"))
    age = as_of_lit - F.col("max_loaded_timestamp")
    status = F.when(
        F.col("max_loaded_timestamp").isNotNull() & (age <= F.make_dt_interval(secs=F.lit(error_after_seconds))),
        F.lit("pass"),
    ).otherwise(F.lit("fail"))
    part = {unit: F.extract(F.lit(unit), age) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    seconds = part["DAY"] * 86_400 + part["HOUR"] * 3_600 + part["MINUTE"] * 60 + part["SECOND"]
    return newest.select("max_loaded_timestamp", F.floor(seconds).cast("bigint").alias("age_seconds"), status.alias("status"))


@dataclass(frozen=True)
class Rule:
    """One declared check on one table.

    ``kind`` is one of ``not_null``, ``unique``, ``unique_combination``,
    ``accepted_values`` and ``relationships``. ``values`` lists accepted
    values; ``parent`` and ``parent_key`` name the referenced table and column.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_key: str | None = None


_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_names", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def _count_rows(df: DataFrame) -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _failure_frame(rule: Rule, failures: DataFrame) -> DataFrame:
    """Reduce a violations frame to one report row with its count."""
    return failures.agg(_count_rows(failures).alias("failures")).select(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.kind).alias("check_name"),
        F.lit(",".join(rule.columns)).alias("column_names"),
        F.col("failures"),
    )


def _orphan_count_frame(rule: Rule, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Orphan rows of a relationship rule, counted per key before the anti join.

    The child is reduced to one row per key with its row count (partial
    aggregation before the shuffle), so a key shared by a large share of
    the rows costs one row per map task; only distinct keys meet the parent.
    """
    fk = rule.columns[0]
    per_key = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    missing = orphans(per_key, fk, parent, rule.parent_key)
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.kind).alias("check_name"),
        F.lit(",".join(rule.columns)).alias("column_names"),
        F.col("failures"),
    )


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Run ``rules`` over ``tables``: one row per rule with its failures and status.

    Not-null rules of one table become one aggregation with a ``count_if``
    per column; the other kinds each reduce their violations to a count. Every
    part is a small aggregate, so the union is a handful of rows.
    """
    parts: list[DataFrame] = []
    not_null: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind == "not_null":
            not_null.setdefault(rule.table, []).append(rule)
    for table, table_rules in not_null.items():
        df = tables[table]
        counts = df.agg(
            *[F.count_if(F.col(r.columns[0]).isNull()).cast("bigint").alias(f"c{i}") for i, r in enumerate(table_rules)]
        )
        stack = ", ".join(
            f"'{r.table}', 'not_null', '{r.columns[0]}', c{i}" for i, r in enumerate(table_rules)
        )
        parts.append(
            counts.selectExpr(
                f"stack({len(table_rules)}, {stack}) as (table_name, check_name, column_names, failures)"
            )
        )
    for rule in rules:
        df = tables.get(rule.table)
        if rule.kind == "not_null":
            continue
        if rule.kind == "unique":
            parts.append(_failure_frame(rule, check_unique(df, rule.columns[0])))
        elif rule.kind == "unique_combination":
            parts.append(_failure_frame(rule, check_unique_combination(df, rule.columns)))
        elif rule.kind == "accepted_values":
            parts.append(_failure_frame(rule, check_accepted_values(df, rule.columns[0], rule.values)))
        elif rule.kind == "relationships":
            parent = tables[rule.parent]
            parts.append(_orphan_count_frame(rule, df, parent))
        else:
            raise ValueError(f"unknown check kind: {rule.kind}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select(*[F.col(f.name).cast(f.dataType) for f in _REPORT_SCHEMA.fields])
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return out.withColumn("status", status)


def failing_rows(
    df: DataFrame,
    row_rules: Mapping[str, Column],
    keep: Sequence[str],
) -> DataFrame:
    """Every row breaking at least one rule, with the sorted names of the rules it breaks.

    ``row_rules`` maps a rule name to a boolean column that is true when the
    row breaks it. Rows are not deduplicated.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules.items()])
    failed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return df.select(*keep, failed.alias("failed_rules")).where(F.size("failed_rules") > 0)


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _REPORT_SCHEMA)
