"""Export files: a column header plus positional rows, decoded into records and landed.

An export is one JSON document whose header (``meta.view.columns``) names the
cells of every row in ``data``. The first eight cells of a row are metadata;
the business cells follow in header order. Here an export is represented by
two tables, which ``read_envelope`` also produces from the JSON files:

* headers: ``file_name``, ``columns`` (array of ``fieldName``/``dataTypeName``);
* rows: ``file_name``, ``row_index``, ``cells`` (array of text).

All decoding works on arrays inside Spark expressions. The header of a file
is reduced once (one row per file) and joined to the rows by file name; a
header table has one row per export file, which bounds its size, so it is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.columns import bounded_text, surrogate_key
from snapmart.operators.extract import Field, extract_from_map

META_TYPE = "meta_data"
META_CELLS = 8
MIN_CELLS = 6
# 1-based cell positions of the two metadata values kept in every record.
ROW_ID_CELL = 2
UPDATED_AT_CELL = 6
ROW_ID_KEY = "socrata_id"
UPDATED_AT_KEY = "socrata_updated_at"
# Export file names carry their download time: ev_data_<yyyyMMdd_HHmmss>.json.
FILE_TIME_PATTERN = r"_(\d{8}_\d{6})\.json$"
FILE_TIME_FORMAT = "yyyyMMdd_HHmmss"

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField(
            "columns",
            T.ArrayType(
                T.StructType(
                    [T.StructField("fieldName", T.StringType()), T.StructField("dataTypeName", T.StringType())]
                )
            ),
        ),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)
ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
PLAN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("el_batch_id", T.StringType()),
        T.StructField("el_loaded_timestamp", T.TimestampNTZType()),
    ]
)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HEADER_SCHEMA).parquet(path)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROWS_SCHEMA).parquet(path)


# Shape of an export document as published: header under meta.view.columns, rows under data.
_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField(
                        "view",
                        T.StructType(
                            [
                                T.StructField("columns", HEADER_SCHEMA["columns"].dataType),
                                T.StructField("createdAt", T.LongType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


def read_envelope(spark: SparkSession, paths: str | Sequence[str], partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read whole JSON export documents into (headers, rows).

    Each document is one multi-line JSON value, so one file is one input row
    until its ``data`` array is exploded; the rows are then repartitioned so
    later stages run in parallel. Cells are read as text: numbers keep their
    digits and nested values become their JSON text. A malformed document
    fails the read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.schema(_ENVELOPE_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(paths)
        .withColumn("file_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    )
    headers = raw.select(
        "file_name",
        F.col("meta.view.columns").alias("columns"),
        (
            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.col("meta.view.createdAt"))
        ).alias("exported_at"),
    )
    rows = raw.select("file_name", F.posexplode("data").alias("row_index", "cells")).select(
        "file_name", F.col("row_index").cast("bigint").alias("row_index"), "cells"
    )
    rows = rows.repartition(partitions) if partitions else rows.repartition("file_name", "row_index")
    return headers, rows


def _business_entries(columns: Column) -> Column:
    return F.filter(columns, lambda c: ~c.getField("dataTypeName").eqNullSafe(F.lit(META_TYPE)))


def discover_columns(headers: DataFrame) -> DataFrame:
    """One row per business column of each file: 1-based position, field name and declared type."""
    entries = headers.select("file_name", F.posexplode(_business_entries(F.col("columns"))).alias("pos", "c"))
    return entries.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.fieldName").alias("field_name"),
        F.col("c.dataTypeName").alias("data_type_name"),
    )


def header_layout(headers: DataFrame) -> DataFrame:
    """Per file, the business names in cell order and where each kept field reads its cell.

    ``(file_name, names, fields)``: ``fields`` lists every distinct business
    name except the two kept metadata keys, in order of first appearance,
    with all the 1-based positions it holds, last first. Working this out
    once per file (a handful of header rows) leaves each data row a single
    pass over its fields.
    """
    names = F.transform(_business_entries(F.col("columns")), lambda c: c.getField("fieldName"))
    meta_keys = F.array(F.lit(ROW_ID_KEY), F.lit(UPDATED_AT_KEY))
    with_names = headers.select("file_name", names.alias("names"))
    fields = F.transform(
        F.filter(F.array_distinct("names"), lambda k: ~F.array_contains(meta_keys, k)),
        lambda k: F.struct(
            k.alias("k"),
            F.reverse(
                F.filter(
                    F.sequence(F.lit(1), F.greatest(F.size("names"), F.lit(1))),
                    lambda i: F.element_at("names", i) == k,
                )
            ).alias("ps"),
        ),
    )
    return with_names.select("file_name", "names", fields.alias("fields"))


def _record(names: Column, fields: Column, cells: Column) -> Column:
    """Map of business name to cell text plus the two kept metadata values.

    Names pair with cells from position 9 on, stopping at the shorter list; a
    repeated name keeps its last pairing. The metadata values replace any
    business field of the same name.
    """
    n = F.greatest(F.least(F.size(names), F.size(cells) - F.lit(META_CELLS)), F.lit(0))
    chosen = F.transform(
        fields,
        lambda f: F.struct(
            f.getField("k").alias("key"),
            F.try_element_at(F.filter(f.getField("ps"), lambda p: p <= n), F.lit(1)).alias("p"),
        ),
    )
    entries = F.transform(
        F.filter(chosen, lambda e: e.getField("p").isNotNull()),
        lambda e: F.struct(
            e.getField("key").alias("key"),
            F.element_at(cells, e.getField("p") + F.lit(META_CELLS)).alias("value"),
        ),
    )
    meta = F.array(
        F.struct(F.lit(ROW_ID_KEY).alias("key"), F.element_at(cells, ROW_ID_CELL).alias("value")),
        F.struct(F.lit(UPDATED_AT_KEY).alias("key"), F.element_at(cells, UPDATED_AT_CELL).alias("value")),
    )
    record = F.map_from_entries(F.concat(entries, meta))
    return F.when(
        F.size(cells) < MIN_CELLS,
        F.raise_error(F.concat(F.lit("export row has fewer than 6 cells: "), F.to_json(cells))).cast(
            "map<string,string>"
        ),
    ).otherwise(record)


def _missing(what: str, kind: str) -> Column:
    name = F.coalesce("file_name", F.lit("(no name)"))
    return F.raise_error(F.concat(F.lit(f"export file without a {what}: "), name)).cast(kind)


def decode_rows(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """``(file_name, row_index, record)`` for every row, decoded by its own file's header.

    A row whose file has no header fails the read.
    """
    layout = F.broadcast(header_layout(headers))
    joined = rows.join(layout, "file_name", "left")
    record = F.when(F.col("names").isNull(), _missing("header", "map<string,string>")).otherwise(
        _record(F.col("names"), F.col("fields"), F.col("cells"))
    )
    return joined.select("file_name", "row_index", record.alias("record"))


def uuid_from_text(c: Column) -> Column:
    """A name-based (version 3 layout) lower-case hyphenated UUID from the MD5 of the text."""
    h = F.md5(c)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def file_time(file_name: Column) -> Column:
    """The download time written in an export file name, as a timestamp without zone (NULL if absent)."""
    text = F.regexp_extract(file_name, FILE_TIME_PATTERN, 1)
    return F.when(text != "", F.to_timestamp_ntz(text, F.lit(FILE_TIME_FORMAT)))


def batch_plan_from_names(headers: DataFrame, salt: str = "") -> DataFrame:
    """One batch per export file: id from the file name, load time from the time in the name.

    The id is the same on every rerun and differs between files; ``salt``
    gives a deliberate reload of the same file a different id.
    """
    return headers.select(
        "file_name",
        uuid_from_text(F.concat(F.lit(salt), F.col("file_name"))).alias("el_batch_id"),
        file_time(F.col("file_name")).alias("el_loaded_timestamp"),
    )


def batch_plan(spark: SparkSession, batches: dict[str, tuple[str, object]]) -> DataFrame:
    """Batch plan from explicit ``{file_name: (batch_id, loaded_at)}`` parameters."""
    return spark.createDataFrame(
        [(f, b, t) for f, (b, t) in batches.items()], PLAN_SCHEMA
    )


def _stamp(decoded: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each file's batch lineage; a row whose file has no batch or no load time fails."""
    loaded = F.coalesce("el_loaded_timestamp", _missing("planned load time", "timestamp_ntz"))
    stamped = decoded.join(F.broadcast(plan), "file_name", "left").withColumn("el_loaded_timestamp", loaded)
    return stamped.withColumn("el_loaded_date", F.to_date("el_loaded_timestamp"))


def land_exports(headers: DataFrame, rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Landing rows for pending exports: one JSON record per export row with its file's batch lineage.

    ``plan`` has one row per file (``file_name``, ``el_batch_id``,
    ``el_loaded_timestamp``); every row of a file shares them. The record
    keeps NULL cells as JSON null.
    """
    decoded = _stamp(decode_rows(headers, rows), plan)
    return decoded.select(
        F.to_json("record").alias("value"),
        "el_loaded_timestamp",
        "el_loaded_date",
        F.col("file_name").alias("el_input_filename"),
        "el_batch_id",
    )


def type_exports(
    headers: DataFrame,
    rows: DataFrame,
    plan: DataFrame,
    fields: Sequence[Field],
    key: Sequence[str],
    filename_limit: int,
) -> DataFrame:
    """Typed rows straight from export rows, skipping the JSON text of a landing table."""
    decoded = _stamp(decode_rows(headers, rows), plan)
    typed = extract_from_map(
        decoded,
        "record",
        fields,
        keep=(
            F.col("el_batch_id"),
            F.col("el_loaded_timestamp"),
            F.col("el_loaded_date"),
            bounded_text("file_name", filename_limit).alias("el_input_filename"),
        ),
    )
    return typed.select(surrogate_key(*key).alias("surrogate_key"), *typed.columns)


def malformed_rows(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose cell count differs from 8 plus their file's business columns, with the unfilled names."""
    layout = F.broadcast(header_layout(headers))
    joined = rows.join(layout, "file_name", "inner")
    expected = (F.size("names") + F.lit(META_CELLS)).cast("int")
    actual = F.size("cells").cast("int")
    filled = F.greatest(actual - F.lit(META_CELLS), F.lit(0))
    missing = F.filter(F.col("names"), lambda x, i: i >= filled)
    out = joined.select("file_name", "row_index", expected.alias("expected_cells"), actual.alias("actual_cells"), missing.alias("missing_fields"))
    return out.where(F.col("expected_cells") != F.col("actual_cells"))


def header_drift(headers: DataFrame) -> DataFrame:
    """Business columns added, removed or moved between each file and the file before it by name."""
    files = headers.select("file_name").distinct()
    w = Window.orderBy("file_name")
    pairs = files.withColumn("previous_file", F.lag("file_name").over(w)).where(F.col("previous_file").isNotNull())
    cols = discover_columns(headers).select("file_name", "field_name", "position")
    new = pairs.join(cols, "file_name").select("file_name", "previous_file", "field_name", F.col("position").alias("new_position"))
    old = pairs.join(cols.withColumnRenamed("file_name", "previous_file"), "previous_file").select(
        "file_name", "previous_file", "field_name", F.col("position").alias("old_position")
    )
    both = new.join(old, ["file_name", "previous_file", "field_name"], "full_outer")
    change = (
        F.when(F.col("old_position").isNull(), F.lit("added"))
        .when(F.col("new_position").isNull(), F.lit("removed"))
        .when(F.col("old_position") != F.col("new_position"), F.lit("moved"))
    )
    return both.select(
        "file_name", "previous_file", "field_name", change.alias("change"), "old_position", "new_position"
    ).where(F.col("change").isNotNull())


def late_files(headers: DataFrame, newest_loaded: Column) -> DataFrame:
    """Export files whose download time is at or before the newest landed load time."""
    ft = file_time(F.col("file_name"))
    return headers.select(
        "file_name",
        ft.alias("file_time"),
        newest_loaded.alias("newest_loaded"),
    ).withColumn(
        "late", F.coalesce(F.col("newest_loaded").isNotNull() & (F.col("file_time") <= F.col("newest_loaded")), F.lit(False))
    )
