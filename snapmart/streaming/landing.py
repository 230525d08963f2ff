"""Streams over the landing table and over pending export rows.

* ``stream_typed_landing``: type landing rows into stored bronze as they
  arrive, each exactly once.
* ``stream_batch_inventory``: per micro-batch, count rows per (batch,
  vehicle) and write those partial counts; the per batch summary adds them
  up, so it is the same whatever the grouping of arrivals.
* ``stream_land_exports``: decode export rows into landing records; a file
  gets one batch id and one load time when its first row is seen, kept in a
  small registry of files so later micro-batches and restarts reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.plans import history
from snapmart.plans import registrations as reg
from snapmart.plans import warehouse as stored
from snapmart.sources import exports
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.micro_batches import (
    MICRO_BATCH,
    ensure_table,
    read_table,
    stream_source_path,
    write_micro_batch,
)
from snapmart.streaming.stored import run_stream, stream_into

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(reg.BATCH_ID, T.StringType()),
        T.StructField(reg.VEHICLE_ID, T.LongType()),
        T.StructField("_rows", T.LongType()),
        T.StructField("_undated", T.LongType()),
        T.StructField("el_input_filename", T.StringType()),
        T.StructField(reg.LOADED_AT, T.TimestampNTZType()),
        T.StructField("el_loaded_date", T.DateType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("el_batch_id", T.StringType()),
        T.StructField("el_loaded_timestamp", T.TimestampNTZType()),
    ]
)


def read_landing_stream(spark: SparkSession, landing_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a stream of rows, with the declared landing schema."""
    reader = spark.readStream.schema(reg.LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(landing_path))


def add_typed(store: Warehouse, rows: DataFrame) -> None:
    """Add landing rows, typed, to stored bronze."""
    store.write(stored.BRONZE, reg.bronze(rows), add=True, partition_by=stored.BY_BATCH)


def stream_typed_landing(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Type every landing row into the bronze table of a stored warehouse exactly once; return that table.

    Rows are typed as in a full bronze build, whatever their load time, and
    stored by batch like the batch-built table.
    """
    store = Warehouse(spark, store_path)
    if stored.BRONZE not in store:
        add_typed(store, spark.createDataFrame([], reg.LANDING_SCHEMA))
    stream_into(store, "typed_landing", read_landing_stream(spark, landing_path, files_per_trigger), add_typed, available_now)
    return store.read(stored.BRONZE).select(*reg.BRONZE_COLUMNS)


def stream_batch_inventory(
    spark: SparkSession,
    landing_path: str,
    counts_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep partial per (batch, vehicle) counts per micro-batch; return the per batch summary.

    The state lives in ``counts_path``: each micro-batch writes the counts of
    its own rows, pre-aggregated, as its own partition. The summary sums
    them per pair and then per batch, so it never counts a row twice even
    when a micro-batch is replayed.
    """
    ensure_table(spark, counts_path, COUNTS_SCHEMA)

    def write_counts(rows: DataFrame, micro_batch: int) -> None:
        counts = history.vehicle_batch_counts(rows).select(*COUNTS_SCHEMA.fieldNames())
        write_micro_batch(counts, counts_path, micro_batch)

    writer = (
        read_landing_stream(spark, landing_path, files_per_trigger)
        .writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", checkpoint)
    )
    run_stream(writer, available_now)
    return batch_inventory_from_counts(spark, counts_path)


def batch_inventory_from_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The per batch landing summary from the partial counts written so far."""
    counts = read_table(spark, counts_path, COUNTS_SCHEMA).drop(MICRO_BATCH)
    return history.inventory_from_counts(history.merge_vehicle_batch_counts(counts))


def utc_now():
    """The query's start time as a UTC timestamp without zone, like the landing table's."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")


def _register_new_files(
    spark: SparkSession, rows: DataFrame, registry_path: str, micro_batch: int, earlier: DataFrame | None
) -> DataFrame:
    """Batch id and load time for every file in ``rows``; files seen for the first time are added.

    A new file's load time is the processing time, pushed past every load
    time already given out or found in the landing rows ``earlier``, with files new in the same micro-batch a
    millisecond apart in file-name order; its batch id is a UUID from the
    file name and that time. The registry holds one row per file.
    """
    registry = read_table(spark, registry_path, REGISTRY_SCHEMA)
    known = registry.where(F.col(MICRO_BATCH) < F.lit(micro_batch)).drop(MICRO_BATCH)
    given = known.select(reg.LOADED_AT)
    if earlier is not None:
        given = given.unionByName(earlier.select(reg.LOADED_AT))
    floor = given.agg(F.max(reg.LOADED_AT)).scalar()
    files = rows.select("file_name").distinct()
    fresh = files.join(known.select("file_name"), "file_name", "left_anti")
    now = utc_now()
    base = F.greatest(now, F.coalesce(floor + F.expr("INTERVAL 1 MILLISECOND"), now))
    order = Window.orderBy("file_name")
    fresh = fresh.select(
        "file_name",
        (base + F.make_dt_interval(secs=(F.row_number().over(order) - 1) / F.lit(1000))).alias(
            "el_loaded_timestamp"
        ),
    )
    fresh = fresh.select(
        "file_name",
        exports.uuid_from_text(
            F.concat_ws("@", F.col("file_name"), F.col("el_loaded_timestamp").cast("string"))
        ).alias("el_batch_id"),
        "el_loaded_timestamp",
    )
    write_micro_batch(fresh, registry_path, micro_batch)
    written = read_table(spark, registry_path, REGISTRY_SCHEMA)
    return written.where(F.col(MICRO_BATCH) <= F.lit(micro_batch)).drop(MICRO_BATCH)


def stream_land_exports(
    spark: SparkSession,
    headers: DataFrame,
    rows_path: str,
    landing_path: str,
    registry_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Land export rows as they arrive; return every row landed so far.

    ``headers`` is read whole (one small row per file). Each micro-batch
    first fixes the batch of every file it touches (reusing the registry),
    then writes its landing records as its own partition of
    ``landing_path``, so a replayed micro-batch replaces its own rows.
    """
    ensure_table(spark, registry_path, REGISTRY_SCHEMA)
    ensure_table(spark, landing_path, reg.LANDING_SCHEMA)
    header_rows = headers.select("file_name", "columns").cache()

    def land(rows: DataFrame, micro_batch: int) -> None:
        rows = rows.persist()
        try:
            plan = _register_new_files(spark, rows, registry_path, micro_batch, earlier)
            landed = exports.land_exports(header_rows, rows, plan).select(*reg.LANDING_SCHEMA.fieldNames())
            write_micro_batch(landed, landing_path, micro_batch)
        finally:
            rows.unpersist()

    reader = spark.readStream.schema(exports.ROWS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (
        reader.parquet(stream_source_path(rows_path))
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
    )
    run_stream(writer, available_now)
    header_rows.unpersist()
    return read_landing_table(spark, landing_path)


def read_landing_table(spark: SparkSession, landing_path: str) -> DataFrame:
    """Rows of a stream-landed table in the landing schema."""
    return read_table(spark, landing_path, reg.LANDING_SCHEMA).select(*reg.LANDING_SCHEMA.fieldNames())
