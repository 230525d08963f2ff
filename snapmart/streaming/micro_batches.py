"""Tables written one micro-batch at a time, safe to replay.

A ``foreachBatch`` writer may run the same micro-batch twice (after a failure
between the write and the checkpoint commit). Each micro-batch therefore
writes its own partition ``micro_batch=<id>`` with dynamic partition
overwrite: a replay replaces exactly what the first attempt wrote, and a
failed attempt leaves only a hidden staging folder that readers ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICRO_BATCH = "micro_batch"


def with_micro_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(MICRO_BATCH, T.LongType())])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty partitioned table at ``path`` unless one is there already."""
    empty = spark.createDataFrame([], with_micro_batch(schema))
    empty.write.mode("append").partitionBy(MICRO_BATCH).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every committed micro-batch partition, with its ``micro_batch`` column."""
    return spark.read.schema(with_micro_batch(schema)).parquet(path)


def write_micro_batch(df: DataFrame, path: str, micro_batch: int) -> None:
    """Write ``df`` as partition ``micro_batch``, replacing that partition only."""
    (
        df.withColumn(MICRO_BATCH, F.lit(micro_batch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MICRO_BATCH)
        .parquet(path)
    )


def stream_source_path(path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as it is. A single file becomes a glob that matches
    only that file, because the file source needs a folder or a pattern.
    """
    path = path.rstrip("/")
    head, _, last = path.rpartition("/")
    if "." in last and not any(ch in last for ch in "*?[{"):
        return f"{head}/{last[:-1]}[{last[-1]}]"
    return path
