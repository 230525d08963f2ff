"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor reaches.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not (spark.sparkContext.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries made meanwhile delete their shuffle files as soon as they end. Spark otherwise
    keeps these until the driver collects its garbage, so they add up over a job's steps."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps
    don't recompute it and the loss of an executor costs no data."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    with _shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint()  # a new query, which follows the setting


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    with _shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's decimal text, modulo ``modulus``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus


def raw(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a text column; null is empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def portions(batch: pa.RecordBatch, column: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """A batch's rows in slices of about ``size`` bytes of a text column."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    return (batch.slice(low, high - low) for low, high in zip(cuts, cuts[1:]) if high > low)


def runs(batches: Iterator[pa.RecordBatch], keys: int, most_rows: int = 2000) -> Iterator[pa.Table]:
    """Tables of whole key groups, for input sorted so that equal values of the
    first ``keys`` columns are neighbours. Small groups share a table of about
    ``most_rows`` rows."""
    held: list[pa.RecordBatch] = []
    count = 0

    def key(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(i)[row].as_py() for i in range(keys))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < most_rows:
            continue
        last = key(batch, batch.num_rows - 1)
        table = pa.Table.from_batches(held).combine_chunks()
        whole = table.to_batches()[0]
        low, high = 0, whole.num_rows - 1
        while low < high:  # the first row of the last group; equal keys are neighbours
            step = high - (high - low) // 2 - 1 if high - low > 1 else low
            if key(whole, step) == last:
                high = step
            else:
                low = step + 1
        if high:
            yield table.slice(0, high)
        rest = table.slice(high).combine_chunks().to_batches()
        held, count = rest, sum(b.num_rows for b in rest)
        most_rows = max(most_rows, 2 * count) if not high else most_rows
    if held:
        yield pa.Table.from_batches(held)
