"""Reading and writing layered tables.

Tables live as Parquet folders under a root folder that the whole cluster can
reach. By default that root is the session's ``spark.checkpoint.dir``; only a
local session without that setting gets a fresh temporary folder of its own.

Every write goes to a new folder, so a table is never overwritten while a plan
still reads it, and a failed write leaves the previous version untouched.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def table_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset on a local master, a
    fresh temporary folder is created and recorded as the session's
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {_ROOT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="snapmart-")
    spark.conf.set(_ROOT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_location(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    """A folder path no earlier run has used, under ``root/layer/name``."""
    base = root or table_root(spark)
    return f"{base}/{layer}/{name}/{uuid.uuid4().hex}"


def dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over ``snapmart.input.partitions`` tasks, where the session sets that.

    Useful for a few large files that can't be split. Unset, rows stay as read.
    """
    partitions = df.sparkSession.conf.get("snapmart.input.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def overwrite_layer(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a whole new table at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps scan the written files instead
    of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else _read_partitioned(
        df, path
    )


def _read_partitioned(df: DataFrame, path: str) -> DataFrame:
    back = df.sparkSession.read.option("basePath", path).schema(df.schema).parquet(path)
    return back.select(*df.columns)


def append_landing(df: DataFrame, path: str, partition_by: Sequence[str] = ("el_loaded_date",)) -> None:
    """Append rows to a landing table; a file landed twice becomes two batches.

    The whole DataFrame is written by one job, so a batch is either fully
    visible or absent.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def delete_insert(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove target rows whose key occurs in ``incoming``, then add every incoming row.

    Keys match by plain equality, so a NULL key never replaces anything, and
    incoming rows are not deduplicated. The result is a plan; write it to a
    new folder to make it the table.
    """
    kept = target.join(incoming.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to a relational database table with batched inserts, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)
    )
    if mode == "overwrite":
        writer = writer.option("truncate", "false")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table; pass ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``
    in ``properties`` to read it in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
