"""A stored warehouse: tables under lasting names that change together or not at all.

A table is a list of Parquet folders, one for each of its parts. Every run writes its
rows to new folders and, last of all, one new entry in ``versions``, which says for
every table which folders it consists of. So adding, replacing or removing a part, such
as a batch or a bucket of keys, leaves all other files as they are, and removed rows are
gone for every reader. Readers follow the newest entry. A run that stops before that
leaves the tables as they were, and starting it again gives the same result. One run may
write at a time. Folders of older versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSIONS = (
    "version long, tables map<string, struct<columns: string, folders: array<string>>>, removed array<string>, "
    "streamed map<string, long>"
)


class Warehouse:
    """The tables below ``path``, a folder that the whole cluster shares.

    ``write`` replaces or extends a table for this run only; ``commit`` makes all
    of the run's tables the current ones. ``removed`` lists batches that were
    taken back. ``streamed`` has the last micro-batch of each stream that the tables hold.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        # Creates the list of versions where there is none yet, and else does nothing.
        spark.createDataFrame([], _VERSIONS).write.mode("ignore").parquet(f"{self.path}/versions")
        newest = spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions").orderBy(F.desc("version")).first()
        self.version: int = newest.version if newest else 0
        self.removed: list[str] = list(newest.removed) if newest else []
        self.streamed: dict[str, int] = dict(newest.streamed or {}) if newest else {}
        self._tables = {n: (t.columns, list(t.folders)) for n, t in newest.tables.items()} if newest else {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self._tables[name][0]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/{name}"
        files = self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders))
        return files.select(*schema.fieldNames())

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """The table as of the newest version, or as this run has written it.

        ``parts`` limits it to some parts, given as ``column=value``; no other folder is read.
        """
        return self._read(name, [f for f in self._tables[name][1] if parts is None or not set(parts).isdisjoint(f.split("/"))])

    def folders(self, name: str) -> list[str]:
        return list(self._tables[name][1])

    def write(
        self, name: str, rows: DataFrame, add: bool = False, partition_by: Sequence[str] = (), parts: Collection[str] | None = None
    ) -> DataFrame:
        """Write ``rows`` as the table, or with ``add`` beside its rows; return the written rows.

        With ``partition_by``, each value gets a part of its own; columns named there that
        start with an underscore say where a row goes and aren't kept. With ``parts``, as
        in ``read``, the rows replace those parts of the table and all others stay.
        """
        folder = f"run=r{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet(f"{self.path}/{name}/{folder}")
        kept = self.folders(name) if name in self and (add or parts is not None) else []
        if parts is not None:
            kept = [f for f in kept if set(parts).isdisjoint(f.split("/"))]
        new = [folder]
        if partition_by:
            files = self.spark.read.schema(rows.schema).parquet(f"{self.path}/{name}/{folder}").inputFiles()
            new = sorted({folder + unquote(f).rsplit("/", 1)[0].rsplit(folder, 1)[1] for f in files})
        columns = T.StructType([c for c in rows.schema if not (c.name in partition_by and c.name.startswith("_"))])
        self._tables[name] = (columns.json(), [*kept, *new])
        return self._read(name, new)

    def remove(self, name: str, part: str) -> None:
        """Take a part, given as ``column=value``, out of a table."""
        columns, folders = self._tables[name]
        self._tables[name] = (columns, [f for f in folders if part not in f.split("/")])

    def commit(self) -> None:
        """Make everything written since the last commit current, in one step."""
        entry = self.spark.createDataFrame([(self.version + 1, self._tables, self.removed, self.streamed)], _VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self.version += 1
