"""Removing lines that many documents repeat.

Hashes of line keys are range-partitioned and sorted by key, then document from
the largest id down, then position. Each task streams its run of keys: the first
document of a key keeps its lines, the others lose theirs if enough documents
hold the key. Ranges are cut by key and document, so that a line found in a
third of all documents is spread over tasks; for the few keys that cross a task's
limit, counts of all documents are gathered beforehand. The result is a
compressed bitmap of kept lines per document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.common import cut, raw

_SPACE = b" \t\n\x0b\x0c\r"
LINES = "key_high long, key_low long, doc_id long, version long, lines array<int>"


def _hashed(docs: DataFrame, shortest: int) -> DataFrame:
    """One row per document and distinct long line key: 128-bit hash and line numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), raw(batch.column(2))):
                keys: dict[bytes, list[int]] = {}
                for i, line in enumerate(text.split(b"\n")):
                    key = line.strip(_SPACE).lower()
                    if len(key) >= shortest and len(key.decode("utf-8", "replace")) >= shortest:
                        keys.setdefault(key, []).append(i)
                rows += [(xxhash.xxh3_128_digest(k), doc_id, version, at) for k, at in keys.items()]
            if rows:
                digests, ids, versions, at = zip(*rows)
                halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()),
                        pa.array(versions, pa.int64()), pa.array(at, pa.list_(pa.int32())),
                    ],
                    ["key_high", "key_low", "doc_id", "version", "lines"],
                )

    return docs.mapInArrow(run, LINES)


def _crossing(lines: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Documents and largest doc_id of the keys at the limits of tasks, two per task at most."""
    key = F.struct("key_high", "key_low")
    limits = (
        lines.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .select(F.explode(F.array("low", "high")).alias("key"))
        .select("key.*")
        .distinct()
    )
    counted = (
        lines.join(F.broadcast(limits), ["key_high", "key_low"])
        .groupBy("key_high", "key_low")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("largest"))
    )
    return {(r.key_high, r.key_low): (r.n, r.largest) for r in counted.collect()}


def repeated_lines(docs: DataFrame, shortest: int = 20, documents: int = 3) -> DataFrame:
    """Per document of ``docs`` (doc_id, text) that loses lines: doc_id, version and
    ``keep``, a zlib-compressed bitmap of its lines up to the last dropped one.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased. Keys of at least ``shortest`` code points in at least
    ``documents`` documents stay in the largest doc_id only. Rows without
    doc_id take no part; rows that share one count as one document, and
    ``version``, a hash of the text, tells them apart.
    """
    order = ["key_high", "key_low", F.desc("doc_id")]
    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").filter("doc_id is not null")
    lines = cut(_hashed(own, shortest).repartitionByRange(*order).sortWithinPartitions(*order))
    crossing = _crossing(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, largest, last, n = None, None, None, 0
        waiting: list[tuple[int, int, list[int]]] = []  # of documents that lose the line if enough hold it
        for batch in batches:
            ready = []
            for high, low, doc_id, version, at in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (high, low):
                    key = (high, low)
                    n, largest = crossing.get(key, (0, doc_id))
                    last, waiting = None, []
                if doc_id != last:
                    last = doc_id
                    n += key not in crossing
                if doc_id != largest:
                    waiting.append((doc_id, version, at))
                if n >= documents:
                    ready += waiting
                    waiting = []
            if ready:
                ids, versions, at = zip(*ready)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(at, pa.list_(pa.int32()))],
                    ["doc_id", "version", "lines"],
                )

    dropped = lines.mapInArrow(run, "doc_id long, version long, lines array<int>")
    return (
        dropped.groupBy("doc_id", "version")
        .agg(F.flatten(F.collect_list("lines")).alias("lines"))
        .mapInArrow(_bitmaps, "doc_id long, version long, keep binary")
    )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column(2).to_pylist():
            keep = np.ones(max(lines) // 8 * 8 + 8, bool)
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(maps, pa.binary())], ["doc_id", "version", "keep"]
        )


def _kept(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text without dropped lines, its lines before, and the number dropped."""
    if keep is None:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
    kept = [x for x, bit in zip(lines, bits) if bit] + lines[len(bits) :]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def without_repeated_lines(
    docs: DataFrame, shortest: int = 20, documents: int = 3, carried: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Every row of ``docs``: a struct ``row`` of its columns ``carried``, its text without
    repeated lines (null becomes empty), n_lines before and n_dropped. Lines as in
    ``repeated_lines``."""
    keep = repeated_lines(docs, shortest, documents)
    joined = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text", F.struct(*carried).alias("row")
    ).join(keep, ["doc_id", "version"], "left")
    more = "text string, n_lines long, n_dropped long"
    kind = T.StructType([joined.schema["row"], *T.StructType.fromDDL(more)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_kept(t, k) for t, k in zip(raw(batch.column(0)), batch.column(1).to_pylist())]
            texts, n, dropped = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(dropped, pa.int64())],
                ["row", "text", "n_lines", "n_dropped"],
            )

    return joined.select("text", "keep", "row").mapInArrow(run, kind)
