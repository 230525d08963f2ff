"""Near duplicates by MinHash with tensored banding.

A document's shingles are reduced to a few small collections of minimum hashes.
Instead of a new set of hashes for every table, each pair of collections forms the
key of one table: 20 collections of 3 hashes give 190 tables of 6 hashes each from
60 minimum hashes rather than 1,140. Two documents become candidates when they
agree in two collections, and whole shingle sets confirm every link.

With these numbers, two sets at a similarity of exactly 0.8 fail to meet about once in
80,000 times, at 0.85 once in six million. More collections make it rarer still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut, raw
from snapmart.llm.components import components
from snapmart.llm.shingle_sets import ODD, connected, linked_to_first, mixed, shingles


def collections(sets: list[np.ndarray], count: int, hashes: int) -> np.ndarray:
    """For each non-empty set, ``count`` numbers that each stand for ``hashes`` minimum hashes."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, 2 * count * hashes + 1, dtype=np.uint64) * ODD[0])
    found = np.zeros((len(sets), count), np.uint64)
    for i in range(count * hashes):
        hashed = (every ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1))
        hashed ^= hashed >> np.uint64(32)
        least = np.minimum.reduceat(hashed * ODD[1], starts)
        found[:, i // hashes] = mixed(found[:, i // hashes] * ODD[0] + least)
    return found


def table_keys(found: np.ndarray, every: bool = True) -> np.ndarray:
    """Keys from all pairs of collections, or from neighbouring ones alone, one column per table."""
    one, other = np.triu_indices(found.shape[1], 1)
    if not every:
        one, other = one[(chosen := (one % 2 == 0) & (other == one + 1))], other[chosen]
    return mixed(found[:, one] * ODD[0] + found[:, other] + (one * found.shape[1] + other).astype(np.uint64))


def _profiles(docs: DataFrame, words: int, count: int, hashes: int) -> DataFrame:
    """Per row: doc_id, set size, a 128-bit hash of the set, and its collections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                some = batch.slice(low, 200)
                sets = [shingles(t, words) for t in raw(some.column(1))]
                full = [s for s in sets if len(s)]
                rows = iter(collections(full, count, hashes) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0), pa.array(list(map(len, sets)), pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "content", "collections"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, content binary, collections binary")


def _keyed(sets: DataFrame, count: int, every: bool) -> DataFrame:
    """Rows (key, doc_id, label), one per table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                keys = table_keys(np.frombuffer(b"".join(some.column(2).to_pylist()), np.uint64).reshape(-1, count), every)
                own = [pa.array(np.repeat(np.asarray(some.column(i)), keys.shape[1])) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), *own], ["key", "doc_id", "label"])

    keyed = sets.select("doc_id", "label", "collections").mapInArrow(run, "key long, doc_id long, label long")
    return keyed.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_met, "first long, doc_id long")


def _met(batches: Iterator[pa.RecordBatch], most_held: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """For rows sorted by key and doc_id: each document with the first one that has its key,
    if documents with different labels have it.

    Rows of one key are held until another label turns up; beyond ``most_held`` rows they count as mixed.
    """
    held: list[np.ndarray] = []  # rows of the last key, as columns (key, doc_id, label)
    going_on = None  # key and first document of a group whose beginning is already out

    def out(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, ids, labels = rows
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        firsts = ids[starts]
        apart = np.minimum.reduceat(labels, starts) != np.maximum.reduceat(labels, starts)
        if going_on and keys[0] == going_on[0]:
            firsts[0], apart[0] = going_on[1], True
        lengths = np.diff(np.concatenate((starts, [len(keys)])))
        firsts, apart = np.repeat(firsts, lengths), np.repeat(apart, lengths)
        apart &= firsts != ids
        if apart.any():
            pairs = np.unique(np.stack((firsts[apart], ids[apart]), 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["first", "doc_id"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([np.asarray(c) for c in batch.columns])
        last = np.searchsorted(rows[0], rows[0, -1])
        if last or held and held[-1][0, -1] != rows[0, 0]:
            yield from out(np.concatenate([*held, rows[:, :last]], 1))
            held = []
        held.append(rows[:, last:])
        if sum(r.shape[1] for r in held) > most_held:
            group = np.concatenate(held, 1)
            if not going_on or going_on[0] != group[0, 0]:
                going_on = (group[0, 0], group[1, 0])
            yield from out(group)
            held = []
    if held:
        yield from out(np.concatenate(held, 1))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, count: int = 20, hashes: int = 3) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of
    both; ``component_id`` is the smallest doc_id that links reach, and a document is
    kept if that is its own. Null, empty and wordless texts have no shingles and no
    links. Rows without doc_id have no component_id and are kept; rows that share a doc_id
    are one document with the links of all their texts. ``count`` collections of ``hashes``
    minimum hashes decide how surely linked documents meet.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = cut(_profiles(docs, words, count, hashes))
    own = docs.filter("doc_id is not null and text is not null")
    # Of documents with equal sets only the smallest doc_id looks for partners.
    sets = profiles.filter("doc_id is not null and content is not null")
    copies = cut(sets.groupBy("content").agg(F.min("doc_id").alias("copy_of"), F.first("collections").alias("collections")))
    copied = sets.join(copies.select("content", "copy_of"), "content").filter("copy_of != doc_id").select("copy_of", "doc_id")
    alone = copies.select(F.col("copy_of").alias("doc_id"), "collections")
    # A few tables connect most near copies. All tables then look for what is still apart.
    near = linked_to_first(_keyed(alone.withColumn("label", F.col("doc_id")), count, every=False), own, words, percent)
    labels = components(copied.toDF("a", "b").union(near))
    labelled = alone.join(labels.toDF("doc_id", "label"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    found = connected(_keyed(labelled, count, every=True), own, words, percent, labels)
    component = F.coalesce("component", "doc_id")
    return profiles.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
