"""Shingle sets of documents, and the components of candidate pairs confirmed on them.

Candidate searches name the documents that met by a group's smallest doc_id.
``linked_to_first`` compares each text with the smallest member of one of its groups,
which connects most near copies at the cost of sending every text once. ``connected``
then compares all members of groups, but only where they are not connected yet. So a
group of many near copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut, raw, runs, stored
from snapmart.llm.components import components

_BITS = 1024
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_UNIT = ["first", "left", "right"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``words`` words.

    Words are what ASCII white space separates, with A-Z lower-cased. A text
    with fewer words is one shingle, one without words has none.
    """
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    n = max(1, len(split) - words + 1)
    joined = np.full(n, len(split) if len(split) < words else words, np.uint64)
    for i in range(min(words, len(split))):
        joined = joined * ODD[0] + hashed[i : i + n]
        joined ^= joined >> np.uint64(29)
    return np.unique(mixed(joined))


class _Roots(dict):
    """Union-find over ids, with the smallest id as root."""

    def __missing__(self, x: int) -> int:
        return x

    def root(self, x: int) -> int:
        while self[x] != x:
            self[x] = x = self[self[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)


def links(
    ids: list[int], labels: list[int], left: np.ndarray, right: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links between rows of ``left`` and of ``right`` that connect documents with different labels.

    Bit sketches, whose Hamming distance never exceeds the number of different
    shingles, sort out most pairs; the sets decide the rest.
    """
    sizes, roots, found = np.array([len(s) for s in sets]), _Roots(), []
    low, high = np.minimum.outer(sizes[left], sizes[right]), np.maximum.outer(sizes[left], sizes[right])
    own = np.array(labels)
    near = (100 * low >= percent * high) & (low > 0) & np.not_equal.outer(own[left], own[right])
    if near.sum() > 64:
        bits = np.zeros((len(ids), _BITS), np.float32)
        for i, s in enumerate(sets):
            bits[i] = np.bincount((s & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1
        ones = bits.sum(1)
        differ = np.add.outer(ones[left], ones[right]) - 2 * bits[left] @ bits[right].T
        near &= differ <= (100 - percent) * (low + high) / (100 + percent)
    for i, j in zip(*np.nonzero(near)):
        i, j = left[i], right[j]
        if roots.root(labels[i]) == roots.root(labels[j]):
            continue
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * both >= percent * (sizes[i] + sizes[j] - both):
            roots.join(labels[i], labels[j])
            found.append((ids[i], ids[j]))
    return found


def _confirmed(units: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within units; rows are (first, left, right, side, doc_id, label).

    A unit compares its side ``left`` with its side ``right``, which may be the same.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3, 512):
            keys = list(zip(*(table.column(i).to_pylist() for i in range(3))))
            sides, ids, labels = (table.column(i).to_pylist() for i in range(3, 6))
            sets = [shingles(t, words) for t in raw(table.column(6))]
            found, low = [], 0
            while low < len(keys):
                high = low + 1
                while high < len(keys) and keys[high] == keys[low]:
                    high += 1
                side = np.array(sides[low:high])
                left, right = (np.flatnonzero(side == x) for x in keys[low][1:])
                found += links(ids[low:high], labels[low:high], left, right, sets[low:high], percent)
                low = high
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = units.join(texts, "doc_id").select(*_UNIT, "side", "doc_id", "label", "text")
    return rows.repartition(*_UNIT).sortWithinPartitions(*_UNIT).mapInArrow(run, "a long, b long")


def _with_first(pairs: DataFrame, nodes: DataFrame, unit: int) -> DataFrame:
    """Units that compare the documents of each group, cut into pieces, with its first one."""
    rows = pairs.join(nodes, "doc_id")
    pieces = rows.groupBy("first").agg(F.ceil(F.sum("weight") / unit).cast("long").alias("pieces"))
    rows = rows.join(pieces, "first").withColumn("right", 1 + F.pmod(F.xxhash64("doc_id"), "pieces"))
    zero = F.lit(0).cast("long")
    firsts = pieces.join(nodes.withColumnRenamed("doc_id", "first"), "first").withColumn("right", F.explode(F.expr("sequence(1L, pieces)")))
    return rows.select("first", zero.alias("left"), "right", F.col("right").alias("side"), "doc_id", "label").union(
        firsts.select("first", zero, "right", zero, F.col("first"), "label")
    )


def _with_others(met: DataFrame, nodes: DataFrame, unit: int) -> DataFrame:
    """Units that compare all members of groups whose documents aren't all connected.

    A component that fills pieces of its own in a group isn't compared with itself.
    """
    members = met.union(met.select("first", "first").distinct()).toDF("first", "doc_id").join(nodes, "doc_id")
    parts = members.groupBy("first", "label").agg(F.sum("weight").alias("own"))
    small = F.when(F.col("own") < unit, F.col("own"))
    open_groups = parts.groupBy("first").agg(F.count("*").alias("labels"), F.coalesce(F.ceil(F.sum(small) / unit), F.lit(1)).alias("bins"))
    parts = parts.join(open_groups.filter("labels > 1"), "first").withColumn("alone", F.col("own") >= unit)
    bin_of = F.when(F.col("alone"), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("own") / unit))).otherwise(F.pmod(F.xxhash64("label"), "bins"))
    placed = members.join(parts, ["first", "label"]).withColumn("side", F.xxhash64(F.when(F.col("alone"), F.col("label")), bin_of))
    placed = cut(placed.select("first", "side", "doc_id", "label", F.when(F.col("alone"), F.col("label")).alias("only")))
    sides = placed.select("first", "side", "only").distinct()
    left, right = sides.toDF("first", "left", "only_left"), sides.toDF("first", "right", "only_right")
    pairs = left.join(right, "first").filter("left <= right and not coalesce(only_left = only_right, false)").select(*_UNIT)
    as_left = pairs.withColumn("side", F.col("left"))
    as_right = pairs.filter("left != right").withColumn("side", F.col("right"))
    return as_left.union(as_right).join(placed.drop("only"), ["first", "side"]).select(*_UNIT, "side", "doc_id", "label")


def _texts(docs: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts of the documents in ``pairs``, and how much of a unit of work each of them takes."""
    ids = stored(pairs.select(F.explode(F.array("first", "doc_id")).alias("doc_id")).distinct(), "candidates")
    texts = stored(docs.join(ids, "doc_id", "left_semi").select("doc_id", "text"), "candidate-texts")
    return texts, texts.groupBy("doc_id").agg(F.sum(1 + F.octet_length("text") / 16384).alias("weight"))


def _nearest(met: DataFrame) -> DataFrame:
    """Each document with the smallest first one of its groups."""
    return met.groupBy("doc_id").agg(F.min("first").alias("first")).select("first", "doc_id")


def linked_to_first(met: DataFrame, docs: DataFrame, words: int, percent: int, unit: int = 256) -> DataFrame:
    """Links (a, b) of documents with the smallest first one of their groups; arguments as in ``connected``."""
    pairs = cut(_nearest(met))
    texts, weights = _texts(docs, pairs)
    return cut(_confirmed(_with_first(pairs, weights.withColumn("label", F.col("doc_id")), unit), texts, words, percent))


def connected(met: DataFrame, docs: DataFrame, words: int, percent: int, labels: DataFrame, unit: int = 256) -> DataFrame:
    """Components, as (id, component), of documents whose sets have a Jaccard similarity of ``percent`` or more.

    ``met`` holds the candidates as (first, doc_id): any two documents that share a ``first``, and it
    itself, may be linked. ``docs`` (doc_id, text) has their texts. ``labels`` (id, component) says what
    is known to be connected already. A unit of work compares about ``unit`` texts, fewer if they are long.
    """
    met = cut(met.filter("first != doc_id").distinct())
    if met.isEmpty():
        return labels
    texts, weights = _texts(docs, met)
    nodes = weights.join(labels.toDF("doc_id", "label"), "doc_id", "left")
    units = _with_others(met, cut(nodes.withColumn("label", F.coalesce("label", "doc_id"))), unit)
    more = cut(_confirmed(units, texts, words, percent))
    known = labels.select(F.col("component").alias("a"), F.col("id").alias("b"))
    return labels if more.isEmpty() else components(known.union(more))
