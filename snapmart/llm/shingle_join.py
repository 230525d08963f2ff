"""Groups of documents whose word shingles overlap: a parity-sketch join.

A document is its set of shingles (runs of consecutive words). Two documents
link when the Jaccard similarity of their sets reaches a threshold, which bounds
the number of shingles that only one of them has.

Each document hashes its shingles into the blocks of a parity sketch: a block is
the XOR of its shingles' hashes, so a shingle that only one document has changes
one block. Documents are compared within bands of set size. A band's sketches
have more blocks than linked documents can have different shingles, so that
linked documents share a block: they meet by sorting blocks, and the join loses
no link. Blocks without shingles say nothing; a band has enough spare blocks that
linked documents share a filled one, and a document with too many empty blocks
brings those as well.

All documents that share a block with the smallest id of that block form a
group. Groups are cut into pieces of bounded size, and each pair of pieces is
compared in one task. That happens twice. First only bit sketches are sent, whose
Hamming distance never exceeds the number of different shingles: documents that
are too far from all others leave the group. Most do, since unrelated documents
meet as soon as they have a phrase in common. Then the texts of the others are
sent, and their shingle sets decide. Pairs that are connected already are skipped,
and only links that connect are returned, so a group of thousands of near copies
gives thousands of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut, raw, runs, stored
from snapmart.llm.components import components

_UNIT = ["first", "left", "right"]
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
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
        joined = joined * _ODD[0] + hashed[i : i + n]
        joined ^= joined >> np.uint64(29)
    return np.unique(_mixed(joined))


class Bands:
    """Size bands and the number of sketch blocks in each, for a threshold in percent.

    Bands up to size ``most`` are made at once, others when a larger set needs them."""

    def __init__(self, percent: int, most: int = 10_000_000, growth: float = 1.3):
        self.percent = percent
        self.growth = growth
        self.edges = [1]
        self.blocks: list[int] = []
        self.spare: list[int] = []
        self._reach(most)

    def _reach(self, size: int) -> None:
        """Add bands until one holds ``size``; they don't depend on the sizes asked for before."""
        while self.edges[-1] <= size:
            low = self.edges[-1]
            high = max(low + 1, int(low * self.growth))
            apart = self.apart(high - 1, high - 1)
            least = max(1, -(-low * self.percent // 100))
            spare = 0
            while self._risk(least, apart + 1 + spare, apart) > 1e-6:
                spare += 1 + spare // 8
            self.edges.append(high)
            self.blocks.append(apart + 1 + spare)
            self.spare.append(spare)

    def apart(self, a: int, b: int) -> int:
        """Most shingles that only one of two linked sets of these sizes can have."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    @staticmethod
    def _risk(n: int, blocks: int, filled: int) -> float:
        """Bound on the chance that n shingles fill no more than ``filled`` of the blocks."""
        if not filled or blocks <= filled:
            return float(blocks <= filled)
        ways = math.lgamma(blocks + 1) - math.lgamma(filled + 1) - math.lgamma(blocks - filled + 1)
        return math.exp(min(0.0, ways + n * math.log(filled / blocks)))

    def of(self, n: int) -> range:
        """The bands in which a set of size n meets its partners, which are compared in the larger one's band."""
        top = 100 * n // self.percent
        self._reach(top)
        first = int(np.searchsorted(self.edges, n, "right")) - 1
        return range(first, int(np.searchsorted(self.edges, top, "right")))


def _blocks(found: np.ndarray, bands: Bands) -> np.ndarray:
    """Keys of a document's sketch blocks in each of its bands."""
    keys = []
    for band in bands.of(len(found)) if len(found) else ():
        n = bands.blocks[band]
        place = ((found >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(place, prepend=-1))  # hashes are sorted, so blocks are runs
        parity = np.bitwise_xor.reduceat(found, cuts)
        filled = place[cuts]
        if n - len(filled) > bands.spare[band]:
            empty = np.setdiff1d(np.arange(n), filled)
            filled = np.concatenate((filled, empty))
            parity = np.concatenate((parity, np.zeros(len(empty), np.uint64)))
        keys.append(_mixed(parity + _ODD[0] * (filled + (band << 32)).astype(np.uint64)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _sketch(found: np.ndarray) -> bytes:
    """A set's parity sketch of single bits: about as many as it has shingles, a power of two from 64 to 16,384."""
    bits = 1 << min(14, max(6, len(found).bit_length()))
    return np.packbits((np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, set size, a 128-bit hash of the set, and its bit sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, sketches = [], [], []
            for text in raw(batch.column(1)):
                found = shingles(text, words)
                sizes.append(len(found))
                hashes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(_sketch(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "content", "sketch"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, content binary, sketch binary")


def _keyed(docs: DataFrame, words: int, bands: Bands) -> DataFrame:
    """Rows (block, doc_id) for every sketch block; a task sends equal texts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys: list[np.ndarray] = []
        ids: list[int] = []

        def out() -> pa.RecordBatch:
            each = np.repeat(np.array(ids, np.int64), list(map(len, keys)))
            batch = pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(each)], ["block", "doc_id"])
            keys.clear()
            ids.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), raw(batch.column(1))):
                same = xxhash.xxh3_128_intdigest(text)
                if same not in seen:
                    seen.add(same)
                    keys.append(_blocks(shingles(text, words), bands))
                    ids.append(doc_id)
                    if len(keys) == 500:
                        yield out()
        if keys:
            yield out()

    return docs.mapInArrow(run, "block long, doc_id long")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by block and doc_id: each document with the first one of its block."""
    block, first = None, 0
    for batch in batches:
        keys, ids = (np.asarray(c) for c in batch.columns)
        if not len(keys):
            continue
        new = np.concatenate(([keys[0] != block], keys[1:] != keys[:-1]))
        starts = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        firsts = np.where(starts < 0, first, ids[starts])
        block, first = keys[-1], firsts[-1]
        apart = firsts != ids
        if apart.any():
            pairs = np.unique(np.stack((firsts[apart], ids[apart]), 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["first", "doc_id"])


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


def _ends(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to compare with each other: those of two pieces, or all with all if there is one."""
    left, right = np.flatnonzero(sides), np.flatnonzero(~sides)
    return (left, right) if len(left) and len(right) else (np.arange(len(sides)),) * 2


def _alike(sizes: np.ndarray, sketches: list[bytes] | None, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of ``left`` and ``right`` may be linked, by the sizes of their sets and by their sketches.

    The longer of two sketches is folded to the length of the other one.
    """
    low, high = np.minimum.outer(sizes[left], sizes[right]), np.maximum.outer(sizes[left], sizes[right])
    near = 100 * low >= percent * high
    lengths = np.array(list(map(len, sketches or [])), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths >= length)
        folded = [np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint8).reshape(-1, length)) for i in rows]
        bits = np.unpackbits(np.stack(folded), axis=1).astype(np.float32)
        ones = bits.sum(1)
        at = np.full(len(sizes), -1)
        at[rows] = np.arange(len(rows))
        i, j = np.flatnonzero(at[left] >= 0), np.flatnonzero(at[right] >= 0)
        a, b = at[left[i]], at[right[j]]
        differ = np.add.outer(ones[a], ones[b]) - 2 * bits[a] @ bits[b].T
        here = np.ix_(i, j)
        near[here] &= (100 + percent) * differ <= (100 - percent) * (low + high)[here]
    return near


def _links(ids: list[int], sides: np.ndarray, sets: list[np.ndarray], bands: Bands) -> list[tuple[int, int]]:
    """Links that connect the documents of two pieces of a group.

    ``sides`` is all equal for a piece with itself; otherwise only pairs across are compared.
    """
    roots, sizes = _Roots(), np.array([len(s) for s in sets])
    left, right = _ends(sides)
    near = _alike(sizes, list(map(_sketch, sets)) if len(ids) > 8 else None, left, right, bands.percent)
    for i, j in zip(*np.nonzero(near)):
        i, j = left[i], right[j]
        a, b = ids[i], ids[j]
        if a == b or left is right and i > j or roots.root(a) == roots.root(b):
            continue
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * both >= bands.percent * (sizes[i] + sizes[j] - both):
            roots.join(a, b)
    return [(roots.root(x), x) for x in list(roots) if roots.root(x) != x]


def _units(met: DataFrame, piece: int) -> DataFrame:
    """Groups (first, doc_id) cut into pieces, as (first, left, right, side, doc_id): a unit
    compares the pieces ``left`` and ``right`` of a group, which may be the same."""
    pieces = met.groupBy("first").agg(F.count("*").alias("members")).filter("members > 1")
    pieces = pieces.select("first", F.ceil(F.col("members") / piece).cast("int").alias("pieces"))
    return (
        met.join(pieces, "first")
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), "pieces").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
        .select("first", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"), "side", "doc_id")
    )


def _spans(table: pa.Table) -> Iterator[tuple[int, int, int]]:
    """Start, end and ``left`` of each unit in a table sorted by unit."""
    keys = np.stack([np.asarray(table.column(i)).astype(np.int64) for i in range(3)], 1)
    starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
    return zip(starts, starts[1:], keys[starts[:-1], 1].tolist())


def _partnered(units: DataFrame, percent: int) -> DataFrame:
    """Members (first, doc_id) of groups that may be linked with another member, by size and sketch.

    Rows are (first, left, right, side, doc_id, n_shingles, sketch).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            first, side, ids, sizes = (np.asarray(table.column(i)) for i in (0, 3, 4, 5))
            sketches, kept = table.column(6).to_pylist(), np.zeros(len(ids), bool)
            for low, high, one in _spans(table):
                left, right = _ends(side[low:high] == one)
                own = ids[low:high]
                near = _alike(sizes[low:high], sketches[low:high], left, right, percent) & np.not_equal.outer(own[left], own[right])
                kept[low + left[near.any(1)]] = True
                kept[low + right[near.any(0)]] = True
            yield pa.RecordBatch.from_arrays([pa.array(first[kept]), pa.array(ids[kept])], ["first", "doc_id"])

    return units.repartition(*_UNIT).sortWithinPartitions(*_UNIT).mapInArrow(run, "first long, doc_id long").distinct()


def _compared(units: DataFrame, words: int, bands: Bands) -> DataFrame:
    """Links within units; rows are (first, left, right, side, doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            sides, ids, texts = np.asarray(table.column(3)), table.column(4).to_pylist(), raw(table.column(5))
            links = []
            known: dict[int, tuple[bytes, np.ndarray]] = {}
            for low, high, one in _spans(table):
                sets = []
                for i in range(low, high):
                    if ids[i] not in known or known[ids[i]][0] is not texts[i]:
                        known[ids[i]] = (texts[i], shingles(texts[i], words))
                    sets.append(known[ids[i]][1])
                links += _links(ids[low:high], sides[low:high] == one, sets, bands)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return units.repartition(*_UNIT).sortWithinPartitions(*_UNIT).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, piece: int = 256) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the
    smallest doc_id that its links reach.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of
    both. Null, empty and wordless texts have no shingles and no links. Rows
    without doc_id get no component_id; rows that share a doc_id are one
    document with the links of all their texts.
    """
    bands = Bands(percent)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    own = docs.filter("doc_id is not null and text is not null")
    profiles = cut(_profiles(docs, words))

    contents = profiles.filter("doc_id is not null and content is not null")
    first_of = contents.groupBy("content").agg(F.min("doc_id").alias("copy_of"))
    copies = stored(contents.join(first_of, "content").select("copy_of", "doc_id").distinct(), "copies")

    met = _keyed(own, words, bands).repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(
        _met, "first long, doc_id long"
    )
    met = cut(met.distinct())
    met = met.union(met.select("first", F.col("first").alias("doc_id")).distinct())
    # Equal sets are linked by their hashes, so one document compares them with all others.
    met = cut(met.join(copies, "doc_id").select("first", F.col("copy_of").alias("doc_id")).distinct())
    sketches = contents.select("doc_id", "n_shingles", "sketch")
    near = cut(_partnered(_units(met, piece).join(sketches, "doc_id").select(*_UNIT, "side", "doc_id", "n_shingles", "sketch"), percent))
    # The list is written first, so that Spark knows its size and moves no other texts where it is small.
    candidates = stored(near.select("doc_id").distinct(), "candidates")
    texts = own.join(candidates, "doc_id", "left_semi")
    links = _compared(_units(near, piece).join(texts, "doc_id").select(*_UNIT, "side", "doc_id", "text"), words, bands)
    links = links.union(copies.filter("copy_of != doc_id"))
    found = components(links)
    return profiles.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
