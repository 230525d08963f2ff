"""Token ids in binary shards with a minimal perfect hash index per shard.

Documents are dealt and sorted by doc_id. A shard is one row of a Parquet
table: the raw ids of neighbouring documents as one payload, where each
document ends in it, and an index from doc_id to place. The index is a
minimal perfect hash: levels of bits, where a key's slot is the rank of the
first bit that it alone hit, with a 32-bit fingerprint that tells foreign keys.
Spark's writer commits whole shards, so a lost executor leaves none half
written, on any store that Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import portions, raw
from snapmart.llm.tokens import encoder

SHARDS = (
    "part int, shard int, first_key long, last_key long, before long, n_tokens long, id_bytes int, "
    "ids binary, ends binary, keys array<long>, level_sizes array<long>, levels binary, slots binary, fingerprints binary"
)
NULL_KEY = -(2**63) + 1  # stands for a null doc_id in the index


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys spread over 64 bits, differently for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct integer keys: n keys to slots 0 to n - 1."""

    def __init__(self, sizes: Sequence[int], bits: np.ndarray):
        self.sizes, self.bits = list(sizes), bits
        self.rank = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = 2 * len(rest) + 1
            at = (mixed(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where a foreign key hit no bit."""
        slots, rest, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (mixed(keys[rest], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            slots[rest[hit]] = self.rank[at[hit]]
            rest, base = rest[~hit], base + size
        return slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 977) >> np.uint64(32)).astype("<u4")


def _shard(keys: list[int | None], ids: list[bytes], limit: int) -> dict:
    """A shard's payload and index, for documents in ascending order of keys."""
    ends = np.cumsum([len(i) // 4 for i in ids], dtype="<i8")
    payload = np.frombuffer(b"".join(ids), "<u4")
    plain = np.array([NULL_KEY if k is None else k for k in keys], np.int64)
    distinct, first = np.unique(plain, return_index=True)
    index = PerfectHash.build(distinct)
    slots = np.empty(len(distinct), "<u4")
    prints = np.empty(len(distinct), "<u4")
    at = index.slots(distinct)
    slots[at], prints[at] = first, fingerprints(distinct)
    width = 2 if limit <= 1 << 16 else 4
    return {
        "first_key": int(plain[0]), "last_key": int(plain[-1]), "n_tokens": int(ends[-1]), "id_bytes": width,
        "ids": payload.astype(f"<u{width}").tobytes(), "ends": ends.tobytes(), "keys": keys,
        "level_sizes": index.sizes, "levels": np.packbits(index.bits).tobytes(),
        "slots": slots.tobytes(), "fingerprints": prints.tobytes(),
    }


def write_ids(docs: DataFrame, path: str, definition: str, end_id: int = 2, shard_tokens: int = 2_000_000) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), closed with ``end_id``, to a new folder.

    A null or empty text gives the end id alone. A null doc_id sorts first.
    Rows that share a doc_id stay neighbours, in an order set by their texts,
    and may span tasks and shards. An empty table gives no shard.
    """
    schema = pa.schema([
        (n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[k])
        for n, k in (f.split() for f in SHARDS.split(", "))
    ])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition)
        limit = max(end_id + 1, len(tool.n_bytes))
        part, shard, before, held = TaskContext.get().partitionId(), 0, 0, 0
        keys: list[int | None] = []
        ids: list[bytes] = []

        def out() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, "before": before} | _shard(keys, ids, limit)
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for some in portions(batch, 1):
                new = [i + end for i in tool.encode([t.decode("utf-8", "replace") for t in raw(some.column(1))])]
                keys += some.column(0).to_pylist()
                ids += new
                held += sum(map(len, new)) // 4
                if held >= shard_tokens:
                    yield out()
                    shard, before, held, keys, ids = shard + 1, before + held, 0, [], []
        if keys:
            yield out()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(run, SHARDS)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, PerfectHash, np.ndarray, np.ndarray]:
    keys = np.array([NULL_KEY if k is None else k for k in row["keys"]], np.int64)
    bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8), count=sum(row["level_sizes"])).astype(bool)
    return (
        np.frombuffer(row["ids"], f"<u{row['id_bytes']}"), np.frombuffer(row["ends"], "<i8"), keys,
        PerfectHash(row["level_sizes"], bits), np.frombuffer(row["slots"], "<u4"),
        np.frombuffer(row["fingerprints"], "<u4"),
    )


DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _documents(shards: DataFrame, wanted: Sequence[int | None] | None, starts: dict[int, int]) -> DataFrame:
    asked = None if wanted is None else np.array(sorted({NULL_KEY if k is None else k for k in wanted}), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends, keys, index, slots, prints = _opened(row)
                probe = np.unique(keys) if asked is None else asked
                at = index.slots(probe)
                own = (at >= 0) & (prints[at] == fingerprints(probe)) if len(prints) else at >= 0
                if asked is None and not own.all():
                    raise ValueError(f"the index of shard {row['part']}/{row['shard']} doesn't match its keys")
                places = []
                for key, place in zip(probe[own].tolist(), slots[at[own]].tolist()):
                    while place < len(keys) and keys[place] == key:  # repeated keys are neighbours
                        places.append(place)
                        place += 1
                first = np.concatenate(([0], ends[:-1]))
                base = starts[row["part"]] + row["before"]
                for low in range(0, len(places), 500):
                    some = places[low : low + 500]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["keys"][p] for p in some], pa.int64()),
                        pa.array([base + int(first[p]) for p in some], pa.int64()),
                        pa.array([int(ends[p] - first[p]) for p in some], pa.int64()),
                        pa.array([ids[first[p] : ends[p]].astype("<u4").tobytes() for p in some], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(run, DOCUMENTS)


def _starts(shards: DataFrame) -> dict[int, int]:
    """Tokens before each writing task's shards: one number per task."""
    starts, total = {}, 0
    for part, tokens in sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect()):
        starts[part], total = total, total + tokens
    return starts


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, ids before it, number of ids, and ids as
    little-endian unsigned 32-bit integers. Each key is looked up in its index,
    and a shard whose index doesn't answer for its own keys is an error."""
    shards = spark.read.schema(SHARDS).parquet(path)
    return _documents(shards, None, _starts(shards))


def find_ids(spark: SparkSession, path: str, keys: Sequence[int | None]) -> DataFrame:
    """The stored documents with the given keys. Only shards whose range of keys
    can hold one are read, and a key costs a few bit tests in each."""
    shards = spark.read.schema(SHARDS).parquet(path)
    plain = [NULL_KEY if k is None else k for k in keys]
    if not plain:
        return _documents(shards.limit(0), keys, {})
    near = (F.col("last_key") >= min(plain)) & (F.col("first_key") <= max(plain))
    return _documents(shards.filter(near), keys, _starts(shards))
