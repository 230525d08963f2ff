"""Scoring texts with models counted over a whole corpus.

Each task counts words and byte sequences of its texts and sends every distinct
one once; the sums over all tasks stay on the cluster as a table. A bounded
number of the most frequent words travels with the tasks. All other words of a
text are looked up by a join with the table, so word scores use exact counts.

The byte model has every context of the corpus. Byte sequences are dealt into
slots by the bytes just before the last one, and each slot weighs its own part of
the context tree. Texts are scored in blocks: a block asks each slot once for the
probabilities of its distinct sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut, raw
from snapmart.llm.context_tree import DEPTH, NEAR, Level, Sums, counted, log_probabilities, packed, weighed

WORD, SEQUENCE, TEXT = 0, 1, 2
_CHUNK = 8_000_000
_SLOTS = 1024
_BLOCK = 4_000_000  # bytes of text


def _hashes(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _bytes(texts: list[bytes]) -> np.ndarray:
    """The texts, each with ``DEPTH`` zero bytes before and one after it, which ends it."""
    return np.frombuffer(b"".join(b"\0" * DEPTH + t + b"\0" for t in texts), np.uint8)


def _sequences(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts and each text's end, with the ``DEPTH`` bytes before it."""
    # Sequences that end in the zeros before a text aren't text.
    ends = np.cumsum([len(t) + 1 + DEPTH for t in texts])[:-1] - DEPTH
    return np.delete(packed(_bytes(texts)), (ends[:, None] + np.arange(DEPTH)).ravel()).view(np.int64)


class _Counts:
    """Counts of 64-bit keys, merged whenever many have gathered."""

    def __init__(self) -> None:
        self.new: list[np.ndarray] = []
        self.size = 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        self.new.append(keys)
        self.size += len(keys)
        if self.size > _CHUNK:
            self.merge()

    def merge(self) -> None:
        keys, counts = np.unique(np.concatenate(self.new), return_counts=True) if self.new else (self.keys[:0], self.counts[:0])
        every = np.concatenate((self.keys, keys))
        self.keys, place = np.unique(every, return_inverse=True)
        self.counts = np.bincount(place, np.concatenate((self.counts, counts)), len(self.keys)).astype(np.int64)
        self.new, self.size = [], 0


def _counted(docs: DataFrame) -> DataFrame:
    """(kind, key, n): words, byte sequences and texts of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequences, texts = _Counts(), _Counts(), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = raw(batch.column(0).slice(low, 1000))
                texts += len(some)
                for text in some:
                    words.add(_hashes(text))
                sequences.add(_sequences(some))
        for kind, found in ((WORD, words), (SEQUENCE, sequences)):
            found.merge()
            for low in range(0, len(found.keys), 100_000):
                keys = found.keys[low : low + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(found.counts[low : low + 100_000])],
                    ["kind", "key", "n"],
                )
        if texts:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TEXT], pa.int32()), pa.array([0], pa.int64()), pa.array([texts], pa.int64())], ["kind", "key", "n"]
            )

    return docs.select("text").mapInArrow(run, "kind int, key long, n long")


SLOTTED = "slot int, block int, keys binary, counts binary"


def _slotted(block: int, keys: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """Distinct sequences, one row per slot; those with the same ``NEAR`` bytes before the last share a slot."""
    slots, order = _slots(keys)
    present, starts = np.unique(slots[order], return_index=True)
    split = lambda x: pa.array([p.tobytes() for p in np.split(x[order], starts[1:])] if len(x) else [], pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(present, pa.int32()), pa.array(np.full(len(present), block, np.int32)), split(keys),
            pa.nulls(len(present), pa.binary()) if counts is None else split(counts),
        ],
        [f.split()[0] for f in SLOTTED.split(", ")],
    )


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each sequence, and the order in which slots hold them."""
    slots = ((keys >> 8 & ((1 << 8 * NEAR) - 1)) * 0x9E3779B1 >> 20) % _SLOTS
    return slots, np.argsort(slots, kind="stable")


def _model(counts: DataFrame) -> DataFrame:
    """The counted sequences by slot, as block -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size > _CHUNK:
                yield _slotted(-1, *(c.to_numpy() for c in pa.Table.from_batches(held).columns))
                held, size = [], 0
        if size:
            yield _slotted(-1, *(c.to_numpy() for c in pa.Table.from_batches(held).columns))

    return counts.filter(F.col("kind") == SEQUENCE).select("key", "n").mapInArrow(run, SLOTTED)


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[Level], Sums | None, pa.RecordBatch]]:
    """For rows sorted by slot and block: each slot's levels, its sums for the depth
    above (once), and rows of blocks that ask it, as many as a batch has."""
    slot, held, levels = -1, [], None

    def tree() -> tuple[list[Level], Sums]:
        keys, counts = (np.concatenate([np.zeros(0, np.int64), *(_joined(b.column(i)) for b in held)]) for i in (2, 3))
        return weighed(counted(keys, counts), DEPTH, NEAR)

    last = None
    for batch in batches:
        last, slots = batch, batch.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(slots)]):
            if slots[low] != slot:
                if held:
                    yield *tree(), batch.slice(0, 0)
                slot, held, levels = slots[low], [], None
            own = int((batch.column(1).to_numpy()[low:high] < 0).sum())
            if own:
                held.append(batch.slice(low, own))
            if low + own < high:
                sums = None
                if levels is None:
                    levels, sums = tree()
                    held = []
                yield levels, sums, batch.slice(low + own, high - low - own)
    if held:
        yield *tree(), last.slice(0, 0)


def _by_slot(rows: DataFrame) -> DataFrame:
    return rows.repartition("slot").sortWithinPartitions("slot", "block")


def _upper(counts: DataFrame) -> list[Level]:
    """The levels above all slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sums, _ in _parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], list(Sums._fields))

    sums = _by_slot(_model(counts)).mapInArrow(run, "keys long, zeros double, ones double, below double")
    rows = sums.groupBy("keys").agg(*(F.sum(c).alias(c) for c in Sums._fields[1:])).toArrow()
    order = np.argsort(rows["keys"].to_numpy())
    return weighed(Sums(*(rows[c].to_numpy()[order] for c in Sums._fields)), NEAR - 1, 0)[0]


@dataclass
class Trained:
    """``counts`` is the table of exact counts; the rest is bounded and travels with the tasks.
    ``upper`` has the contexts shorter than ``NEAR`` bytes."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    upper: list[Level]


def train(docs: DataFrame, most_words: int = 200_000) -> Trained:
    """Count all of ``docs`` (text); a null text is empty. Words are what ASCII white
    space separates, with A-Z lower-cased; each text ends with one more token."""
    counts = cut(_counted(docs).groupBy("kind", "key").agg(F.sum("n").alias("n")))
    total = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    texts = total[TEXT].n if TEXT in total else 0
    words = (total[WORD].n, total[WORD].distinct) if WORD in total else (0, 0)
    frequent = counts.filter(F.col("kind") == WORD).orderBy(F.desc("n"), "key").limit(most_words).select("key", "n").toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    return Trained(
        counts, words[0] + texts, words[1] + (texts > 0), texts,
        frequent["key"].to_numpy()[order], frequent["n"].to_numpy()[order], _upper(counts),
    )


def score(docs: DataFrame, trained: Trained) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score, score, bits_per_byte.

    ``score`` is the text's log10 probability by the context tree, its end
    included, and ``bits_per_byte`` its code length. ``base_score`` sums log10 of
    (count + 1) / (all tokens + distinct tokens + 1). A null text is empty;
    repeated rows and ids are scored one by one.
    """
    context = docs.sparkSession.sparkContext
    words, upper = context.broadcast((trained.frequent, trained.frequent_counts, trained.texts)), context.broadcast(trained.upper)

    def ask(block: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        every = np.sort(_sequences(raw(rows["text"])))
        return pa.Table.from_batches([_slotted(block[0].as_py(), every[np.append(True, every[1:] != every[:-1])])])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lower, _, asked in _parts(batches):
            if asked.num_rows:
                distinct, place = np.unique(_joined(asked.column(2)), return_inverse=True)
                logs = log_probabilities(distinct, upper.value + lower).astype(np.float32)[place]
                ends = np.cumsum([len(k) // 8 for k in asked.column(2).to_pylist()])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [asked.column(0), asked.column(1), pa.array([x.tobytes() for x in np.split(logs, ends)], pa.binary())], ["slot", "block", "logs"]
                )

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, counts, ends = words.value
        logs = np.log10(counts + 1.0)
        texts = raw(rows["text"])
        every = pa.array(_sequences(texts)).dictionary_encode()
        distinct = every.dictionary.to_numpy()
        order = np.argsort(distinct)
        by_sequence = np.zeros(len(distinct))
        by_sequence[order[_slots(distinct[order])[1]]] = np.frombuffer(b"".join(answers.sort_by("slot")["logs"].to_pylist()), np.float32)
        size = np.array([len(t) for t in texts])
        score = np.add.reduceat(by_sequence[every.indices.to_numpy()], np.cumsum(size + 1) - size - 1)
        n, known, base, rare = [], [], [], []
        for text in texts:
            found = _hashes(text)
            at = np.searchsorted(frequent, found)
            hit = np.zeros(len(found), bool)
            inside = at < len(frequent)
            hit[inside] = frequent[at[inside]] == found[inside]
            n.append(len(found) + 1)
            known.append(int(hit.sum()) + (ends > 0))
            base.append(float(logs[at[hit]].sum() + np.log10(ends + 1)))
            rare.append(found[~hit])
        return pa.Table.from_arrays(
            [
                rows["doc_id"], pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(score),
                pa.array(-score / np.log10(2) / (size + 1)), pa.array(rare, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_tokens", "known", "base", "score", "bits_per_byte", "rare"],
        )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BLOCK
    # A row's block depends on the row only, so asking and scoring see the same blocks.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")).groupBy("block")
    asked = _by_slot(dealt.applyInArrow(ask, SLOTTED).union(_model(trained.counts)))
    answers = asked.mapInArrow(answer, "slot int, block int, logs binary")
    own = dealt.cogroup(answers.groupBy("block")).applyInArrow(
        run, "doc_id long, n_tokens long, known long, base double, score double, bits_per_byte double, rare array<long>"
    )
    own = cut(own.withColumn("row", F.monotonically_increasing_id()))
    counted_words = trained.counts.filter(F.col("kind") == WORD).select("key", "n")
    rest = (
        own.select("row", F.explode("rare").alias("key"))
        .join(counted_words, "key")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("sum"))
    )
    each = float(np.log10(trained.tokens + trained.distinct + 1))
    return own.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("sum", F.lit(0.0)) - each * F.col("n_tokens")).alias("base_score"), "score", "bits_per_byte",
    )
