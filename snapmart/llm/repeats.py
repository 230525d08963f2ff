"""Removing long byte strings that occur more than once in a corpus.

A string of ``length`` bytes has one anchor: the sequence of 40 bytes in it with
the lowest hash. Equal strings have equal anchors, so only texts around the same
anchor need comparing. Each document sends one small row per anchor, with a hash
of all bytes that the anchor's strings cover. An anchor found once is done with;
if all texts around it are equal, all its strings repeat. What remains, mostly
the edges of shared passages, is compared by suffix arrays: texts are filed under
the bytes to the left and to the right of their anchor, of which equal strings
share one side at least, and every distinct text is filed once. Files with many
texts, as at the edges of a passage that stands in a third of all documents, are
compared by sorting their strings over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut, raw, runs, stored
from snapmart.llm.suffix_sort import repeated_windows

_GRAM = 40
_SEGMENT = 8_000_000
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_NO_ID = -(2**63) + 1  # stands for a null doc_id


def _hashed_grams(text: np.ndarray) -> np.ndarray:
    """64-bit hashes of all sequences of ``_GRAM`` bytes, by doubling: 1, 2, 4, 8, 16, 32, then 32 + 8."""
    size, hashes, parts = 1, text.astype(np.uint64) + np.uint64(1), {}
    while size < _GRAM:
        parts[size] = hashes
        if size * 2 > _GRAM:
            break
        factor = np.uint64(pow(_FACTOR, size, 1 << 64))
        hashes = hashes[:-size] * factor + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    n = len(text) - _GRAM + 1
    joined = parts[32][:n] * np.uint64(_FACTOR) + parts[8][32 : 32 + n]
    joined = (joined ^ (joined >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return joined ^ (joined >> np.uint64(32))


def anchors(text: bytes, length: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, place, first string, last string) of the anchors of all strings of a text."""
    found = []
    for low in range(0, max(1, len(text) - length + 1), _SEGMENT):
        part = np.frombuffer(text, np.uint8)[low : low + _SEGMENT + length - 1]
        if len(part) < length:
            continue
        hashes, width = _hashed_grams(part), length - _GRAM + 1
        n = len(hashes)
        # The lowest hash in each window of `width`, the leftmost among equals.
        keys = np.full(-(-n // width) * width, np.uint64(_MASK))
        keys[:n] = (hashes & np.uint64(_MASK ^ 0xFFFFFF)) | np.arange(n, dtype=np.uint64)
        blocks = keys.reshape(-1, width)
        from_left = np.minimum.accumulate(blocks, 1).ravel()
        from_right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        place = (np.minimum(from_right[: n - width + 1], from_left[width - 1 : n]) & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((hashes[place[first]].view(np.int64), place[first] + low, first + low, last + low))
    return found


ANCHORS = "key long, around long, id long, version int, place int, first int, last int"


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some, columns = batch.slice(low, 500), []
                for id, version, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), raw(some.column(2))):
                    for key, place, first, last in anchors(text, length):
                        around = [
                            xxhash.xxh3_64_intdigest(text[a : b + length], p - a) for p, a, b in zip(place.tolist(), first.tolist(), last.tolist())
                        ]
                        n = len(key)
                        columns.append((
                            key, np.array(around, np.uint64).view(np.int64), np.full(n, id), np.full(n, version, np.int32),
                            place.astype(np.int32), first.astype(np.int32), last.astype(np.int32),
                        ))
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], [f.split()[0] for f in ANCHORS.split(", ")])

    return docs.mapInArrow(run, ANCHORS)


def _filed(texts: DataFrame, length: int) -> DataFrame:
    """Texts around anchors, filed under each side of the anchor that a string can share."""
    side = (length - _GRAM) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, asked in zip(raw(batch.column(0)), batch.column(1).to_pylist()):
                for a in asked:
                    place, first, end = a["place"], a["first"], a["last"] + length
                    own = text[first:end]
                    if place - side >= first:
                        rows.append((xxhash.xxh3_64_intdigest(text[place - side : place + _GRAM], 1), a["key"], a["around"], own))
                    if place + _GRAM + side <= end:
                        rows.append((xxhash.xxh3_64_intdigest(text[place : place + _GRAM + side], 2), a["key"], a["around"], own))
            if rows:
                files, keys, around, own = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(files, np.uint64).view(np.int64)), pa.array(keys, pa.int64()), pa.array(around, pa.int64()), pa.array(own, pa.binary())],
                    ["file", "key", "around", "own"],
                )

    return texts.mapInArrow(run, "file long, key long, around long, own binary")


SPANS = "array<struct<start: int, end: int>>"


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans, sorted by start, with those that touch or overlap made one."""
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.zeros(0, np.int64)
    return starts[new], reach[np.append(new[1:], len(starts)) - 1] if len(new) else reach


def _compared(filed: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings in each text, counted from its start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 1):
            files = table.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, files[1:] != files[:-1]))
            shared = np.repeat(np.diff(np.append(starts, len(files))) > 1, np.diff(np.append(starts, len(files))))
            table = table.filter(pa.array(shared))
            if not table.num_rows:
                continue
            # A text in two files is compared once more with itself; only distinct texts may count.
            both = np.stack((table.column(1).to_numpy(), table.column(2).to_numpy()), 1)
            _, once = np.unique(both, axis=0, return_index=True)
            table = table.take(pa.array(once))
            spans = []
            for found in repeated_windows(table.column(3).to_pylist(), length):
                a, b = _merged(found, found + length)
                spans.append([{"start": x, "end": y} for x, y in zip(a.tolist(), b.tolist())])
            yield pa.RecordBatch.from_arrays(
                [*(table.column(i).combine_chunks() for i in (1, 2)), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["key", "around", "spans"],
            )

    return filed.repartition("file").sortWithinPartitions("file").mapInArrow(run, f"key long, around long, spans {SPANS}").filter("size(spans) > 0")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Strings of ``texts`` (key, around, own) whose hash occurs more than once, with their starts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                own = some.column(2).to_pylist()
                n = np.array([len(t) - length + 1 for t in own])
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(t[i : i + length]) for t in own for i in range(len(t) - length + 1)), np.uint64, n.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)), *(pa.array(np.repeat(some.column(i).to_numpy(), n)) for i in (0, 1)),
                        pa.array(np.concatenate([np.arange(x, dtype=np.int32) for x in n])),
                    ],
                    ["hash", "key", "around", "start"],
                )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                starts = some.column(3).to_pylist()
                n = [len(x) for x in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([t[i : i + length] for t, at in zip(some.column(2).to_pylist(), starts) for i in at], pa.binary()),
                        *(pa.array(np.repeat(some.column(i).to_numpy(), n)) for i in (0, 1)),
                        pa.array([i for at in starts for i in at], pa.int32()),
                    ],
                    ["string", "key", "around", "start"],
                )

    every = texts.mapInArrow(hashed, "hash long, key long, around long, start int")
    met = every.groupBy("hash").count().filter("count > 1")
    starts = every.join(met, "hash", "left_semi").groupBy("key", "around").agg(F.collect_list("start").alias("starts"))
    return texts.join(starts, ["key", "around"]).select("key", "around", "own", "starts").mapInArrow(
        cut_out, "string binary, key long, around long, start int"
    )


def _compared_by_range(texts: DataFrame, length: int) -> DataFrame:
    """As ``_compared``, for distinct texts (key, around, own) of any number: sorted
    strings are compared with their neighbours, and equal ones may lie in several tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(some: pa.RecordBatch, edge: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [some.column(0) if edge else pa.nulls(some.num_rows, pa.binary()), *some.columns[1:]], ["edge", "key", "around", "start"]
            )

        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                yield rows(batch.slice(0, 1), True)
            held = batch if before is None else pa.Table.from_batches([before, batch]).combine_chunks().to_batches()[0]
            strings = held.column(0).to_pylist()
            equal = np.array([a == b for a, b in zip(strings, strings[1:])], bool)
            yield rows(held.filter(pa.array(np.append(equal, False) | np.append(False, equal))), False)
            before = held.slice(held.num_rows - 1)
        if before is not None:
            yield rows(before, True)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts in batch.column(2).to_pylist():
                found = np.array(sorted(starts))
                spans.append([{"start": x, "end": y} for x, y in zip(*(z.tolist() for z in _merged(found, found + length)))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["key", "around", "spans"]
            )

    order = ["string", "key", "around", "start"]
    found = cut(
        _strings(texts, length).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "edge binary, key long, around long, start int")
    )
    # A task's first and last string may continue in the tasks beside it.
    place = F.struct("key", "around", "start")
    edges = found.filter("edge is not null").groupBy("edge").agg(F.collect_set(place).alias("places")).filter("size(places) > 1")
    every = found.filter("edge is null").select("key", "around", "start").union(edges.select(F.explode("places").alias("p")).select("p.*"))
    return every.groupBy("key", "around").agg(F.collect_set("start").alias("starts")).mapInArrow(merged, f"key long, around long, spans {SPANS}")


def _all_compared(filed: DataFrame, length: int, most_texts: int) -> DataFrame:
    """Spans of repeated strings in each text; no task holds a file of more than ``most_texts``."""
    filed = stored(filed, "filed-texts")
    large = cut(filed.groupBy("file").count().filter(F.col("count") > most_texts).select("file"))
    if large.isEmpty():
        return _compared(filed, length)
    # A text in two large files must not meet itself.
    texts = cut(filed.join(large, "file", "left_semi").select("key", "around", "own").dropDuplicates(["key", "around"]))
    return _compared(filed.join(F.broadcast(large), "file", "left_anti"), length).union(_compared_by_range(texts, length))


def without_repeats(docs: DataFrame, length: int = 200, most_texts: int = 5000) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, the bytes that stay, n_bytes before,
    and ``spans``, the maximal runs removed.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another. Strings don't cross
    documents and may cut characters, so the rest is binary. A null text is
    empty. Repeated rows repeat each other's strings. Up to ``most_texts`` texts
    around equal anchors are compared in one task, more by sorting over all tasks.
    """
    # Both joins with the texts need the same columns, so the texts are shuffled once.
    own = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"), F.hash("text").alias("version"), "text")
    found = _anchored(own, length)
    met = found.groupBy("key").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")).filter("n > 1")
    again = cut(found.join(met.select("key", (F.col("low") == F.col("high")).alias("alike")), "key"))

    differ = again.filter("not alike")
    distinct = differ.groupBy("key", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "version", "place", "first", "last")).alias("one")
    )
    asked = distinct.select("one.id", "one.version", F.struct("key", "around", "one.place", "one.first", "one.last").alias("a"))
    texts = own.join(asked.groupBy("id", "version").agg(F.collect_list("a").alias("asked")), ["id", "version"]).select("text", "asked")
    by_text = _all_compared(_filed(texts, length), length, most_texts).select("key", "around", F.explode("spans").alias("s"))

    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    whole = again.filter("alike").select("id", "version", span.alias("span"))
    copied = differ.join(distinct.filter("n > 1").select("key", "around"), ["key", "around"]).select("id", "version", span.alias("span"))
    partly = differ.join(by_text, ["key", "around"]).select(
        "id", "version", F.struct((F.col("first") + F.col("s.start")).alias("start"), (F.col("first") + F.col("s.end")).alias("end")).alias("span")
    )
    spans = whole.union(copied).union(partly).groupBy("id", "version").agg(F.collect_set("span").alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, some in zip(raw(batch.column(1)), batch.column(2).to_pylist()):
                pairs = np.array(sorted((s["start"], s["end"]) for s in some or ()), np.int64).reshape(-1, 2)
                a, b = _merged(pairs[:, 0], pairs[:, 1])
                a, b = a.tolist(), b.tolist()
                kept.append(b"".join(text[x:y] for x, y in zip([0, *b], [*a, len(text)])))
                sizes.append(len(text))
                removed.append([{"start": x, "end": y} for x, y in zip(a, b)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "kept", "n_bytes", "spans"],
            )

    return own.join(spans, ["id", "version"], "left").select(F.when(F.col("id") != _NO_ID, F.col("id")), "text", "spans").mapInArrow(
        run, f"doc_id long, kept binary, n_bytes long, spans {SPANS}"
    )
