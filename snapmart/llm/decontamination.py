"""Finding test items inside training documents with Wu-Manber search.

A pattern is a window of consecutive words of a benchmark item. The search
looks at the last two words of the next possible place: a shift table tells how
far no pattern can end there, and where the shift is zero, the patterns filed
under those two words are compared with the document directly. Most words of a
clean document are thus never looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import raw, stored

_SPACES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_SPACES).split()


class Search:
    """Wu-Manber search for word sequences that are all ``length`` words long."""

    def __init__(self, length: int, patterns: Iterable[tuple[bytes, ...]]):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[object, int] = {}
        self.ends: dict[object, dict[bytes, set[tuple[bytes, ...]]]] = {}
        for p in patterns:
            for end in range(self.block, length + 1):
                key = p[end - 2 : end] if self.block == 2 else p[0]
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.ends.setdefault(key, {}).setdefault(p[0], set()).add(p)

    def places(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and text of each occurrence in ``words``."""
        shift, length, far, pair = self.shift.get, self.length, self.far, self.block == 2
        at, n = length - 1, len(words)
        while at < n:
            key = (words[at - 1], words[at]) if pair else words[at]
            step = shift(key, far)
            if not step:
                start, step = at - length + 1, 1
                filed = self.ends[key].get(words[start])
                if filed and (found := tuple(words[start : at + 1])) in filed:
                    yield start, found
            at += step


class Items:
    """All windows of a bounded block of benchmark items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.holders: dict[tuple[bytes, ...], set[str | None]] = {}
        for item, text in items:
            words = tuple(words_of(text))
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.holders.setdefault(words[i : i + size], set()).add(item)
        lengths: dict[int, list] = {}
        for p in self.holders:
            lengths.setdefault(len(p), []).append(p)
        self.searches = [Search(n, ps) for n, ps in sorted(lengths.items())]

    def within(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Maximal hit spans of word positions, and the items with occurring windows."""
        found, items = [], set()
        for search in self.searches:
            for start, pattern in search.places(words):
                found.append((start, start + search.length))
                items |= self.holders[pattern]
        spans: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
        return spans, items


HITS = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def _with_hits(docs: DataFrame, items: Items) -> DataFrame:
    """``docs`` with its hits in one block of items after its own columns."""
    at = docs.columns.index("text")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in raw(batch.column(at)):
                words = words_of(text)
                spans, found = items.within(words)
                rows.append((len(words), spans, sorted(i for i in found if i is not None)))
            counts, spans, found = zip(*rows) if rows else ((), (), ())
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(batch.num_columns) if i != at]
                + [
                    pa.array(counts, pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind),
                    pa.array(found, pa.list_(pa.string())),
                ],
                [*names, "n_words", "spans", "items"],
            )

    own = ", ".join(f"{c} {kind}" for c, kind in docs.dtypes if c != "text")
    return docs.mapInArrow(run, f"{own}, {HITS}")


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_items: int = 20_000) -> DataFrame:
    """Words of each document of ``docs`` (doc_id, text) that lie in a window of a
    ``benchmark`` item (item_id, text): n_words, spans of word positions, items.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window, one without words none. Null texts have no words. An item without
    id marks words but isn't listed. Items are searched in blocks of
    ``block_items``, so what is sent to a task is bounded. Rows that share a doc_id,
    or have none, are documents of their own.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found: list[DataFrame] = []
    block: list[tuple[str | None, bytes]] = []
    for item, text in items.toLocalIterator():
        if len(block) == block_items:
            if not found:  # the blocks' hits are put together by a key that each row keeps
                docs = stored(docs.select(F.expr("uuid()").alias("row"), "doc_id", "text"), "keyed-documents")
            found.append(_with_hits(docs, Items(block, window)))
            block = []
        block.append((item, bytes(text or b"")))
    found.append(_with_hits(docs, Items(block, window)))
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    joined = every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return joined.drop("row").withColumn("spans", _merged("spans"))


def _merged(spans: str) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    return F.expr(
        f"""aggregate({spans}, cast(array() as array<struct<start: int, end: int>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
             'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))"""
    )


def judged(hits: DataFrame, share: int = 20) -> DataFrame:
    """``hits`` with the number of hit words, and whether they are at least one in ``share`` words."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
    )
