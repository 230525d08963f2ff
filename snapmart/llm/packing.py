"""Packing documents into training sequences of several context sizes.

Every document is encoded and closed with an end id. Whole windows of a long
document are sequences of their own. What remains goes to the smallest context
size that holds it; a window is opened by the longest remainder, its gap is
filled with the largest shorter ones, and the last gap with the start of a
longer one. Every sequence is exactly as long as its context size, so that
none needs padding. Sequences of one size are dealt to steps of equally many
tokens.

Each task packs its own rows, holding at most a few thousand remainders: no
shuffle, and no effect of a source or key that holds many rows.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import portions, raw
from snapmart.llm.tokens import encoder

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_length int, step_id long"
)


class Packer:
    """Packs remainders of documents; ``rows`` holds the pieces laid out so far."""

    def __init__(self, sizes: tuple[int, ...], step_tokens: int, held: int, first_id: int):
        self.sizes, self.step_tokens, self.held = sorted(sizes), step_tokens, held
        self.waiting: list[tuple] = []  # (tokens, order, doc_id, start, ids, doc_tokens), sorted
        self.order, self.sequence, self.step = count(), count(first_id), count(first_id)
        self.steps: dict[int, list[int]] = {}  # by size: step and tokens it has left
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, most = len(ids) // 4, self.sizes[-1]
        whole = total - total % most
        for start in range(0, whole, most):
            self.lay(most, [(doc_id, start, ids[4 * start : 4 * (start + most)], total)])
        self.wait(doc_id, whole, ids[4 * whole :], total)
        if len(self.waiting) > self.held:
            while len(self.waiting) > self.held // 2:
                self.window()

    def wait(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        if ids:
            insort(self.waiting, (len(ids) // 4, next(self.order), doc_id, start, ids, total))

    def window(self) -> None:
        tokens, _, *first = self.waiting.pop()
        size = next(s for s in self.sizes if s >= tokens)
        pieces, gap = [tuple(first)], size - tokens
        while gap and self.waiting:
            at = bisect_right(self.waiting, (gap, float("inf")))
            if at:
                tokens, _, *piece = self.waiting.pop(at - 1)
                pieces.append(tuple(piece))
                gap -= tokens
            else:
                _, _, doc_id, start, ids, total = self.waiting.pop(0)
                pieces.append((doc_id, start, ids[: 4 * gap], total))
                self.wait(doc_id, start + gap, ids[4 * gap :], total)
                gap = 0
        if gap:
            self.split(pieces, size - gap)
        else:
            self.lay(size, pieces)

    def split(self, pieces: list[tuple], tokens: int) -> None:
        """The last window of a task, as sequences whose sizes are powers of two."""
        pieces = pieces[::-1]
        for size in (1 << b for b in reversed(range(tokens.bit_length())) if tokens >> b & 1):
            own, gap = [], size
            while gap:
                doc_id, start, ids, total = pieces.pop()
                own.append((doc_id, start, ids[: 4 * gap], total))
                if len(ids) > 4 * gap:
                    pieces.append((doc_id, start + gap, ids[4 * gap :], total))
                gap -= len(own[-1][2]) // 4
            self.lay(size, own)

    def lay(self, size: int, pieces: list[tuple]) -> None:
        step = self.steps.get(size)
        if not step or step[1] < size:
            step = self.steps[size] = [next(self.step), self.step_tokens]
        step[1] -= size
        sequence, offset = next(self.sequence), 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset, size, step[0]))
            offset += len(ids) // 4


def pack(
    docs: DataFrame,
    definition: str,
    end_id: int = 1,
    sizes: tuple[int, ...] = (256, 512, 1024, 2048),
    step_tokens: int = 65_536,
    held: int = 4096,
) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, text; others are ignored).

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``offset`` its place in the sequence. A null or empty text is a document of
    its end id alone. Repeated rows and ids are packed as often as they occur;
    an empty table gives no rows. ``sizes`` are powers of two; sequences are
    shorter only at the end of a task, where each is a power of two as well.
    """
    names = [f.split()[0] for f in PIECES.split(", ")]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        packer = Packer(sizes, step_tokens, held, TaskContext.get().partitionId() << 33)

        def out() -> pa.RecordBatch:
            columns = list(zip(*packer.rows))
            packer.rows = []
            kinds = [pa.binary() if n == "ids" else pa.int32() if n == "sequence_length" else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for some in portions(batch, 1):
                texts = [t.decode("utf-8", "replace") for t in raw(some.column(1))]
                for doc_id, ids in zip(some.column(0).to_pylist(), encode(texts)):
                    packer.add(doc_id, ids + end)
                    if len(packer.rows) > 1000:
                        yield out()
        while packer.waiting:
            packer.window()
        if packer.rows:
            yield out()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
