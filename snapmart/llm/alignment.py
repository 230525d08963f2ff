"""Which tokens of two tokenizers cover the same bytes, counted over a whole corpus.

Both tokenizers cut the same text into tokens. Where a token of each ends at the
same byte, a group of tokens closes. Any byte range of a text is a fragment: an
open prefix up to the first such place, closed groups, and an open suffix. Two
neighbouring fragments make one fragment, in whatever order neighbours are joined,
so a very long text is cut into ranges that go to different tasks, and a tree of
joins closes the groups between them.

Neither tokenizer joins a word to the blank behind it. A text is thus a sequence
of words that are fragments without open ends, and each distinct word is encoded
once. Texts travel in blocks of a few megabytes, and each block asks once for the
corpus counts of its token pairs.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapmart.llm.common import cut, raw, stored

# White space other than blank and newline. A word doesn't end behind it, because
# a byte-level tokenizer treats a whole run of white space as one.
_OTHER = r"\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_HAS_OTHER = re.compile(f"[{_OTHER}]")
_RUN = r"(?:[ \n]*[^ \n]+|[ \n]+)"
_WORD = re.compile(_RUN)
_WORD_WITH_OTHER = re.compile(f"{_RUN}(?:(?<=[{_OTHER}]){_RUN})*")
_SAFE_CUT = re.compile(rb"(?<=[!-~])[ \n]")
_LONGEST_WORD = 4096
_MOST_KNOWN = 1_500_000  # characters of known words

Tokens = tuple[bytes, bytes]  # ids of both tokenizers, little-endian unsigned 32-bit


def words_of(text: str) -> list[str]:
    """Pieces of a text between which neither tokenizer makes a token."""
    return (_WORD_WITH_OTHER if _HAS_OTHER.search(text) else _WORD).findall(text)


class Tokenizers:
    """A byte-level BPE (A) and a piece BPE with byte fallback (B), with their tokens' bytes."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A byte-level vocabulary writes printable bytes as themselves and the rest as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [x for x in range(256) if x not in printable]
        byte = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(others)}
        vocabulary = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte.get(c, 63) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the piece model joins words to the white space behind them")
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = tuple(np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, (self.bytes_a, self.bytes_b))))]
        self.known: dict[str, Tokens | None] = {}
        self.held = 0

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that starts with a blank or newline; None if a tokenizer doesn't give its bytes back."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # B puts a blank in front of every text but an empty one. It never joins that to a newline.
        b = self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]
        if text == " ":
            b = [self.b.piece_to_id("▁")]
        data = text.encode()
        same = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else None

    def _learn(self, words: list[str]) -> None:
        """Encode words that end in no white space in one call, and find their limits again."""
        found = self._encode("".join(words)) if words else None
        if found is None:
            for w in words:
                one = self._encode(w)
                self.known[w] = one and tuple(np.array(x, "<u4").tobytes() for x in one)
            return
        ends = np.cumsum([len(w.encode()) for w in words])
        data, limits = [], []
        for ids, sizes in zip(found, self.sizes):
            ids = np.array(ids, "<u4")
            data.append(ids.tobytes())
            limits.append([0, *(4 * (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)).tolist()])
        (a, b), (at_a, at_b) = data, limits
        for n, w in enumerate(words):
            self.known[w] = (a[at_a[n] : at_a[n + 1]], b[at_b[n] : at_b[n + 1]])

    def forget(self) -> None:
        self.known.clear()
        self.held = 0

    def tokens(self, words: Iterable[str]) -> list[Tokens | None]:
        """Both tokenizers' ids of each word."""
        if self.held > _MOST_KNOWN:
            self.forget()
        words = list(words)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        self.held += sum(map(len, new))
        last = [w for w in new if w[-1].isspace()]
        new = [w for w in new if not w[-1].isspace()]
        for low in range(0, len(new), 5000):
            self._learn(new[low : low + 5000])
        for w in last:
            self._learn([w])
        return [self.known[w] for w in words]


_loaded: dict[tuple[str, bytes], Tokenizers] = {}


def tokenizers(definition: str, model: bytes) -> Tokenizers:
    """The worker's tokenizers, built once per process."""
    if (definition, model) not in _loaded:
        _loaded.clear()
        _loaded[definition, model] = Tokenizers(definition, model)
    return _loaded[definition, model]


class Fragment(NamedTuple):
    """A byte range of a text: tokens before its first closing place, the groups that
    joins have closed since, and tokens behind its last closing place.

    ``groups`` is None if nothing closes in the range; all tokens are then in ``prefix``.
    Each group is (place, tokens); ``place`` says where a group that begins in the suffix stands.
    """

    prefix: Tokens
    groups: list[tuple[int, Tokens]] | None
    suffix: Tokens
    place: int


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment that two neighbouring ones make; associative."""
    plus = lambda x, y: (x[0] + y[0], x[1] + y[1])
    if left.groups is None:
        return right._replace(prefix=plus(left.prefix, right.prefix))
    if right.groups is None:
        return left._replace(suffix=plus(left.suffix, right.prefix))
    between = (left.place, plus(left.suffix, right.prefix))
    return Fragment(left.prefix, [*left.groups, between, *right.groups], right.suffix, right.place)


def ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges (low, high) of about ``size`` bytes, each with the limits of the words that it touches.

    A limit may lie inside a word; only behind very long words it moves to their end.
    """

    def next_cut(at: int) -> int:
        found = _SAFE_CUT.search(data, at)
        return found.start() if found else len(data)

    low = start = 0
    while low < len(data):
        high = min(len(data), low + size)
        near = [m.start() for m in _SAFE_CUT.finditer(data, max(low, high - _LONGEST_WORD), high)]
        end = next_cut(high)
        if not near or end - high > _LONGEST_WORD:
            high, near = end, [end]
        yield low, high, start, end
        low, start = high, near[-1]


def fragment(data: bytes, low: int, high: int, known: Tokenizers, place: int) -> tuple[Fragment, Tokens] | None:
    """The fragment of bytes low to high of ``data``, which holds whole words, and the tokens
    closed inside it. A token belongs to the range that it ends in."""
    own = known.tokens(words_of(data.decode()))
    if None in own:
        return None
    ids = [np.frombuffer(b"".join(x), "<u4") for x in zip(*own)]
    ends = [np.cumsum(sizes[x]) for sizes, x in zip(known.sizes, ids)]
    shared = np.intersect1d(*ends, assume_unique=True)
    shared = shared[(shared > low) & (shared <= high)]
    take = lambda first, last: tuple(x[(e > first) & (e <= last)].tobytes() for x, e in zip(ids, ends))
    if not len(shared):
        return Fragment(take(low, high), None, (b"", b""), place), (b"", b"")
    return Fragment(take(low, shared[0]), [], take(shared[-1], high), place), take(shared[0], shared[-1])


class Links:
    """Groups and overlapping token pairs of closed pieces, given as both tokenizers' ids and counts per piece."""

    def __init__(self, known: Tokenizers, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray):
        self.known, self.a, self.b, self.n_a, self.n_b = known, a, b, n_a, n_b
        self.ends_a, self.ends_b = np.cumsum(known.sizes[0][a]), np.cumsum(known.sizes[1][b])
        places = np.concatenate((self.ends_a, self.ends_b))
        places.sort(kind="stable")  # two sorted runs
        again = places[1:] == places[:-1]
        self.shared = places[1:][again]
        # Between two neighbouring ends of either side lies exactly one overlapping pair.
        places = places[np.concatenate(([True], ~again))] if len(places) else places
        self.pairs = a[np.searchsorted(self.ends_a, places)].astype(np.int64) << 32 | b[np.searchsorted(self.ends_b, places)]
        closed = np.concatenate(([0], self.ends_a))[np.concatenate(([0], np.cumsum(n_a)))]
        self.link_limits = np.searchsorted(places, closed, "right")
        self.group_limits = np.searchsorted(self.shared, closed, "right")

    def texts(self) -> list[str]:
        """Each piece's groups as ``a1,a2|b1;`` and so on."""
        group_a, group_b = np.searchsorted(self.shared, self.ends_a), np.searchsorted(self.shared, self.ends_b)
        last_a, last_b = np.isin(self.ends_a, self.shared), np.isin(self.ends_b, self.shared)
        of_a, of_b = np.cumsum(np.bincount(group_a, minlength=1)), np.concatenate(([0], np.cumsum(np.bincount(group_b, minlength=1))))
        most = len(self.known.names) // 3
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + of_b[group_a]] = self.a + most * last_a
        order[np.arange(len(self.b)) + of_a[group_b]] = self.b + 2 * most * last_b
        names = list(map(self.known.names.__getitem__, order.tolist()))
        limits = np.concatenate(([0], np.cumsum(self.n_a + self.n_b))).tolist()
        return ["".join(names[low:high]) for low, high in zip(limits, limits[1:])]


def _sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[limits[1:]] - total[limits[:-1]]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


_KIND = pa.schema(
    [
        ("block", pa.string()), ("key", pa.string()),
        ("rows", pa.list_(pa.struct([("doc_id", pa.int64()), ("place", pa.int32()), ("pieces", pa.int32())]))),
        ("whole", pa.bool_()), ("pieces", pa.binary()), ("a", pa.binary()), ("b", pa.binary()), ("n_a", pa.binary()), ("n_b", pa.binary()),
        ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int32())]))),
        ("open", pa.list_(pa.binary())), ("closes", pa.bool_()),
    ]
)
_BLOCK = (
    "block string, key string, rows array<struct<doc_id: long, place: int, pieces: int>>, whole boolean, pieces binary, a binary, "
    "b binary, n_a binary, n_b binary, pairs array<struct<a: int, b: int, docs: int>>, open array<binary>, closes boolean"
)


def _block(
    known: Tokenizers, rows: list[tuple[int | None, int, np.ndarray]], pieces: list[Tokens], key: str | None = None,
    open_ends: Fragment | None = None, whole: bool = True,
) -> pa.RecordBatch:
    """One row with some texts' pieces, as numbers into a table of distinct pieces, and the
    token pairs in them with the number of texts that hold each."""
    sides = [b"".join(x) for x in zip(*pieces)] or [b"", b""]
    counts = [np.array([len(p[i]) // 4 for p in pieces], "<i4") for i in (0, 1)]
    links = Links(known, *(np.frombuffer(x, "<u4") for x in sides), *counts)
    pairs, of_link = np.unique(links.pairs, return_inverse=True)
    used = np.concatenate([r[2] for r in rows] or [np.zeros(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
    once = np.unique(row * (len(pieces) + 1) + used)
    row, piece = np.divmod(once, len(pieces) + 1)
    n = np.diff(links.link_limits)[piece]
    held = np.unique(np.repeat(row, n) * (len(pairs) + 1) + of_link[_spread(links.link_limits[piece], n)])
    docs = np.bincount(held % (len(pairs) + 1), minlength=len(pairs))
    found = pa.StructArray.from_arrays(
        [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(docs.astype(np.int32))],
        ["a", "b", "docs"],
    )
    values = [
        [uuid.uuid4().hex], [key], [[{"doc_id": i, "place": p, "pieces": len(x)} for i, p, x in rows]], [whole],
        *([zstandard.compress(x, 3)] for x in (used.astype("<i4").tobytes(), *sides, *(c.tobytes() for c in counts))), None,
        [[*open_ends.prefix, *open_ends.suffix] if open_ends else None], [open_ends.groups is not None if open_ends else None],
    ]
    arrays = [
        pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), found) if v is None else pa.array(v, f.type)
        for v, f in zip(values, _KIND)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=_KIND)


def _short(docs: DataFrame, load, size: int) -> DataFrame:
    """Blocks of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load()
        ids: list[int | None] = []
        texts: list[list[str]] = []
        held = 0

        def block() -> pa.RecordBatch:
            names = list(dict.fromkeys(chain.from_iterable(texts)))
            found = known.tokens(names)
            bad = {w for w, t in zip(names, found) if t is None}
            own = [[] if bad and not bad.isdisjoint(t) else t for t in texts]
            at = {w: n for n, w in enumerate(names)}
            rows = [(i, 0, np.fromiter(map(at.__getitem__, t), np.int64, len(t))) for i, t in zip(ids, own)]
            return _block(known, rows, [t or (b"", b"") for t in found])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                text = text.as_py()
                ids.append(doc_id.as_py())
                texts.append(words_of(" " + text) if text else [])
                held += len(text or "") + 64
                if held >= size:
                    yield block()
                    ids, texts, held = [], [], 0
        if ids:
            yield block()
        known.forget()

    return docs.mapInArrow(run, _BLOCK)


def _long(docs: DataFrame, load, size: int) -> DataFrame:
    """Blocks of one byte range each, which have open ends."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "doc_id", "part", "low", "high", "data"]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), raw(batch.column(1))):
                key, data = uuid.uuid4().hex, b" " + text
                for part, (low, high, start, end) in enumerate(ranges(data, size)):
                    row = [key, doc_id, part, low - start, high - start, data[start:end]]
                    kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load()
        for batch in batches:
            for key, doc_id, part, low, high, data in zip(*(c.to_pylist() for c in batch.columns)):
                found = fragment(data, low, high, known, part)
                ends, closed = found or (Fragment((b"", b""), [], (b"", b""), part), (b"", b""))
                yield _block(known, [(doc_id, 2 * part + 1, np.zeros(1, np.int64))], [closed], key, ends, found is not None)

    # Written first, so that a text keeps its key when a task runs again.
    parts = stored(docs.mapInArrow(split, "key string, doc_id long, part int, low long, high long, data binary"), "text-ranges")
    return parts.repartition("key", "part").mapInArrow(run, _BLOCK)


_GROUP = "key string, doc_id long, part int, open array<binary>, closes boolean, place int, group array<binary>"


def _between(fragments: DataFrame, load, fan: int = 32) -> DataFrame:
    """Blocks of the groups that close between ranges, from joining ``fan`` neighbours at a time."""
    names = ["key", "doc_id", "part", "open", "closes", "place", "group"]
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.bool_(), pa.int32(), pa.list_(pa.binary())]
    table = lambda rows: pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def join(neighbours: pa.Table) -> pa.Table:
        rows = sorted(neighbours.to_pylist(), key=lambda r: r["part"])
        whole = None
        for r in rows:
            a, b, c, d = r["open"]
            one = Fragment((a, b), [] if r["closes"] else None, (c, d), r["place"])
            whole = joined(whole, one) if whole else one
        key, doc_id, part = rows[0]["key"], rows[0]["doc_id"], rows[0]["part"] // fan
        out = [(key, doc_id, None, None, None, 2 * place + 2, group) for place, group in whole.groups or ()]
        ends = [*whole.prefix, *whole.suffix]
        return table([*out, (key, doc_id, part, ends, whole.groups is not None, whole.place, None)])

    def block(groups: pa.Table) -> pa.Table:
        rows = sorted(groups.to_pylist(), key=lambda r: r["place"])
        own = [(r["doc_id"], r["place"], np.array([n])) for n, r in enumerate(rows)]
        return pa.Table.from_batches([_block(load(), own, [tuple(r["group"]) for r in rows], rows[0]["key"])])

    level = fragments.withColumn("place", F.col("part")).withColumn("group", F.lit(None).cast("array<binary>"))
    closed = []
    while True:
        level = cut(level.groupBy("key", F.floor(F.col("part") / fan)).applyInArrow(join, _GROUP))
        closed.append(level.filter("group is not null"))
        level = level.filter("group is null")
        if level.filter("part > 0").isEmpty():
            break
    # What is still open at a text's start is its first group; its end closes the last one.
    first = level.withColumn("group", F.slice("open", 1, 2)).withColumn("place", F.lit(0))
    for more in closed:
        first = first.unionByName(more)
    return first.groupBy("key").applyInArrow(block, _BLOCK)


def _scored(blocks: DataFrame, counts: DataFrame, load) -> DataFrame:
    """Each row of the blocks with its totals and groups, given the counts of the blocks' pairs."""
    names = ["key", "doc_id", "place", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for block in left.to_pylist():
            a, b, n_a, n_b, used = (np.frombuffer(zstandard.decompress(block[x]), "<i4") for x in ("a", "b", "n_a", "n_b", "pieces"))
            links = Links(load(), a, b, n_a, n_b)
            pairs = right["a"].to_numpy().astype(np.int64) << 32 | right["b"].to_numpy()
            order = np.argsort(pairs)
            at = np.searchsorted(pairs[order], links.pairs)
            docs, best = (right[x].to_numpy()[order][at].astype(np.int64) for x in ("docs", "best"))
            totals = [links.n_a, links.n_b, np.diff(links.group_limits), np.diff(links.link_limits)]
            totals += [_sums(best, links.link_limits), _sums(docs, links.link_limits)]
            limits = np.concatenate(([0], np.cumsum([r["pieces"] for r in block["rows"]]))).astype(np.int64)
            texts, use, at = links.texts(), used.tolist(), limits.tolist()
            groups = ["".join(map(texts.__getitem__, use[low:high]))[:-1] for low, high in zip(at, at[1:])]
            rows = block["rows"]
            found.append(
                pa.table(
                    [pa.array([block["key"]] * len(rows), pa.string()), pa.array([r["doc_id"] for r in rows], pa.int64())]
                    + [pa.array([r["place"] for r in rows], pa.int32())]
                    + [pa.array(_sums(t[used], limits)) for t in totals]
                    + [pa.array(groups, pa.string())],
                    names,
                )
            )
        return pa.concat_tables(found)

    kind = "key string, doc_id long, place int, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    own = blocks.select("block", "key", "rows", "pieces", "a", "b", "n_a", "n_b")
    return own.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(run, kind)


def align(docs: DataFrame, definition: str, model: bytes, size: int = 1 << 16, block: int = 1 << 21) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    ``definition`` is the file of a byte-level BPE that encodes a blank and the text (A), ``model``
    that of a piece BPE that adds this blank itself (B). Names of special tokens are plain text.
    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``. A link is a pair of an A and a B
    token that overlap. A pair of ids counts the rows that hold it linked: ``count_sum`` adds that up over
    a row's links, and ``n_best`` is the number of links whose count is the highest of their A id.
    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens
    and an empty ``groups``. Rows that share a doc_id are texts of their own. Texts over ``size`` bytes are
    cut into ranges of that size; others go into blocks of ``block`` characters.
    """
    sent = docs.sparkSession.sparkContext.broadcast((definition, model))
    load = lambda: tokenizers(*sent.value)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.octet_length("text") > size, F.lit(False))
    short_blocks = stored(_short(docs.filter(~long), load, block), "token-blocks")
    long_blocks = stored(_long(docs.filter(long), load, size), "token-blocks")
    fragments = long_blocks.select("key", F.col("rows")[0]["doc_id"].alias("doc_id"), "open", "closes", F.expr("int((rows[0].place - 1) / 2)").alias("part"))
    long_blocks = long_blocks.unionByName(stored(_between(fragments, load), "token-blocks"))

    own = lambda blocks: blocks.select("block", "key", F.inline("pairs"))
    broken = long_blocks.filter("not whole").select("key").distinct()
    once = own(long_blocks).join(broken, "key", "left_anti").select("key", "a", "b").distinct()
    counts = own(short_blocks).select("a", "b", "docs").union(once.select("a", "b", F.lit(1)))
    counts = cut(counts.groupBy("a", "b").agg(F.sum("docs").alias("docs")))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    ranked = counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).cast("int").alias("best"))
    asked = own(short_blocks).union(own(long_blocks)).select("block", "key", "a", "b").join(ranked, ["a", "b"], "left")
    answers = stored(asked.select("block", "key", "a", "b", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("docs", "best"))), "pair-counts")

    totals = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    short = _scored(short_blocks, answers.filter("key is null"), load).select("doc_id", *totals, "groups")
    parts = _scored(long_blocks, answers.filter("key is not null"), load).join(broken.withColumn("broken", F.lit(True)), "key", "left")
    text = F.concat_ws(";", F.transform(F.array_sort(F.collect_list(F.when(F.col("n_groups") > 0, F.struct("place", "groups")))), lambda x: x["groups"]))
    whole = parts.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), *(F.sum(t).alias(t) for t in totals), text.alias("groups"), F.max("broken").alias("broken")
    )
    kept = F.col("broken").isNull()
    return short.union(
        whole.select("doc_id", *(F.when(kept, F.col(t)).otherwise(0).alias(t) for t in totals), F.when(kept, F.col("groups")).otherwise("").alias("groups"))
    )
