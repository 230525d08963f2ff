"""Toxicity of whole texts: a recurrent network over windows of words.

Each word enters the network with what labelled documents tell about the word
itself and about its character sequences, so that new forms of a known stem
count as well. The network reads every window of 32 words, each half covered by
the next; a document's score comes from its most toxic window. Labels are known
for documents only: training goes back and forth between finding each document's
most toxic window and fitting the network to those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.common import raw, remainder
from snapmart.llm.decontamination import words_of
from snapmart.llm.recurrent import Adam, BiGRU
from snapmart.llm.vocabulary import Vocabulary

SPAN, STRIDE = 32, 16
_BUCKETS = 1 << 18


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' sequences of 3 to 6 bytes, limits of words included, and each one's word."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = text == 32
    word, spaces = np.cumsum(space) - 1, np.concatenate(([0], np.cumsum(space)))
    buckets, owners = [], []
    hashed = text.astype(np.uint64)
    for n in range(2, 7):
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + text[n - 1 :] + np.uint64(n)
        if n > 2 and len(hashed):
            i = np.flatnonzero(spaces[n - 1 : n - 1 + len(hashed)] == spaces[1 : 1 + len(hashed)])
            buckets.append((hashed[i] * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int64))
            owners.append(word[i])
    return np.concatenate(buckets), np.concatenate(owners)


class Evidence:
    """How much more often a word or character sequence occurs in toxic documents."""

    def __init__(self, docs: list[list[bytes]], toxic: np.ndarray):
        words: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})
        grams = np.zeros((2, _BUCKETS), np.float32)
        for doc, label in zip(docs, toxic.tolist()):
            own = set(doc)
            count = words[label]
            for w in own:
                count[w] = count.get(w, 0) + 1
            if own:
                grams[label, np.unique(_grams(list(own))[0])] += 1
        n = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 2.0
        odds = lambda clean, bad: np.log((bad + 2 * n[1] / n.sum()) / n[1]) - np.log((clean + 2 * n[0] / n.sum()) / n[0])
        seen = [w for w, c in words[1].items() if c > 1]
        seen += [w for w, c in words[0].items() if c > 20 and w not in words[1]]
        self.words = {w: float(odds(words[0].get(w, 0), words[1].get(w, 0))) for w in seen}
        self.grams = odds(grams[0], grams[1]).astype(np.float32)

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """One row per word: by the word, and the highest, lowest and mean by its characters."""
        table = np.zeros((len(words), 4), np.float32)
        if not words:
            return table
        table[:, 0] = [self.words.get(w, 0.0) for w in words]
        buckets, owner = _grams(words)
        value = self.grams[buckets]
        order = np.argsort(owner, kind="stable")
        owner, value = owner[order], value[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        at, count = owner[starts], np.diff(np.append(starts, len(owner)))
        table[at, 1] = np.maximum.reduceat(value, starts)
        table[at, 2] = np.minimum.reduceat(value, starts)
        table[at, 3] = np.add.reduceat(value, starts) / count
        return table


def _windows(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the documents, and each one's document; a short document is one padded window."""
    found, owners = [], []
    for i, rows in enumerate(docs):
        if len(rows) < SPAN:
            rows = np.concatenate((rows, np.zeros(SPAN - len(rows), np.int32)))
        starts = np.append(np.arange(0, len(rows) - SPAN, STRIDE), len(rows) - SPAN)
        found.append(np.lib.stride_tricks.sliding_window_view(rows, SPAN)[starts])
        owners.append(np.full(len(starts), i))
    return np.concatenate(found), np.concatenate(owners)


def _highest(network: BiGRU, gates: dict[str, np.ndarray], windows: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's highest logit, and the window that has it."""
    real = windows > 0
    real[:, 0] = True  # a document without words is a window of nothing
    logits = np.concatenate([
        network.forward(gates, windows[i : i + 2048], real[i : i + 2048]) for i in range(0, len(windows), 2048)
    ])
    order = np.lexsort((-logits, owners))
    best = order[np.flatnonzero(np.diff(owners[order], prepend=-1))]
    return logits[best], best


def _calibration(scores: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of labels on the highest logit and the document's length."""
    x = np.stack((scores, np.log1p(sizes), np.ones(len(scores))), 1)
    b = np.array([0.1, 0.0, -1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        b += np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * b), -2, 2)
    return b


class Model:
    """A trained classifier of texts, small enough to travel with every task."""

    def __init__(self, texts: list[bytes], toxic: list[int], rounds: int = 3, passes: int = 10):
        docs, labels = [words_of(t) for t in texts], np.array(toxic, np.int64)
        self.network, self.weights = BiGRU(4), np.array([0.0, 0.0, -2.0])
        self.evidence = Evidence(docs, labels)
        if not len(labels):
            return
        # The network learns from words judged by the other half of the documents.
        table, windows, owners, base = [np.zeros((1, 4), np.float32)], [], [], 1
        for half in (0, 1):
            own = np.arange(len(docs)) % 2 == half
            part = [d for d, o in zip(docs, own) if o]
            if not part:
                continue
            other = Evidence([d for d, o in zip(docs, own) if not o], labels[~own])
            words = Vocabulary(lambda new: {"x": other.inputs(new)}, most=10**9)
            found, owner = _windows(words.at(part))
            table.append(words.tables["x"][1 : words.used])
            windows.append(np.where(found > 0, found + base - 1, 0))
            owners.append(np.flatnonzero(own)[owner])
            base += words.used - 1
        table, windows, owners = np.concatenate(table), np.concatenate(windows), np.concatenate(owners)
        strength = (table[:, 0] + table[:, 1])[windows].max(1)
        order = np.lexsort((-strength, owners))
        best = order[np.flatnonzero(np.diff(owners[order], prepend=-1))]
        rng, optimizer = np.random.default_rng(0), Adam()
        for _ in range(rounds):
            for _ in range(passes):
                for some in np.array_split(rng.permutation(len(best)), -(-len(best) // 128)):
                    at = windows[best[some]]
                    real = at > 0
                    real[:, 0] = True
                    optimizer.step(self.network.p, self.network.gradients(table, at, real, labels[some])[1])
            scores, best = _highest(self.network, self.network.gates(table), windows, owners)
        self.weights = _calibration(scores, np.array([len(d) for d in docs]), labels)

    def scorer(self):
        """A function from texts to scores between 0 and 1, for one worker."""
        gates = lambda new: self.network.gates(self.evidence.inputs(new) if new else np.zeros((1, 4), np.float32))
        words = Vocabulary(gates, most=150_000)  # a worker's tables then stay under about 100 MB

        def score(texts: list[bytes]) -> np.ndarray:
            docs = [words_of(t) for t in texts]
            windows, owners = _windows(words.at(docs))
            highest, _ = _highest(self.network, words.tables, windows, owners)
            x = self.weights[0] * highest + self.weights[1] * np.log1p([len(d) for d in docs]) + self.weights[2]
            return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

        return score


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 3000) -> Model:
    """A model from labelled documents whose crc32(doc_id as text) mod 4 is not 2.

    At most ``most_documents`` of them are used, chosen by a hash of doc_id.
    Rows without doc_id, text or label don't count; without any the model
    gives every text the same low score.
    """
    chosen = (
        labels.filter("toxic in (0, 1) and doc_id is not null")
        .filter(remainder("doc_id", 4) != 2)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_documents)
    )
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return Model([r.text.encode() for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: Model, carried: tuple[str, ...] = ("doc_id",), name: str = "score") -> DataFrame:
    """Every row of ``docs`` with its columns ``carried`` and the score of its text as
    ``name``, which isn't one of them. Null counts as empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in carried if c != "text"]
    places = [0 if c == "text" else 1 + others.index(c) for c in carried]  # the text is sent once
    rows = docs.select("text", *others)
    kind = T.StructType([*(rows.schema[i] for i in places), T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = sent.value.scorer()
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                some = batch.slice(low, 200)
                scores = pa.array(judge(raw(some.column(0))), pa.float64())
                yield pa.RecordBatch.from_arrays([*(some.column(i) for i in places), scores], kind.names)

    return rows.mapInArrow(run, kind)
