"""Language of whole texts by words first, then ever shorter character sequences.

A word that the training documents hold is scored by its log frequency in each
language. An unseen word is scored by its sequences of five characters; where
none is known, by four, and so on down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import remainder
from snapmart.llm.vocabulary import Vocabulary

_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 5
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower()) if text else []


def _sequences(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


class Model:
    """Log frequencies by language of words and of character sequences."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        self.words: dict[str, np.ndarray] = {}
        self.sequences: dict[int, dict[str, np.ndarray]] = {n: {} for n in range(1, _LONGEST + 1)}
        if not self.languages:
            return
        counts = [Counter() for _ in self.languages]
        for text, language in zip(texts, languages):
            counts[self.languages.index(language)].update(words_of(text))
        self.words = self._relative(counts, least=2)
        for n in range(1, _LONGEST + 1):
            grams = [Counter() for _ in self.languages]
            for own, all_words in zip(grams, counts):
                for word, c in all_words.items():
                    for g in _sequences(word, n):
                        own[g] += c
            self.sequences[n] = self._relative(grams, least=3)

    def _relative(self, counts: list[Counter], least: int) -> dict[str, np.ndarray]:
        """Smoothed log frequency in each language, less the mean over languages."""
        total = np.array([sum(c.values()) for c in counts]) + 1.0
        every = Counter()
        for c in counts:
            every.update(c)
        keys = [k for k, c in every.items() if c >= least]
        found = np.array([[c[k] for c in counts] for k in keys], np.float32).reshape(len(keys), len(counts))
        logs = np.log((found + 0.5) / total)
        return dict(zip(keys, (logs - logs.mean(1, keepdims=True)).astype(np.float32)))

    def word(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        for n in range(_LONGEST, 0, -1):
            found = [x for g in _sequences(word, n) if (x := self.sequences[n].get(g)) is not None]
            if found:
                return np.mean(found, 0)
        return np.zeros(len(self.languages), np.float32)

    def table(self, words: list[str]) -> dict[str, np.ndarray]:
        return {"x": np.array([self.word(w) for w in words], np.float32).reshape(len(words), len(self.languages))}

    def predictor(self):
        """A function from texts to languages and scores, for one worker."""
        known = Vocabulary(self.table)

        def predict(texts: list[str | None]) -> tuple[list[str], list[float]]:
            names, scores = [], []
            for text, rows in zip(texts, known.at([words_of(t) for t in texts])):
                # Fractions and raised digits count as word characters, but not as letters.
                if not len(rows) or not self.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = known.tables["x"][rows].sum(0, dtype=np.float64)
                best = int(total.argmax())
                names.append(self.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            return names, scores

        return predict


def train(docs: DataFrame, most_documents: int = 1000) -> Model:
    """A model from documents with a language whose crc32(doc_id as text) mod 4 is not 2.

    At most ``most_documents`` of each language are used, chosen by a hash of doc_id.
    """
    usable = docs.filter("lang is not null and doc_id is not null and text is not null").filter(remainder("doc_id", 4) != 2)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most_documents)
    )
    rows = usable.select("doc_id", "lang", "text").join(
        F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]
    ).collect()
    return Model([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the share of the best language, 0 to 1. A null text or one
    without letters is ``und`` with score 0, as is every text if the model
    knows no language. Only the text is looked at.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = sent.value.predictor()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                names, scores = predict(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
