import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from snapmart.llm.context_tree import DEPTH, counted, log_probabilities, packed, weighed
from snapmart.llm.language_model import score, train
from tests.llm.corpora import frame, odd_documents

CASES = [(1, "a b a"), (2, "A\tc"), (3, None), (4, ""), (5, "new words only"), (None, "a"), (1, "a b a"), (6, "é ü \x00 a")]


@pytest.mark.parametrize("known, rows", [(CASES[:4], CASES), (odd_documents(150), odd_documents(200)), ([], CASES)])
def test_word_scores_equal_counting_by_hand(spark, known, rows):
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for _, t in known for w in tokens(t))
    total = sum(counts.values()) + len(counts) + 1
    trained = train(frame(spark, known), most_words=50)
    assert trained.tokens == sum(counts.values())
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in score(frame(spark, rows), trained).collect())
    assert found == sorted(
        (i or 0, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 1) / total) for x in w), 6))
        for i, w in ((i, tokens(t)) for i, t in rows)
    )


def test_bytes_beat_words(spark, small_dir):
    docs = spark.read.parquet(f"{os.path.dirname(small_dir)}/sf0.1/documents.parquet")
    found = score(docs.filter("doc_id % 5 = 0"), train(docs.filter("doc_id % 5 != 0"))).collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert all(r.score < 0 for r in found)


def tree_of(texts):
    data = [packed(np.frombuffer(b"\0" * DEPTH + t + b"\0", np.uint8)).view(np.int64) for t in texts]
    return weighed(counted(*np.unique(np.concatenate(data), return_counts=True)), DEPTH, 0)[0]


def test_bytes_of_every_context_sum_to_one():
    levels = tree_of([(t or "").encode() for _, t in odd_documents(100)])
    contexts = np.unique(levels[DEPTH].keys >> 8)[::50]
    contexts = np.concatenate((contexts, contexts ^ (1 << 8 * DEPTH - 2), contexts ^ 5))  # known and unknown ones
    logs = log_probabilities((contexts[:, None] << 8 | np.arange(256)).ravel(), levels)
    assert np.allclose((10.0 ** logs.reshape(-1, 256)).sum(1), 1, atol=1e-6)


def by_hand(known, texts):
    """log10 probabilities of texts by a weighted tree of all contexts, built one decision at a time."""
    steps = lambda t: (
        (t[i - DEPTH : i], (t[i] | 256) >> (8 - k), t[i] >> (7 - k) & 1) for i in range(DEPTH, len(t)) for k in range(8)
    )
    pad = lambda t: b"\0" * DEPTH + t + b"\0"
    counts, longer = {}, {}
    for t in known:
        for context, node, bit in steps(pad(t)):
            for d in range(DEPTH + 1):
                counts.setdefault((context[DEPTH - d :], node), [0, 0])[bit] += 1
    weight, share = {}, {}
    for context, node in sorted(counts, key=lambda c: -len(c[0])):
        zeros, ones = counts[context, node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        weight[context, node], share[context, node] = own, 1.0
        if len(context) < DEPTH:
            below = longer[context, node]
            top = max(own, below)
            weight[context, node] = top + math.log((math.exp(own - top) + math.exp(below - top)) / 2)
            share[context, node] = math.exp(own - math.log(2) - weight[context, node])
        if context:
            longer[context[1:], node] = longer.get((context[1:], node), 0.0) + weight[context, node]
    for t in texts:
        total = 0.0
        for context, node, bit in steps(pad(t)):
            deepest = max(d for d in range(DEPTH + 1) if (context[DEPTH - d :], 1) in counts)
            p, left = 0.0, 1.0
            for d in range(deepest + 1):
                key = context[DEPTH - d :], node
                zeros, ones = counts.get(key, (0, 0))
                own = 1.0 if d == deepest else share.get(key, 0.5)
                p += left * own * ((ones if bit else zeros) + 0.5) / (zeros + ones + 1)
                left *= 1 - own
            total += math.log10(p)
        yield total


def test_every_context_counts(spark):
    """Made-up texts with more than 50,000 different contexts, most of them met once."""
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé ", k=400))) for i in range(60)]
    known = [t.encode() for _, t in rows]
    assert len({(t[i : i + d]) for t in known for d in range(1, DEPTH + 1) for i in range(len(t))}) > 50_000
    rows += [(100, rows[0][1][50:90] + "new" + rows[1][1][:30]), (101, None), (102, "ABC \x00")]
    found = {r.doc_id: r.score for r in score(frame(spark, rows), train(frame(spark, rows[:60]))).collect()}
    expected = dict(zip((i for i, _ in rows), by_hand(known, [(t or "").encode() for _, t in rows])))
    assert found == pytest.approx(expected, rel=1e-5)


def test_empty_table(spark):
    assert score(frame(spark, []), train(frame(spark, []))).count() == 0
