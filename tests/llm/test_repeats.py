import random
from collections import Counter

import numpy as np
import pytest

from snapmart.llm.repeats import without_repeats
from snapmart.llm.suffix_sort import repeated_windows, suffix_array
from tests.llm.corpora import frame, odd_documents


def by_hand(rows, length=200):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = 1
        yield doc_id, bytes(b for b, g in zip(t, gone) if not g), len(t), int((np.diff(gone, prepend=0) == 1).sum())


def shared_passages():
    """Made-up texts that share passages of different lengths, with different ends."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randrange(30, 120)) for _ in range(6)]
    rows = []
    for i in range(120):
        p = rng.choice(passages)
        a, b = sorted(rng.sample(range(len(p)), 2)) if i % 3 else (0, len(p))
        rows.append((i, text(rng.randrange(40)) + p[a:b] + text(rng.randrange(40))))
    line = "one very common line of more than forty bytes"
    return rows + [(200 + i, text(30) + line + text(30)) for i in range(60)]


CASES = [
    (1, "a" * 200), (2, "b" * 201), (3, "ab" * 300), (4, None), (5, ""), (6, "x" * 199), (7, "x" * 199), (None, "n" * 150 + "m" * 150),
    (8, "n" * 150 + "m" * 150), (9, "same row " * 30), (9, "same row " * 30), (10, "\x00" * 250), (11, "é" * 130),
]


@pytest.mark.parametrize("rows", [CASES, shared_passages(), odd_documents(400)])
def test_equals_counting_every_string(spark, rows):
    found = [(r.doc_id, bytes(r.kept), r.n_bytes, len(r.spans)) for r in without_repeats(frame(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(by_hand(rows), key=str)


@pytest.mark.parametrize("most_texts", [1, 20])
def test_passage_with_different_text_around_is_compared_over_many_tasks(spark, most_texts):
    """Made-up texts that all hold one passage, so that its edges give one distinct text each."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = text(500)
    rows = [(i, text(150) + passage + text(150)) for i in range(100)] + shared_passages()[:60]
    found = without_repeats(frame(spark, rows), most_texts=most_texts)
    assert sorted(((r.doc_id, bytes(r.kept), r.n_bytes, len(r.spans)) for r in found.collect()), key=str) == sorted(by_hand(rows), key=str)


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for letters, n in ((2, 300), (4, 500), (256, 400), (1, 50)):
        text = rng.integers(0, letters, n).astype(np.uint8)
        data = text.tobytes()
        found = suffix_array(text, n)
        assert [data[i:] for i in found] == sorted(data[i:] for i in range(n))
    assert [x.tolist() for x in repeated_windows([b"abcdefghij", b"xabcdefghi"], 8)] == [[0, 1], [1, 2]]


def test_empty_table(spark):
    assert without_repeats(frame(spark, [])).count() == 0
