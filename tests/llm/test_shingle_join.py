import random
from itertools import combinations

import numpy as np
import pytest

from snapmart.llm import shingle_join
from snapmart.llm.shingle_join import Bands, _alike, _blocks, _sketch, near_duplicates, shingles
from tests.llm.corpora import frame, odd_documents


def sets_by_hand(text, words):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def by_hand(rows, words, percent):
    sets = [sets_by_hand(t, words) for _, t in rows]
    group = {i: i for i, _ in rows if i is not None}
    links = []
    holders = {}
    for n, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(n)
    pairs = {p for h in holders.values() for p in combinations(h, 2)}
    for a, b in pairs:
        if None not in (rows[a][0], rows[b][0]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links.append((rows[a][0], rows[b][0]))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return sorted(((i, len(s), group.get(i)) for (i, _), s in zip(rows, sets)), key=str)


def edited_copies(n, length, seed, most=0.12):
    """Made-up copies of one text, each with another share of its words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    return [
        (i, " ".join(w if rng.random() > rate else f"x{rng.randrange(10**6)}" for w in base))
        for i, rate in enumerate(rng.random() * most for _ in range(n))
    ]


CASES = [
    (1, "a b c d e f g"), (2, "A b  c\td e f\ng"), (3, "a b"), (4, "a B"), (5, "b a"), (6, None), (7, ""), (8, "  \n"),
    (9, None), (10, "a b c"), (None, "a b"), (11, "lone text of this id"), (11, "a b c"), (12, "x " * 500), (13, "x " * 400),
]


@pytest.mark.parametrize(
    "rows, words, percent",
    [
        (CASES, 4, 85), (CASES, 5, 80), (odd_documents(), 4, 85), (odd_documents(), 5, 80),
        (edited_copies(300, 150, 1), 4, 85), (edited_copies(200, 24, 2), 4, 85), (edited_copies(60, 1500, 3), 5, 80),
    ],
)
def test_equals_comparing_all_pairs(spark, rows, words, percent):
    found = near_duplicates(frame(spark, rows), words, percent, piece=64).collect()
    assert sorted(map(tuple, found), key=str) == by_hand(rows, words, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_of_any_size_share_a_block(percent):
    rng = np.random.default_rng(0)
    bands = Bands(percent)
    for n in [*range(1, 60), 100, 333, 1000, 5000]:
        for _ in range(10):
            both = int(np.ceil(percent * n / 100))
            pool = np.sort(rng.integers(0, 2**64, n, np.uint64))
            kept = np.sort(rng.choice(pool, both, replace=False))  # a subset at the threshold
            assert np.intersect1d(_blocks(pool, bands), _blocks(kept, bands)).size


@pytest.mark.parametrize("percent", [80, 85])
def test_sketches_of_linked_sets_are_near(percent):
    rng = np.random.default_rng(1)
    for n in [*range(1, 40), 63, 64, 70, 1023, 1100, 16384, 20000]:
        pool = np.unique(rng.integers(0, 2**64, n, np.uint64))
        kept = np.sort(rng.choice(pool, -(-percent * n // 100), replace=False))  # a subset at the threshold
        sets = [pool, kept, rng.integers(0, 2**64, n, np.uint64)]
        near = _alike(np.array(list(map(len, sets))), list(map(_sketch, sets)), np.arange(3), np.arange(3), percent)
        assert near[0, 1] and near[1, 0]
        assert n < 64 or not near[0, 2]


def test_only_texts_that_may_be_linked_are_compared(spark, monkeypatch):
    """Half of each made-up text stands in all of them, so they share blocks, but only two are near copies."""
    rng = random.Random(5)
    common = [f"c{i}" for i in range(250)]
    rows = [(i, " ".join(common + [f"w{rng.randrange(10**9)}" for _ in range(250)])) for i in range(40)]
    rows.append((40, rows[7][1] + " more"))
    sent, compared = [], shingle_join._compared

    def watched(texts, *others):
        sent.extend(r.doc_id for r in texts.select("doc_id").distinct().collect())
        return compared(texts, *others)

    monkeypatch.setattr(shingle_join, "_compared", watched)
    found = near_duplicates(frame(spark, rows), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 7 if i == 40 else i for i in range(41)}
    assert sorted(sent) == [7, 40]


def test_bands_grow_with_the_sets():
    rng = np.random.default_rng(4)
    pool = np.unique(rng.integers(0, 2**64, 5000, np.uint64))
    small, large = Bands(85, most=100), Bands(85)
    assert np.array_equal(_blocks(pool, small), _blocks(pool, large))
    asked = large.of(20_000_000)
    assert len(large.blocks) > max(asked)


def test_empty_table_and_short_texts(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    assert len(shingles(b"one two", 4)) == 1 and len(shingles(b" \n", 4)) == 0
