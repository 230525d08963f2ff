import re

import pytest

from snapmart.llm.decontamination import find_items, judged
from tests.llm.corpora import frame, odd_documents

WORDS = [f"w{i}" for i in range(40)]
ITEMS = [(1, " ".join(WORDS[:20])), (2, "Two, Words!"), (3, None), (4, "..."), (None, "nameless item"), (5, "é"), (2, " ".join(WORDS[5:18]))]
DOCS = [
    (1, " ".join(WORDS)), (2, "x " + " ".join(WORDS[3:16]).upper() + " y"), (3, " ".join(WORDS[:12])), (4, None), (5, ""),
    (6, "one two-words two words"), (7, "a nameless item É é"), (8, "w1 " * 500 + "two words " * 3), (2, "a second text of this id"),
]


def by_hand(docs, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_here
        yield doc_id, len(w), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(w)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()), key=str)


def test_equals_comparing_every_window(spark):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert rows_of(judged(find_items(frame(spark, DOCS), items))) == sorted(by_hand(DOCS, ITEMS), key=str)


@pytest.mark.parametrize("block", [1, 20_000])
def test_items_of_whole_documents_in_any_block_size(spark, block):
    docs = odd_documents(150)
    items = [(i, t and t[50:400]) for i, t in docs[:6]] + [(99, " ".join((docs[7][1] or "").split()[:5]))]
    found = judged(find_items(frame(spark, docs), spark.createDataFrame(items, "item_id int, text string"), block_items=block))
    assert rows_of(found) == sorted(by_hand(docs, items), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_items(frame(spark, []), none).count() == 0
    assert rows_of(judged(find_items(frame(spark, [(1, "a b")]), none))) == [(1, 2, 0, [], False)]
