from collections import defaultdict

import pytest

from snapmart.llm.line_dedup import without_repeated_lines
from tests.llm.corpora import frame, odd_documents

LONG = "a line that many documents repeat"
CASES = [
    (1, f"{LONG}\none\n  {LONG.upper()}\t"), (2, LONG), (3, f"x\n{LONG}\n{LONG}"), (4, None), (5, ""),
    (6, "only two documents hold this line"), (7, "only two documents hold this line"),
    (8, "ééééééééééééééééééé"), (9, "ééééééééééééééééééé"), (10, "ééééééééééééééééééé"),  # 19 code points
    (11, f"{LONG} \n"), (11, f"other\n{LONG}"), (None, LONG),
]


def by_hand(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("rows", [CASES, odd_documents(), [(i, f"{LONG}\n{i}") for i in range(3000)]])
def test_equals_counting_by_hand(spark, rows):
    found = [tuple(r) for r in without_repeated_lines(frame(spark, rows)).select("row.*", "text", "n_lines", "n_dropped").collect()]
    assert sorted(found, key=str) == sorted(by_hand(rows), key=str)


def test_empty_table(spark):
    assert without_repeated_lines(frame(spark, [])).count() == 0
