import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm.minhash import _met, collections, near_duplicates, table_keys
from tests.llm.corpora import frame, odd_documents
from tests.llm.test_shingle_join import CASES, by_hand, edited_copies


@pytest.mark.parametrize(
    "rows, words, percent",
    [(CASES, 2, 80), (odd_documents(), 2, 80), (edited_copies(300, 150, 1), 2, 80), (edited_copies(150, 24, 2), 5, 80)],
)
def test_equals_comparing_all_pairs(spark, rows, words, percent):
    found = near_duplicates(frame(spark, rows), words, percent).collect()
    assert sorted(map(tuple, (r[:3] for r in found)), key=str) == by_hand(rows, words, percent)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_sets_meet_as_often_as_their_similarity_says():
    """With 3 hashes, a collection agrees with the cube of the similarity."""
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(400):
        pool = rng.integers(0, 2**64, 108, np.uint64)
        sets += [np.sort(pool[:96]), np.sort(pool[12:])]  # 84 of 108 shared
    found = collections(sets, 20, 3)
    agree = (found[::2] == found[1::2]).mean()
    assert abs(agree - (84 / 108) ** 3) < 0.03
    keys = table_keys(found)
    assert keys.shape[1] == 190
    met = (keys[::2] == keys[1::2]).any(1)
    assert (met == ((found[::2] == found[1::2]).sum(1) > 1)).all() and met.all()


@pytest.mark.parametrize("step, most_held", [(1, 100), (3, 100), (50, 100), (3, 2)])
def test_groups_with_different_labels_meet(step, most_held):
    rows = [(1, 5, 5), (1, 7, 5), (2, 3, 3), (2, 4, 3), (2, 5, 5), (2, 7, 5), (3, 9, 9), (4, 1, 1), (4, 2, 2), (5, 1, 1), (5, 8, 1), (5, 9, 1)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + step])], ["key", "doc_id", "label"]) for i in range(0, len(rows), step)]
    found = {tuple(r.values()) for b in _met(iter(batches), most_held) for r in b.to_pylist()}
    needed = {(3, 4), (3, 5), (3, 7), (1, 2)}
    assert found == needed | ({(1, 8), (1, 9)} if most_held == 2 else set())


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
