import numpy as np
import pytest

from snapmart.llm.ball_tree import nearest, whole_numbers


def by_hand(queries, vectors, k):
    for i, q in queries.items():
        scored = sorted((-int(np.dot(q, v)), j) for j, v in vectors.items() if j != i)
        yield from ((i, rank, j, -s) for rank, (s, j) in enumerate(scored[:k], 1))


def made(kind, n=3000):
    rng = np.random.default_rng(3)
    if kind == "few":
        return {i: rng.integers(-9, 9, 4).tolist() for i in range(4)}
    spread = rng.integers(-300, 300, (n, 12))
    if kind == "ties":
        spread[: n // 2] = spread[0]
        spread //= 150
    return {int(i): v for i, v in enumerate(spread.tolist())}


@pytest.mark.parametrize("kind", ["few", "spread", "ties"])
def test_equals_scoring_every_vector(spark, kind):
    vectors = made(kind)
    queries = {i: v for i, v in vectors.items() if i % 50 == 0}
    frame = lambda d: spark.createDataFrame([*d.items(), (None, [1] * 12), (7, None)], "id long, vector array<long>")
    found = nearest(frame(queries), frame(vectors), 5, shard_rows=400, query_rows=20).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(queries, vectors, 5))


def test_equal_vectors_opposite_to_the_query(spark):
    vectors = {i: [-300] * 12 for i in range(1, 700)} | {0: [299] * 12}
    frame = lambda d: spark.createDataFrame([*d.items()], "id long, vector array<long>")
    found = nearest(frame({0: vectors[0]}), frame(vectors), 5, shard_rows=400).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand({0: vectors[0]}, vectors, 5))


def test_whole_numbers_and_empty_table(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    frame = spark.createDataFrame(rows, "id long, e array<float>").select("id", whole_numbers("e").alias("vector"))
    assert dict(map(tuple, frame.collect())) == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0
