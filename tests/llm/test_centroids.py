import hashlib
import random

import pytest

from snapmart.llm.centroids import clusters


def by_hand(rows, k, rounds):
    """Every distance worked out, with plain Python numbers."""
    name = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centroids = [v for _, v in sorted(rows, key=lambda r: (name(r[0]), r[1]))[:k]]
    assign = lambda: [min((away(v, c), n) for n, c in enumerate(centroids)) for _, v in rows]
    for _ in range(rounds):
        of = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(rows, of) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    of = assign()
    total = {n: sum(d for d, m in of if m == n) for n in range(len(centroids))}
    return [(i, n, d, total[n], sum(total.values()), centroids[n]) for (i, _), (d, n) in zip(rows, of)]


def made(kind):
    rng = random.Random(kind)
    span = {"spread": 60, "ties": 1, "few": 9, "far": 2**27}[kind]
    rows = [(i, [rng.randint(-span, span) for _ in range(5)]) for i in range(6 if kind == "few" else 400)]
    return rows + [(3, rows[3][1]), (3, rows[5][1]), (None, rows[0][1])]


@pytest.mark.parametrize("kind", ["spread", "ties", "few", "far"])
def test_equals_comparing_all_distances(spark, kind):
    rows = made(kind)
    odd = [(1, None, "x"), (2, [1, None, 1, 1, 1], "x"), (4, [2**28, 0, 0, 0, 0], "x")]
    frame = spark.createDataFrame([(*r, "x") for r in rows] + odd, "id long, vector array<long>, cluster string")
    found = clusters(frame.repartition(3), k=16, rounds=3).collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_hand(rows, 16, 3), key=str)


def test_empty_table(spark):
    assert clusters(spark.createDataFrame([], "id long, vector array<long>")).count() == 0
