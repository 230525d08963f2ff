import os
import zlib

import numpy as np

from snapmart.llm.recurrent import BiGRU
from snapmart.llm.toxicity import Model, score, train
from tests.llm.corpora import frame


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    table, at = rng.normal(size=(9, 4)), rng.integers(1, 9, (5, 6))
    real, target = np.ones((5, 6), bool), np.array([0, 1, 1, 0, 1])
    real[0, 4:] = False
    network = BiGRU(4, 3)
    network.p = {k: x.astype(float) for k, x in network.p.items()}
    _, found = network.gradients(table, at, real, target)
    for k, x in network.p.items():
        for i in list(np.ndindex(x.shape))[:5]:
            x[i] += 1e-2
            up = network.gradients(table, at, real, target)[0]
            x[i] -= 2e-2
            down = network.gradients(table, at, real, target)[0]
            x[i] += 1e-2
            assert abs((up - down) / 2e-2 - found[k][i]) < 1e-3


def test_held_out_documents(spark, small_dir):
    tables = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    known = {r.doc_id: r.toxic for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    found = [(r.score >= 0.3, known[r.doc_id]) for r in score(docs, train(docs, labels)).collect() if r.doc_id in known]
    toxic = [p for p, y in found if y]
    clean = [p for p, y in found if not y]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_odd_rows_and_no_labels(spark):
    docs = frame(spark, [(1, None), (2, ""), (None, "x"), (2, "word " * 50_000), (3, "..."), (3, "...")])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    found = score(docs, train(docs, none)).collect()
    assert len(found) == 6 and all(0 <= r.score < 0.3 for r in found)
    one = spark.createDataFrame([(1, 1), (2, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in score(docs, train(docs, one)).collect())
    assert score(docs.limit(0), Model([], [])).count() == 0
