import os
import zlib

from snapmart.llm.language import Model, identify, train
from tests.llm.corpora import frame


def test_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{os.path.dirname(small_dir)}/sf0.01/documents.parquet")
    known = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = [r for r in identify(docs, train(docs)).collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    right = sum(r.lang_pred == known[r.doc_id] for r in found)
    assert len(found) > 200 and right > 0.97 * len(found)


def test_unseen_words_go_by_their_characters():
    model = Model(["the thing there the thing", "der dieser der dieser ein"], ["en", "de"])
    names, scores = model.predictor()(["thether", "DIESERER", "the", "123 ...", "", None, "½ ² ①", "ж"])
    assert names[:3] == ["en", "de", "en"] and names[3:7] == ["und"] * 4 and names[7] in ("de", "en")
    assert all(0 <= s <= 1 for s in scores)


def test_odd_rows(spark):
    docs = frame(spark, [(1, None), (None, "the"), (1, "the"), (1, "the"), (2, "x" * 100_000)]).selectExpr(
        "*", "cast(null as string) lang"
    )
    assert [r.lang_pred for r in identify(docs, train(docs)).collect()] == ["und"] * 5
    assert identify(docs.limit(0), Model(["a"], ["en"])).count() == 0
