"""The pipeline over small tables whose lines and insults are made up for the test."""

import corpus_pipeline as pipeline

FILL = [" ".join(f"{a}{i}{b}" for b in "xyzvw" for i in range(12)) for a in "abcdefgh"]
LINE = "this footer stands in many documents"


def tables(spark, folder):
    docs = [(i, f"{FILL[i]}\n{LINE}") for i in range(4)]
    docs += [(10, FILL[0] + " more"), (11, None), (None, "no id"), (12, ""), (3, f"{FILL[3]}\n{LINE}")]
    docs += [(20, " ".join(FILL[5].split()[:30])), (21, "clean start " + FILL[6])]
    docs += [(i, f"{FILL[7][: 9 + i % 90]} rotten{i} {i}") for i in range(100, 140)]
    docs += [(i, f"{FILL[7][: 9 + i % 90]} lovely{i} {i}") for i in range(200, 440)]
    rows = [(i, t, "en", "s", len(t or ""), 1.0) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([(i, 1, int(i < 200)) for i, _ in docs if i and i >= 100] + [(None, 1, 1), (1, 1, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, " ".join(FILL[5].split()[5:25]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect(spark, scratch_dir):
    tables(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    seen = {}
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch_dir)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        seen[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {k: {i for i, _ in v} for k, v in seen.items()}
    assert not ids["toxicity"] & set(range(100, 140))
    assert {0, 1, 2, 3, 10, 11, None, 12, 20, 21} <= ids["toxicity"]
    assert [i for i, t in seen["line dedup"] if LINE in (t or "")] == [3, 3]
    assert 10 not in ids["n-gram Jaccard join"] and {0, 1, 2, 3, None} <= ids["n-gram Jaccard join"]
    assert sum(i == 3 for i, _ in seen["n-gram Jaccard join"]) == 1
    assert ids["n-gram Jaccard join"] - ids["benchmark decontamination"] == {20}
    packed = pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids["benchmark decontamination"]


def test_empty_documents(spark, scratch_dir):
    tables(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, scratch_dir).count() == 0


def test_rows_are_judged_one_by_one(spark, scratch_dir):
    """Rows that share an id or have none keep their clean texts and lose only copies and test items."""
    tables(spark, scratch_dir)
    item = " ".join(FILL[5].split()[5:25])
    rows = [(1, FILL[0]), (1, FILL[1]), (1, FILL[2]), (None, FILL[3]), (None, FILL[3] + " more"), (None, item), (1, item)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    unique = pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in unique if r.text != item)[1:] == [(1, t) for t in sorted(FILL[:3])]
    assert [r.doc_id for r in unique if r.text == item] == [1] and len(unique) == 5
    clean = pipeline.drop_contaminated(spark, docs, scratch_dir).collect()
    assert sorted(r.text for r in clean) == sorted(t for _, t in rows if t != item)
