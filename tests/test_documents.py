"""Export documents read in blocks give the rows that a whole JSON parse gives."""

from __future__ import annotations

import json
import random

import pytest

from snapmart.sources.documents import read_documents

HEADER = [{"fieldName": ":id", "dataTypeName": "meta_data", "flags": ["hidden"]}, {"fieldName": "make", "dataTypeName": "text"}]
# Made-up cells with brackets, quotes and backslashes where they could mislead a scan.
CELLS = ["a", "", None, "],[", '"', "\\", '\\"]', "]]}", "é\n", 12, 1.50, True, [1, ["x]"]], {"k": ["]"]}, "}", "[", " "]


def document(n, seed, **more):
    rng = random.Random(seed)
    rows = [[rng.choice(CELLS) for _ in range(rng.randrange(7))] for _ in range(n)]
    return {"meta": {"view": {"createdAt": 86400, "columns": HEADER, "tags": [["a", ["b"]], [0, 0]]}}, "data": rows, **more}


def as_text(cell):
    if cell is None or isinstance(cell, str):
        return cell
    return json.dumps(cell, separators=(",", ":"))


@pytest.mark.parametrize("block", [37, 1000, 10_000_000])
def test_equals_parsing_whole_documents(spark, tmp_path, block):
    n = 12 if block == 37 else 400
    documents = {"one.json": document(n, 1), "two b.json": document(n, 2), "none.json": document(0, 3)}
    for (name, d), indent in zip(documents.items(), (None, 1, None)):
        (tmp_path / name).write_text(json.dumps(d, indent=indent, ensure_ascii=False), encoding="utf-8")
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": 1}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        headers, rows = read_documents(spark, str(tmp_path), str(tmp_path / "_scratch"))
        found = sorted((r.file_name, r.row_index, r.cells) for r in rows.collect())
        names = {r.file_name: ([c.fieldName for c in r.columns], r.exported_at.day) for r in headers.collect()}
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert found == sorted((f, i, [as_text(c) for c in row]) for f, d in documents.items() for i, row in enumerate(d["data"]))
    assert names == {f: ([":id", "make"], 2) for f in documents}


@pytest.mark.parametrize(
    "text",
    [
        '{"meta": {"view": {"columns": []}}}', '{"data": [["a"]]}', '{"meta": {"view": {"columns": []}}, "data": [["a"]',
        '{"meta": {"view": {"columns": []}}, "data": [["a"] ["b"]]}', '{"meta": {"view": {"columns": []}}, "data": [["a"], 5]}',
        '{"meta": {"view": {"columns": []}}, "data": [["a" "b"]]}', "", "[]",
    ],
)
def test_broken_documents_fail(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)  # broken on purpose
    (tmp_path / "good.json").write_text(json.dumps(document(3, 1)))
    with pytest.raises(Exception, match="(?i)export document|other than rows|malformed|parse"):
        headers, rows = read_documents(spark, str(tmp_path), str(tmp_path / "_scratch"))
        rows.collect()
