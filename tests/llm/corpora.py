"""Small corpora made up for the tests, and the shared odd table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def odd_documents(n: int = 1000) -> list[tuple[int, str | None]]:
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    table = pq.read_table(path, columns=["doc_id", "text"])
    return list(zip(*(c.to_pylist() for c in table.slice(0, n).columns)))


def frame(spark, rows, schema="doc_id long, text string, extra string"):
    """A frame with a column more than the operators need."""
    return spark.createDataFrame([(*r, "x") for r in rows], schema)
