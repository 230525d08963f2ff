"""Export documents of any size, read by many tasks at once.

An export is one JSON object whose ``data`` array holds all its rows, often on a
single line, so no separator alone says where a row begins. Spark's text reader
cuts a file into blocks at closing brackets, wherever those stand. What a bracket
means depends on all the text before it: whether it is inside a string, how
deep it is nested, and how many rows came before. Two passes find out:

1. Each block is summed up for both cases, starting inside or outside a string.
   The short summaries, put together in file order, say how every block begins.
2. Each block then gives its rows with their numbers. Pieces of a row that lies
   across blocks are put together by its number.

All text outside the rows makes a small document of its own. Parsing it checks
the structure and gives the header.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.sources.exports import HEADER_SCHEMA

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*("?)|[\[{}:,]', re.DOTALL)
_REST_OF_STRING = re.compile(r'(?:[^"\\]|\\.)*"', re.DOTALL)
_PLAIN_ROW = re.compile(r'\s*,\s*\[(?:[^"\[{}]|"(?:[^"\\]|\\.)*")*', re.DOTALL)
_ROW = "\x01"  # stands for rows in the text around them; no JSON text may hold it
_SEVERAL = re.compile(f"{_ROW}(?:\\s*,\\s*{_ROW})+")
# Nesting depth inside ``data``, where rows begin.
_DEPTH = 2


class Scan:
    """Follows the nesting of a JSON text that comes in pieces cut at closing brackets.

    Depth counts from ``depth``. ``opened`` counts, by depth, arrays that are elements of an
    array, as rows are; ``last`` says whether the last array or object opened there was one.
    """

    def __init__(self, in_string: bool = False, depth: int = 0):
        self.in_string, self.depth = in_string, depth
        self.before = "]"
        self.opened: Counter[int] = Counter()
        self.last: dict[int, bool] = {}

    def close(self) -> None:
        """The bracket between two pieces."""
        if not self.in_string:
            self.depth -= 1
            self.before = "]"

    def read(self, piece: str) -> Iterator[int]:
        """Read a piece; gives the place of every array that is an element of an array, before it counts."""
        at = 0
        if self.in_string:
            rest = _REST_OF_STRING.match(piece)
            if not rest:
                return
            at, self.in_string, self.before = rest.end(), False, '"'
        for token in _TOKEN.finditer(piece, at):
            mark = token[0][0]
            if mark == '"':
                self.in_string = not token[1]
            elif mark == "}":
                self.depth -= 1
            elif mark in "[{":
                element = mark == "[" and self.before in "[,"
                if element:
                    yield token.start()
                    self.opened[self.depth] += 1
                self.last[self.depth] = element
                self.depth += 1
            self.before = mark


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """(path, start and more of a block, its pieces) for rows (value, path, start, ...) in reading order."""
    rows = ((tuple(c[i].as_py() for c in b.columns[1:]), b.column(0)[i].as_py()) for b in batches for i in range(b.num_rows))
    row = next(rows, None)
    while row:
        block = row[0]

        def pieces() -> Iterator[str]:
            nonlocal row
            while row and row[0] == block:
                yield row[1]
                row = next(rows, None)

        own = pieces()
        yield block, own
        for _ in own:
            pass


_SUMMARY = "path string, start long, inside boolean, ends_inside boolean, depth int, opened map<int, long>, last map<int, boolean>"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block does to the nesting, whether it starts inside a string or not."""
    names = ["path", "start", "inside", "ends_inside", "depth", "opened", "last"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int32(), pa.map_(pa.int32(), pa.int64()), pa.map_(pa.int32(), pa.bool_())]
    for (path, start), pieces in _blocks(batches):
        scans = [Scan(False), Scan(True)]
        for n, piece in enumerate(pieces):
            for scan in scans:
                if n or start:
                    scan.close()
                for _ in scan.read(piece):
                    pass
        for inside, s in enumerate(scans):
            values = [path, start, bool(inside), s.in_string, s.depth, list(s.opened.items()), list(s.last.items())]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


_BEGINNING = "path string, start long, in_string boolean, depth int, row long, in_row boolean"


def _beginnings(summaries: pa.Table) -> pa.Table:
    """How each block of one file begins: inside a string, how deep, after how many rows, inside a row."""
    found: dict[int, dict[bool, dict]] = {}
    for r in summaries.to_pylist():
        found.setdefault(r["start"], {})[r["inside"]] = r
    out, in_string, depth, row, in_row = [], False, 0, 0, False
    for start in sorted(found):
        summary = found[start][in_string]
        out.append((summary["path"], start, in_string, depth, row, in_row))
        level = _DEPTH - depth
        row += dict(summary["opened"]).get(level, 0)
        in_row = dict(summary["last"]).get(level, in_row)
        in_string, depth = summary["ends_inside"], depth + summary["depth"]
        in_row = in_row and depth > _DEPTH
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.bool_()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["path", "start", "in_string", "depth", "row", "in_row"])


_PART = "path string, row long, start long, whole boolean, text string"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each block with their numbers, and without a number the text around them."""
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["path", "row", "start", "whole", "text"])
        out.clear()
        return batch

    for (path, start, in_string, depth, row, in_row), pieces in _blocks(batches):
        scan = Scan(in_string, depth)
        around: list[str] = []
        text: list[str] | None = [] if in_row else None  # pieces of the row that is being read
        begun = False
        number = row - 1
        for n, piece in enumerate(pieces):
            if n or start:
                scan.close()
                if text is None:
                    around.append("]")
                else:
                    text.append("]")
                    if scan.depth == _DEPTH and not scan.in_string:
                        out.append((path, number, start, begun, "".join(text)))
                        text = None
                        if len(out) == 5000:
                            yield flush()
            if text is None and scan.depth == _DEPTH and not scan.in_string and _PLAIN_ROW.fullmatch(piece):
                at = piece.index("[")  # the usual case: a comma and a row without nested values
                scan.depth, scan.before = _DEPTH + 1, ","
                starts = [at]
            else:
                starts = [at for at in scan.read(piece) if scan.depth == _DEPTH]
            if starts:  # a row ends with a closing bracket, so at most one begins in a piece
                around.append(piece[: starts[0]].replace(_ROW, "\x02") + _ROW)
                text, begun, number = [piece[starts[0] :]], True, number + 1
            else:
                (around if text is None else text).append(piece.replace(_ROW, "\x02"))
            if len(around) > 10_000:
                around = [_SEVERAL.sub(_ROW, "".join(around))]
        if text:
            out.append((path, number, start, False, "".join(text)))
        out.append((path, None, start, False, _SEVERAL.sub(_ROW, "".join(around))))
        yield flush()


def _header(path: str, around: str) -> tuple[list[dict], int | None]:
    """Header entries and creation time from a document's text around its rows."""
    around = _SEVERAL.sub(_ROW, around)
    try:
        document = json.loads(around.replace(_ROW, "true"))
        columns, data = document["meta"]["view"]["columns"], document["data"]
        entries = [{k: c.get(k) for k in ("fieldName", "dataTypeName")} for c in columns]
        created = document["meta"]["view"].get("createdAt")
    except (ValueError, KeyError, TypeError, AttributeError) as e:
        raise ValueError(f"no export document with header and data: {path}: {e!r}") from e
    if data != [True] * around.count(_ROW):
        raise ValueError(f"data holds something other than rows: {path}")
    return entries, created


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.struct([("fieldName", pa.string()), ("dataTypeName", pa.string())])
    for batch in batches:
        paths, texts = (c.to_pylist() for c in batch.columns)
        found = [_header(p, t) for p, t in zip(paths, texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f[0] for f in found], pa.list_(entry)), pa.array([f[1] for f in found], pa.int64())],
            ["path", "columns", "created"],
        )


def read_documents(spark: SparkSession, paths: str | Sequence[str], scratch: str) -> tuple[DataFrame, DataFrame]:
    """Headers and rows of JSON export documents, in the form of ``HEADER_SCHEMA`` and ``ROWS_SCHEMA``.

    ``paths`` are files or folders of documents. ``scratch`` is a new folder that the whole cluster
    shares; what was read is kept there. A document may be far larger than the memory of a task,
    a row may not. Cells become text: numbers keep their digits, nested values their JSON text.
    ``row_index`` counts a file's rows from 0. A document that isn't JSON or has no header or
    data fails here; a broken row fails when rows are read.
    """
    pieces = spark.read.option("lineSep", "]").text([paths] if isinstance(paths, str) else list(paths))
    files = len(set(pieces.inputFiles()))
    pieces = pieces.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    beginnings = pieces.mapInArrow(_summaries, _SUMMARY).groupBy("path").applyInArrow(_beginnings, _BEGINNING)
    beginnings.write.parquet(f"{scratch}/beginnings")
    # One row per input split, as many as Spark's own list of tasks has.
    known = F.broadcast(spark.read.schema(_BEGINNING).parquet(f"{scratch}/beginnings"))
    placed = pieces.join(known, ["path", "start"]).select("value", "path", "start", "in_string", "depth", "row", "in_row")
    placed.mapInArrow(_parts, _PART).write.parquet(f"{scratch}/parts")
    parts = spark.read.schema(_PART).parquet(f"{scratch}/parts")

    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "text"))), lambda x: x["text"]), "")
    around = parts.where("row is null").groupBy("path").agg(in_order.alias("text"))
    found = around.mapInArrow(_headers, "path string, columns array<struct<fieldName: string, dataTypeName: string>>, created long")
    found.write.parquet(f"{scratch}/headers")
    name = F.url_decode(F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B")))
    exported = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("created"))
    headers = spark.read.schema(found.schema).parquet(f"{scratch}/headers").select(
        name.alias("file_name"), "columns", exported.alias("exported_at")
    )
    if headers.count() < files:  # Spark passes over empty files
        raise ValueError(f"no export document with header and data: one of {files} files is empty")
    split = parts.where("row is not null and not whole").groupBy("path", "row").agg(in_order.alias("text"))
    rows = parts.where("row is not null and whole").select("path", "row", "text").union(split)
    cells = F.from_json("text", "array<string>", {"mode": "FAILFAST"})
    return headers.select(*HEADER_SCHEMA.fieldNames()), rows.select(name.alias("file_name"), F.col("row").alias("row_index"), cells.alias("cells"))
