"""Typed extraction of self-describing JSON records.

A landing row holds one record as JSON text. ``extract_typed`` parses that
text once per row (a single ``from_json`` into an all-text struct) and then
casts each wanted field by its spec: bounded text is cut to its limit, integer
text is parsed strictly, and anything else in the record is ignored. A field
the record lacks, or holds as JSON null, becomes NULL. Text that is no JSON
fails the job: it would otherwise pass for a record without any field.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.columns import bounded_text, strict_integer


@dataclass(frozen=True)
class Field:
    """One typed output column read from a top-level record key.

    ``kind`` is ``text`` (optionally cut to ``limit`` characters), ``int`` or
    ``bigint`` (strict integer parse).
    """

    name: str
    kind: str = "text"
    limit: int | None = None
    key: str | None = None

    @property
    def source_key(self) -> str:
        return self.key or self.name

    @property
    def spark_type(self) -> T.DataType:
        return {"text": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}[self.kind]


def text_struct(fields: Sequence[Field]) -> T.StructType:
    """All-text struct over the source keys of ``fields``: the shape every record is parsed into."""
    seen: dict[str, None] = {}
    for f in fields:
        seen.setdefault(f.source_key, None)
    return T.StructType([T.StructField(k, T.StringType()) for k in seen])


def typed_field(raw: Column, field: Field) -> Column:
    """Cast one raw text value by its field spec."""
    if field.kind == "text":
        out = bounded_text(raw, field.limit) if field.limit else raw
    else:
        out = strict_integer(raw, field.kind)
    return out.cast(field.spark_type).alias(field.name)


def parse_record(json_col: Column | str, fields: Sequence[Field]) -> Column:
    """The record parsed once into a struct of texts, one member per source key."""
    col = F.col(json_col) if isinstance(json_col, str) else json_col
    return F.from_json(col, text_struct(fields), {"mode": "FAILFAST"})


def extract_typed(
    df: DataFrame,
    json_col: str,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed columns from a JSON text column, followed by the ``keep`` columns.

    The JSON is parsed once per row; the typed columns are plain projections
    over the parsed struct, so the whole step stays inside one code-generated
    stage and reads only ``json_col`` and ``keep`` from storage.
    """
    parsed = df.select(parse_record(json_col, fields).alias("_record"), *keep)
    return parsed.select(
        *[typed_field(F.col("_record").getField(f.source_key), f) for f in fields],
        *keep,
    )


def extract_from_map(
    df: DataFrame,
    map_col: str,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like ``extract_typed`` but reading a ``map<string,string>`` record: no JSON round trip."""
    return df.select(
        *[typed_field(F.col(map_col).getItem(f.source_key), f) for f in fields],
        *keep,
    )
