"""Column expressions shared by every layer.

Each helper returns a ``Column`` built only from Spark built-ins, so the
expressions stay inside whole-stage code generation and are evaluated on the
executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so that a NULL part still
# changes the hash (the value used by the widely deployed dbt_utils macro).
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case MD5 hex of the parts as text joined by ``-``.

    Every part is cast to text and a NULL part becomes ``NULL_KEY_SENTINEL``;
    ``concat_ws`` alone would silently skip NULLs. Integers print as plain
    digits. Part order matters.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def bounded_text(c: Column | str, n: int) -> Column:
    """Text cut to its first ``n`` characters, the way a ``varchar(n)`` cast truncates."""
    return F.substring(_col(c).cast("string"), 1, n)


def strict_integer(c: Column | str, type_name: str = "int") -> Column:
    """Parse integer text, ignoring surrounding spaces; any other text fails the job.

    The check is explicit, so the result does not depend on the session's
    ANSI setting: NULL stays NULL, and text that is not an integer of the type
    raises an error at run time.
    """
    raw = _col(c)
    parsed = F.trim(raw).try_cast(type_name)
    return F.when(raw.isNull(), F.lit(None).cast(type_name)).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"not a valid {type_name}: '"), raw, F.lit("'"))).cast(type_name)
    )


def default_if_empty(c: Column | str, default: str) -> Column:
    """NULL or empty text becomes ``default``; blanks are kept."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def recode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-match recoding of text; everything else, NULL included, becomes ``default``."""
    col = _col(c)
    expr = None
    for source, target in mapping.items():
        expr = (F if expr is None else expr).when(col == F.lit(source), F.lit(target))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_point(c: Column | str, precision: int = 18, scale: int = 12) -> Column:
    """Split a WKT ``POINT (lon lat)`` into a struct of decimal longitude and latitude.

    Every ``POINT `` (case-sensitive) is removed, parentheses are stripped
    from both ends and the rest is split at single spaces. Token 1 is the
    longitude and token 2 the latitude, each cast to ``decimal(precision,
    scale)``, which rounds half up. NULL gives NULL coordinates; text that is
    not a number fails the job.
    """
    body = F.btrim(F.replace(_col(c), F.lit("POINT "), F.lit("")), F.lit("()"))
    dtype = f"decimal({precision},{scale})"

    def token(i: int) -> Column:
        t = F.split_part(body, F.lit(" "), F.lit(i))
        parsed = t.try_cast(dtype)
        return F.when(t.isNull(), F.lit(None).cast(dtype)).when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a valid coordinate: '"), t, F.lit("'"))).cast(dtype)
        )

    return F.struct(token(1).alias("longitude"), token(2).alias("latitude"))


def point_parses(c: Column | str, precision: int = 18, scale: int = 12) -> Column:
    """True where ``parse_point`` would accept the text (NULL counts as accepted)."""
    body = F.btrim(F.replace(_col(c), F.lit("POINT "), F.lit("")), F.lit("()"))
    dtype = f"decimal({precision},{scale})"
    lon = F.split_part(body, F.lit(" "), F.lit(1))
    lat = F.split_part(body, F.lit(" "), F.lit(2))
    return _col(c).isNull() | (lon.try_cast(dtype).isNotNull() & lat.try_cast(dtype).isNotNull())


def integer_parses(c: Column | str, type_name: str = "int") -> Column:
    """True where ``strict_integer`` would accept the text (NULL counts as accepted)."""
    return _col(c).isNull() | F.trim(_col(c)).try_cast(type_name).isNotNull()


def all_of(conditions: Iterable[Column]) -> Column:
    out = F.lit(True)
    for cond in conditions:
        out = out & cond
    return out
