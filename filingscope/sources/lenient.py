"""Lenient reading of JSON fields held as VARIANT values.

The landed JSON is loosely typed: numbers arrive as numbers, numeric text,
floats or junk.  These helpers read a field the way the loaders always
have, with built-in variant expressions only:

- text: the value as text, NULL and '' give '';
- integer codes and headcounts: a JSON number truncated, or integer text,
  else NULL ('120.0' as text is NULL, 120.0 as a number is 120);
- amounts: a number or numeric text read as a double and truncated toward
  zero ('1.6e7' gives 16000000), else NULL; an infinite value is flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def vtype(v: Column, path: str) -> Column:
    """Variant type name of a field ('STRING', 'BIGINT', 'DECIMAL(3,1)', 'VOID', ...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def vtext(v: Column, path: str) -> Column:
    """The field as text, NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def text_or_empty(v: Column, path: str) -> Column:
    return F.coalesce(vtext(v, path), F.lit(""))


def is_falsy(v: Column, path: str) -> Column:
    """Absent, null, '', numeric zero or false: the values a truthiness test skips."""
    t = vtype(v, path)
    s = vtext(v, path)
    numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        s.isNull()
        | ((t == "STRING") & (s == ""))
        | (numeric & (F.try_variant_get(v, path, "double") == 0))
        | ((t == "BOOLEAN") & (s == "false"))
    )


def int_code(v: Column, path: str, type_: str = "smallint") -> Column:
    """A JSON number truncated, or integer text, else NULL."""
    return F.try_variant_get(v, path, "bigint").try_cast(type_)


def is_numeric_or_empty(v: Column, path: str) -> Column:
    """True unless the field holds text (or a container) that is not an integer."""
    t = vtype(v, path)
    s = vtext(v, path)
    return (
        t.isNull()
        | (t == "VOID")
        | (t == "BOOLEAN")
        | t.startswith("DECIMAL")
        | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | ((t == "STRING") & ((s == "") | s.rlike(INT_TEXT)))
    )


def amount_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def amount(v: Column, path: str) -> Column:
    """A number or numeric text as a double truncated toward zero; NULL otherwise (and for NaN or infinity)."""
    d = amount_double(v, path)
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite, d.try_cast("bigint"))


def is_infinite(v: Column, path: str) -> Column:
    d = amount_double(v, path)
    return F.coalesce(F.abs(d) == F.lit(float("inf")), F.lit(False))


def flag(v: Column, path: str) -> Column:
    """Y/true give true, N/false give false (case matters), else NULL."""
    s = vtext(v, path)
    return F.when(s.isin("Y", "true"), F.lit(True)).when(s.isin("N", "false"), F.lit(False))


def is_empty_text(v: Column, path: str) -> Column:
    """Absent, JSON null or the empty string."""
    s = vtext(v, path)
    return s.isNull() | (s == "")


def parse_json_text(text: Column) -> Column:
    """VARIANT of a JSON text, NULL if unreadable.

    Bare ``Infinity`` and ``NaN`` tokens (which Python's json writes) are
    quoted first, so they read as the strings 'Infinity' and 'NaN' and the
    number readers see an infinite or not-a-number value.
    """
    fixed = F.regexp_replace(text, r"([:\[,]\s*)(-?Infinity|NaN)(?=\s*[,}\]])", '$1"$2"')
    return F.try_parse_json(fixed)


def evaluate_once(df, name: str, expr: Column):
    """Add ``name`` = ``expr``, evaluated once per row even if later filters test it.

    The value goes through a one-element explode: a filter on the result
    cannot be pushed below the Generate, so an expensive parse is never
    copied into a pushed-down predicate and evaluated a second time.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
