"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Percentages are exact decimals: a double would give 14.37
for 23 / 160, the filings' own arithmetic gives 14.38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of stored percentages (margin, program revenue share, pay change).
PCT = "decimal(26,2)"
# Type of percentages computed over sums (pooled margins, growth).
WIDE_PCT = "decimal(38,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tax_year(tax_prd: str | Column = "tax_prd") -> Column:
    """Tax year: the first four characters of the period, NULL unless digits."""
    head = F.substring(col(tax_prd), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("smallint"))


def exact_pct(num: str | Column, den: str | Column, out: str = PCT) -> Column:
    """100 * num / den as an exact decimal rounded half away from zero to 2 places.

    Both sides are whole numbers of at most 19 digits; the quotient keeps 15
    decimal places before the final rounding, so the half-cent decision is
    exact.  NULL when either side is NULL or the denominator is 0.
    """
    n = col(num).cast("decimal(19,0)") * F.lit(100).cast("decimal(3,0)")
    q = F.try_divide(n, col(den).cast("decimal(19,0)"))
    return F.round(q, 2).cast(out)


def canonical_ein(raw: str | Column) -> Column:
    """Nine-digit zero-padded EIN text.

    Dashes and white space are removed and the rest must be digits; leading
    zeros are normalised, shorter values are padded to nine digits and longer
    ones are kept whole.  NULL when nothing readable remains.
    """
    s = F.regexp_replace(col(raw).cast("string"), r"(?U)[\s\-]", "")
    digits = F.regexp_replace(s, "^0+(?=[0-9])", "")
    padded = F.when(F.length(digits) >= 9, digits).otherwise(F.lpad(digits, 9, "0"))
    return F.when(s.rlike("^[0-9]+$"), padded)


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, like str.strip)."""
    return F.regexp_replace(col(c), r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def lenient_total(comp: str | Column = "compensation",
                  related: str | Column = "related_comp",
                  other: str | Column = "other_comp") -> Column:
    """Total pay counting NULL related and other pay as 0 (NULL base stays NULL)."""
    return col(comp) + F.coalesce(col(related), F.lit(0)) + F.coalesce(col(other), F.lit(0))


def strict_total(comp: str | Column = "compensation",
                 related: str | Column = "related_comp",
                 other: str | Column = "other_comp") -> Column:
    """Total pay that is NULL when any part is NULL."""
    return col(comp) + col(related) + col(other)


def total_pay(strict: bool) -> Column:
    return strict_total() if strict else lenient_total()


def is_paid(total: str | Column) -> Column:
    """True when total pay is above 0; false for 0, negative or NULL."""
    return F.coalesce(col(total) > 0, F.lit(False))


def json_string(c: str | Column) -> Column:
    """Text form of a nullable value; NULL and '' both give ''."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def sql_pct(num: str, den: str, out: str = PCT) -> str:
    """The exact percentage as DuckDB SQL text, for reference queries in tests.

    DuckDB divides decimals through doubles, so the rounding is done on
    integers: hundredths = (|n| * 20000 + |d|) div (2 |d|), signed.
    """
    return (
        f"CAST(CAST(sign({num}) * sign({den}) * ((abs({num})::HUGEINT * 20000 + abs({den})) "
        f"// nullif(2 * abs({den})::HUGEINT, 0)) AS DECIMAL(38,0)) * 0.01 AS {out.upper()})"
    )


def sql_tax_year(tax_prd: str = "tax_prd") -> str:
    """Tax year of a period as DuckDB SQL text."""
    return (
        f"CASE WHEN regexp_full_match(substr({tax_prd}, 1, 4), '[0-9]{{4}}') "
        f"THEN CAST(substr({tax_prd}, 1, 4) AS SMALLINT) END"
    )
