"""Replace personal data by format-preserving pseudonyms.

Payment card numbers that pass their checksum, telephone numbers, social security numbers, IP addresses, dates,
the names in e-mail addresses and quoted credentials are permuted within their own format by a keyed Feistel
network: letters stay letters, digits stay digits, a card number keeps a valid checksum, a date stays a date.
Equal values get equal pseudonyms in every document. Numbers that are no valid value of a kind stay as they are. Everything is a column expression.

Whoever knows the key can reverse the pseudonyms. It is part of the query plan, so plans and event logs of these jobs
are as secret as the key.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What is looked for, in this order where two could match. Group-free, so that text can be split by them.
PATTERNS = {
    "credential": r"""(?i:(?:token|secret|password|passwd|api_?key|access_?key)\s{0,3}[=:]\s{0,3}["'][^"'\s]{8,200}["'])""",
    "email": r"[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){1,8}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "date": r"(?<![\w\-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w\-])",
    "written date": r"(?<![\w.\-/])(?:0?[1-9]|[12]\d|3[01])(?:\.(?:0?[1-9]|1[0-2])\.|-(?:0?[1-9]|1[0-2])-|/(?:0?[1-9]|[12]\d|3[01])/)(?:19|20)\d\d(?![\w\-/]|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\w)",
    "foreign phone": r"(?<![\w+])\+[1-9](?=(?:[ .\-()]{0,2}\d){7})(?:\d{9,14}|\d{0,2}[ .\-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .\-]\d{2,8}){1,5})(?!\w)",
    "paired phone": r"(?<![\w.+\-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?![\w\-]|[ .]\d)",
    "security": r"(?<![\w\-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w\-])",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}[ \-]\d{4}[ \-]\d{4}[ \-]\d{4}|\d{4}[ \-]\d{6}[ \-]\d{4,5})(?!\w)",
}
_ANY = "|".join(PATTERNS.values())
_ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31, 17 * 4297: a Feistel network on these two factors never leaves the range.
_DAYS = (17, 4297)
#: Social security numbers: 898 areas (001 to 899 without 666) of 99 groups, each of 9,999 serial numbers.
_SECURITY = (898 * 99, 9999)
#: Setting that holds the key. Spark hides settings with this ending in its logs.
KEY_SETTING = "spark.filingscope.pseudonyms.secret"


def configured_key(spark: SparkSession) -> str:
    """The key in KEY_SETTING; a new random one if it is unset, which links equal values within this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _chance(key: str, *of: Column) -> Column:
    """A number of 60 bits that only the key's owner can tell from these values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[x.cast("string") for x in of]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _with(value: Column, then) -> Column:
    """then(value), with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _shifted(part: Column, other: Column, k: Column, key: str, letters: Column) -> Column:
    """Each letter and digit of a part moved within its class, by an amount that the other part decides."""

    def one(c: Column, i: Column) -> Column:
        by = _chance(key, other, k, i)
        turn = lambda first, size: F.char(F.lit(first) + F.pmod(F.ascii(c) - first + F.pmod(by, size), size))
        return (F.when(c.between("0", "9"), turn(48, F.lit(10))).when(c.between("a", "z"), turn(97, letters))
                .when(c.between("A", "Z"), turn(65, letters)).otherwise(c))

    return F.array_join(F.transform(F.split(part, ""), one), "")


def permuted(core: Column, key: str) -> Column:
    """A keyed permutation of texts of letters and digits that keeps the class of every character.

    Hexadecimal texts stay hexadecimal. A single character depends on the key alone.
    """
    def network(text: Column) -> Column:
        letters = F.when(text.rlike("^[0-9a-fA-F]*$"), F.lit(6)).otherwise(F.lit(26))
        half = F.floor(F.length(text) / 2).cast("int")
        start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
        step = lambda x, k: F.struct(x["b"].alias("a"), _shifted(x["a"], x["b"], k, key, letters).alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step, lambda x: F.concat(x["a"], x["b"]))

    return _with(core, network)


def checksum(digits: Column) -> Column:
    """Luhn checksum of a text of digits; a valid card number has 0."""
    last = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, last - i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), last - 1), F.lit(0), add) % 10


def _card(digits: Column, key: str) -> Column:
    """Another valid card number of the same length; an invalid number stays."""
    front = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    whole = _with(front, lambda x: F.concat(x, F.pmod(10 - checksum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(checksum(digits) == 0, whole).otherwise(digits)


def _numbers(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of 0 to sizes[0] * sizes[1] - 1."""
    start = F.struct(F.floor(value / sizes[1]).cast("long").alias("a"), F.pmod(value, F.lit(sizes[1])).cast("long").alias("b"))

    def step(x: Column, k: Column) -> Column:
        a = F.pmod(x["a"] + F.pmod(_chance(key, x["b"], k), F.lit(sizes[0])), F.lit(sizes[0]))
        return _with(a, lambda a: F.struct(a.alias("a"), F.pmod(x["b"] + F.pmod(_chance(key, a, -k), F.lit(sizes[1])), F.lit(sizes[1])).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step, lambda x: x["a"] * sizes[1] + x["b"])


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.element_at(F.split(value, r"\."), i).cast("long")
    number = ((part(1) * 256 + part(2)) * 256 + part(3)) * 256 + part(4)
    return _with(_numbers(number, (65536, 65536), key), lambda x: F.concat_ws(".", *[F.shiftright(x, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))


def _date(value: Column, key: str) -> Column:
    """Another date in the same form: year first, or day first (month first if only that is a date), padded or not."""
    part = lambda i: F.element_at(F.split(value, r"[.\-/]"), i)
    year_first, month_first = F.length(part(1)) == 4, part(2).cast("int") > 12
    iso = F.when(year_first, value).otherwise(F.concat_ws(
        "-", part(3), F.lpad(F.when(month_first, part(1)).otherwise(part(2)), 2, "0"),
        F.lpad(F.when(month_first, part(2)).otherwise(part(1)), 2, "0")))
    first = F.lit("1900-01-01").cast("date")
    moved = _with(_numbers(F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), first), _DAYS, key), lambda x: F.date_add(first, x.cast("int")))
    padded, sign = F.length(value) == 10, F.regexp_extract(value, r"[.\-/]", 0)

    def written(x: Column) -> Column:
        day, month = (F.when(padded, F.date_format(x, two)).otherwise(F.date_format(x, one)) for two, one in (("dd", "d"), ("MM", "M")))
        ends = F.when(month_first, F.concat(month, sign, day)).otherwise(F.concat(day, sign, month))
        return F.when(year_first, F.date_format(x, "yyyy-MM-dd")).otherwise(F.concat(ends, sign, F.date_format(x, "yyyy")))

    return F.coalesce(_with(moved, written), value)


def _security(value: Column, key: str) -> Column:
    """Another valid social security number."""
    part = lambda i: F.element_at(F.split(value, "-"), i).cast("long")
    area = part(1) - F.when(part(1) > 666, 2).otherwise(1)

    def written(x: Column) -> Column:
        area = F.floor(x / (99 * 9999)) + 1
        return F.format_string("%03d-%02d-%04d", area + F.when(area >= 666, 1).otherwise(0), F.floor(x / 9999) % 99 + 1, x % 9999 + 1)

    return _with(_numbers((area * 99 + part(2) - 1) * 9999 + part(3) - 1, _SECURITY, key), written)


def _placed(value: Column, kept: Column, change) -> Column:
    """The value with its letters and digits after a kept beginning changed, and every other sign in its place."""
    rest = F.substring(value, F.length(kept) + 1, F.length(value))
    core = change(F.regexp_replace(rest, "[^0-9A-Za-z]", ""))
    place = lambda i: F.length(F.regexp_replace(F.substring(rest, F.lit(1), i + 1), "[^0-9A-Za-z]", ""))
    put = lambda core: F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substring(core, place(i), F.lit(1))).otherwise(c)), "")
    return F.concat(kept, _with(core, put))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that a pattern found."""
    at = F.instr(value, "@")
    name = F.substring(value, F.lit(1), at - 1)
    quoted = F.regexp_extract(value, r"""^[^"']*["']""", 0)
    change = lambda x: permuted(x, key)
    return (
        F.when(F.length(quoted) > 0, _placed(value, quoted, change))
        .when(at > 0, F.concat(_placed(name, F.lit(""), change), F.substring(value, at, F.length(value))))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(value, key))
        .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d?([.\-/])\d\d?\2\d{4})$"), _date(value, key))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _security(value, key))
        .when(~value.startswith("+") & (F.length(F.regexp_replace(value, r"\D", "")) >= 13), _placed(value, F.lit(""), lambda x: _card(x, key)))
        .otherwise(_placed(value, F.regexp_extract(value, r"^(\+\d{1,3}[ .\-]?|0)?", 0), change))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in each whole text: doc_id, text, n_found (values replaced).

    docs has doc_id and text; other columns are not read. Texts without personal data come back unchanged, null
    as null.
    """
    some = F.when(F.col("text").rlike(r"[0-9@=:]") & F.col("text").rlike(_ANY), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    found = docs.select("doc_id", "text", some.alias("values"))
    found = found.withColumn("names", F.transform("values", lambda x: pseudonym(x, key)))
    pieces = F.transform(F.split("text", _ANY), lambda x, i: F.concat(x, F.coalesce(F.get("names", i), F.lit(""))))
    changed = F.size(F.filter(F.arrays_zip("values", "names"), lambda x: x["values"] != x["names"]))
    return found.select("doc_id", F.when(F.col("names").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"), F.coalesce(changed, F.lit(0)).alias("n_found"))
