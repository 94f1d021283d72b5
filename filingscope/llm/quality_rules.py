"""Quality rules from robust multivariate outliers, per language and source.

Each text gives a few counts; transformed, they form a vector that is roughly normal for ordinary texts of one
language and source. The minimum-covariance-determinant estimate finds the mean and covariance of the most
compact part of such a stratum, so junk cannot bend its own yardstick. Texts at a large Mahalanobis distance
are rejected. Every step is a DataFrame expression or an aggregate; nothing leaves the JVM.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import SPACE, stored

_BLANK = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Least standard deviation of each dimension, below what one word or sign changes in a text of a few hundred words.
#: It only guards the division where ordinary texts all agree.
FLOORS = {"length": 0.01, "word_size": 0.005, "variety": 0.001, "signs": 0.01, "capitals": 0.005}
DIMENSIONS = tuple(FLOORS)
#: Median of the squared distance under the normal law in five dimensions, and its ratio to the lower quartile.
_MEDIAN, _RATIO = 4.35, 1.63


def text_counts(docs: DataFrame, window: int = 5) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text.

    n_words, word_chars (code points in words), n_symbols (any of #*$%&|<>), n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words inside windows of words that occur again in the text), and
    n_distinct and n_capitals. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", "lang", "source", text.alias("text"))
    found = found.select(
        "doc_id", "lang", "source",
        F.length(F.translate("text", _BLANK, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", _CAPITALS, ""))).cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, _BLANK, "")) > 0).alias("lines"),
        F.transform(F.filter(F.split("text", SPACE + "+"), lambda x: x != ""), lambda x: F.xxhash64(x)).alias("words"),
    )
    found = found.withColumn("n_words", F.size("words").cast("long"))
    hashed = F.transform(F.sequence(F.lit(1), F.greatest(F.col("n_words") - (window - 1), F.lit(1)).cast("int")), lambda i: F.xxhash64(*[F.get("words", i + k - 1) for k in range(window)]))
    found = found.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.when(F.col("n_words") > window, hashed).alias("windows"),
    )
    # Only texts with a repeated window need to know which words such windows cover.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = F.when(repeats, F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i")))))
    found = found.withColumn("ordered", ordered).drop("windows")
    twice = F.filter("ordered", lambda v, i: (F.get("ordered", i - 1)["x"] == v["x"]) | F.coalesce(F.get("ordered", i + 1)["x"] == v["x"], F.lit(False)))
    start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
    places = F.array_sort(F.transform(twice, lambda v: v["i"]))
    covered = F.aggregate(places, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n")), lambda a: a["n"])
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def _vector(row: DataFrame) -> DataFrame:
    n = F.greatest("n_words", F.lit(1))
    values = {
        "length": F.log(n),
        "word_size": F.log2((F.col("word_chars") + 20) / (n + 4)),
        "variety": F.log((F.col("n_distinct") + 20) / (n + 20)) / F.log(n + 20),
        "signs": F.sqrt(F.col("n_symbols") / (n + 20)),
        "capitals": F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 40)),
    }
    return row.withColumns({k: values[k].cast("double") for k in DIMENSIONS})


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each stratum, as the mean and the inverse of the covariance's Cholesky factor needs."""
    pairs = [(a, b) for i, a in enumerate(DIMENSIONS) for b in DIMENSIONS[: i + 1]]
    sums = rows.groupBy("stratum").agg(
        *[F.avg(a).alias(f"m_{a}") for a in DIMENSIONS],
        *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs],
    )
    for i, a in enumerate(DIMENSIONS):
        for b in DIMENSIONS[: i + 1]:
            rest = F.col(f"c_{a}_{b}")
            for k in DIMENSIONS[: DIMENSIONS.index(b)]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            factor = F.sqrt(F.greatest(rest, F.lit(FLOORS[a] ** 2))) if a == b else rest / F.col(f"l_{b}_{b}")
            sums = sums.withColumn(f"l_{a}_{b}", factor)
    return sums.select("stratum", *[f"m_{a}" for a in DIMENSIONS], *[f"l_{a}_{b}" for a, b in pairs])


def _distance(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its stratum's estimate, by forward substitution."""
    far = rows.join(shape, "stratum", "left")
    for i, a in enumerate(DIMENSIONS):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in DIMENSIONS[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        far = far.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return far.select(*rows.columns, sum((F.col(f"y_{a}") * F.col(f"y_{a}") for a in DIMENSIONS), F.lit(0.0)).alias("distance"))


def reject_outliers(docs: DataFrame, core: float = 0.75, steps: int = 4, tail: float = 0.0001, least: int = 200) -> DataFrame:
    """Judge every whole text: doc_id, the counts of text_counts, base_failed, distance and kept.

    docs has doc_id, text, lang and source; other columns are not read. base_failed marks texts of under 10 words
    or with over a fifth of their words in repeated passages; they are not kept and not part of any estimate. core
    is the share of a stratum that an estimate rests on, tail the share of ordinary texts that may be rejected: the
    limit is that quantile of the squared distance, whose logarithm is taken as normal with the stratum's own median
    and lower quartile. Junk, which lies on the far side, does not move these two. Strata of fewer than ``least`` texts share one estimate per language, and languages that small one overall. A null
    language or source is a stratum of its own.
    """
    counts = text_counts(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(_vector(counts.withColumn("base_failed", failed)))
    sound = rows.where(~F.col("base_failed"))
    by_source = sound.groupBy("lang", "source").agg(F.count("*").alias("n_source"))
    by_lang = by_source.groupBy("lang").agg(F.sum("n_source").alias("n_lang"))
    strata = by_source.withColumnsRenamed({"lang": "l", "source": "s"}).join(
        by_lang.withColumnRenamed("lang", "k"), F.col("l").eqNullSafe(F.col("k")))
    lang, source = F.col("l").alias("lang"), F.col("s").alias("source")
    name = F.when(F.col("n_source") >= least, F.to_json(F.struct(F.lit(2).alias("level"), lang, source)))
    name = name.when(F.col("n_lang") >= least, F.to_json(F.struct(F.lit(1).alias("level"), lang))).otherwise("all")
    strata = strata.select("l", "s", name.alias("stratum"))
    rows = rows.join(strata, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")
    rows = stored(rows)
    sound = rows.where(~F.col("base_failed")).select("stratum", *DIMENSIONS)

    # Start from the rows nearest to the medians, then take the nearest rows to the estimate, again and again.
    middle = sound.groupBy("stratum").agg(
        *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{a}") for a in DIMENSIONS])
    first = [((F.col(a) - F.col(f"q_{a}")[1]) / F.greatest((F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.35, F.lit(FLOORS[a]))) ** 2 for a in DIMENSIONS]
    near = sound.join(middle, "stratum").select("stratum", *DIMENSIONS, sum(first, F.lit(0.0)).alias("distance"))
    for _ in range(steps):
        edge = near.groupBy("stratum").agg(F.percentile_approx("distance", core, 1000).alias("edge"))
        shape = stored(_estimate(near.join(edge, "stratum").where("distance <= edge")))
        near = _distance(sound, shape)
    # The core is narrower than the whole: widen it until half of all rows lie within the normal law's median.
    law = near.groupBy("stratum").agg(F.percentile_approx("distance", [0.25, 0.5], 1000).alias("q"))
    low, half = F.col("q")[0], F.col("q")[1]
    # Many equal texts can bring the two quantiles together or far apart, so their ratio has bounds.
    ratio = F.least(F.greatest(half / F.greatest(low, F.lit(1e-9)), F.lit(_RATIO)), F.lit(3.0))
    power = NormalDist().inv_cdf(1 - tail) / NormalDist().inv_cdf(0.75)
    law = law.select("stratum", F.greatest(half / _MEDIAN, F.lit(1.0)).alias("spread"), (_MEDIAN * F.pow(ratio, F.lit(power))).alias("limit"))
    out = _distance(rows, shape).join(law, "stratum", "left").withColumn("distance", F.col("distance") / F.col("spread"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
