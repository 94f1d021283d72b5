"""Mix sources to target sizes by entropy balancing.

Among all document rates that meet every source's target, entropy balancing takes the one nearest to the rates
as they are. Its dual has one multiplier per source: a document's rate is exp(tilt * relative size), up to the
most copies allowed. Newton steps find the tilts; each step is one aggregate over all documents. Rates are then
rounded to whole copies so that each source's total comes as near to its target as single documents permit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .rows import SPACE, stored

#: Sources come with configured weights, so their number is that of a configuration; more are refused.
MOST_SOURCES = 100_000
_STEPS = 1 << 13


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, SPACE + "+"), lambda x: x != "")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: int = 2) -> dict[str | None, float]:
    """Share a total over sources by weight; what exceeds ``most`` times a source's size is shared anew."""
    full: set = set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        shares = {s: float(most * sizes[s]) if s in full else rest * weights[s] / weight for s in sizes}
        above = {s for s in sizes if s not in full and shares[s] > most * sizes[s]}
        if not above:
            return shares
        full |= above


def _rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    return F.exp(F.least(tilt * size / mean, F.lit(math.log(most))))


def _exact(value: Column) -> Column:
    """A sum that does not depend on the order of its terms."""
    return F.sum(value.cast("decimal(30,6)")).cast("double")


def balance(docs: DataFrame, weigh, share: float = 1.5, most: int = 2, tolerance: float = 1e-6) -> DataFrame:
    """One row for each source: source, source_size, target, mean, tilt and cuts, which ``copies`` applies.

    docs has doc_id, source and size. weigh gives a weight for each source, from the list of all of them by code
    point with null last. The mix's total is ``share`` times the size of all documents.
    """
    spark = docs.sparkSession
    table = docs.groupBy("source").agg(F.sum("size").alias("size"), F.sum((F.col("size") > 0).cast("long")).alias("n"))
    rows = {r["source"]: r for r in table.limit(MOST_SOURCES + 1).collect()}
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; give each document a coarser one")
    names = sorted(rows, key=lambda s: (s is None, s or ""))
    sizes = {s: rows[s]["size"] for s in names}
    mean = {s: sizes[s] / max(rows[s]["n"], 1) or 1.0 for s in names}
    goal = targets(sizes, dict(zip(names, weigh(names))), share * sum(sizes.values()), most) if names else {}

    kinds = T.StructType([T.StructField("name", T.StringType())] + [T.StructField(x, T.DoubleType()) for x in ("target", "mean", "tilt")])

    def frame(tilt: dict) -> DataFrame:
        return F.broadcast(spark.createDataFrame([(s, goal[s], mean[s], tilt[s]) for s in names], kinds))

    counted = stored(docs.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    # Tilts that need no search: nothing to take, everything as it is, everything as often as allowed.
    tilt = {s: 0.0 for s in names}
    open_ = {s: [-math.inf, math.inf] for s in names if 0 < goal[s] < most * sizes[s] * (1 - 1e-9)}
    tilt |= {s: -1e6 if goal[s] <= 0 else 1e9 for s in names if s not in open_}
    while open_:
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
        taken = F.col("n") * F.col("size") * rate
        steep = F.when(rate < most, taken * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = counted.join(frame(tilt), F.col("source").eqNullSafe(F.col("name"))).groupBy("source").agg(_exact(taken).alias("taken"), _exact(steep).alias("steep"))
        for r in sums.collect():
            s = r["source"]
            if s not in open_:
                continue
            off = r["taken"] - goal[s]
            if abs(off) <= max(tolerance * goal[s], 1e-3):
                del open_[s]
                continue
            open_[s][off > 0] = tilt[s]
            low, high = open_[s]
            # Newton on the logarithm of the total, which is nearly straight; halve the bracket if a step leaves it.
            step = tilt[s] - math.log(max(r["taken"], 1e-300) / goal[s]) * r["taken"] / r["steep"] if r["steep"] > 0 else math.nan
            if not low < step < high:
                step = (low + high) / 2 if math.isfinite(low + high) else (2 * high - 1 if high < math.inf else 2 * low + 1)
            if high - low < 1e-12 * (1 + abs(tilt[s])):
                del open_[s]
            else:
                tilt[s] = step
    plan = frame(tilt)
    rated = _keyed(docs.join(plan, F.col("source").eqNullSafe(F.col("name"))), most)
    more = F.when(F.col("step") < 2 * _STEPS, F.col("size")).otherwise(0)
    parts = rated.groupBy("name", "target", "band", "step").agg(
        F.sum(more).alias("more"), F.sum(F.col("size") * F.col("whole")).alias("base"), _exact(F.col("size") * F.col("rate")).alias("due"))
    # At most 64 bands of 2 * _STEPS steps for a source, however many documents it has.
    cuts = {r["name"]: r["cuts"] for r in parts.groupBy("name").applyInPandas(_cuts, "name string, cuts array<int>").collect()}
    out = T.StructType([
        T.StructField("name", T.StringType()), T.StructField("source_size", T.LongType()),
        *[T.StructField(x, T.DoubleType()) for x in ("target", "mean", "tilt")], T.StructField("cuts", T.ArrayType(T.IntegerType()))])
    return spark.createDataFrame([(s, sizes[s], goal[s], mean[s], tilt[s], cuts[s]) for s in names], out)


def _cuts(parts: pd.DataFrame) -> pd.DataFrame:
    """For one source, the cut in each band of sizes, the longest documents first.

    Of all cuts between one copy less and one more, each band takes the one that brings the total so far nearest
    to what is due so far; shorter documents make up for what longer ones leave.
    """
    cuts, total, due = [0] * 64, 0, 0.0
    bands = sorted(parts["band"].unique(), reverse=True)
    for band in bands:
        part = parts[parts["band"] == band].sort_values("step")
        due = parts["target"].iloc[0] if band == bands[-1] else due + part["due"].sum()
        totals = total + part["base"].sum() + np.concatenate([[0], part["more"].cumsum()])
        best = int(np.abs(totals - due).argmin())
        cuts[band], total = int(part["step"].iloc[best - 1]) if best else -2 * _STEPS, int(totals[best])
    return pd.DataFrame({"name": [parts["name"].iloc[0]], "cuts": [cuts]})


def _keyed(rows: DataFrame, most: int) -> DataFrame:
    """With the whole part of each rate, and the step of the cut at which the document gets one copy more."""
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
    chance = F.pmod(F.xxhash64("doc_id", "salt"), F.lit(1 << 30)) / float(1 << 30)
    rows = rows.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-12).cast("int"))
    step = F.floor((chance - (F.col("rate") - F.col("whole"))) * _STEPS).cast("int")
    rows = rows.withColumn("band", F.floor(F.log2(F.col("size") + 1.0)).cast("int"))
    return rows.withColumn("step", F.when(F.col("whole") >= most, 2 * _STEPS).otherwise(step))


def copies(docs: DataFrame, plan: DataFrame, most: int = 2) -> DataFrame:
    """docs (doc_id, source, size, salt and any others) with source_size, target, rate and copies (0 to most)."""
    kept = [c for c in docs.columns]
    rows = _keyed(docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))), most)
    return rows.select(*kept, "source_size", "target", "rate", (F.col("whole") + (F.col("step") <= F.get("cuts", "band")).cast("int")).alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words, and a hash of the text, which tells apart rows that share a doc_id."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("salt"))


def mix(docs: DataFrame, weigh, share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken (words), copies and rate.

    docs has doc_id, text and source; other columns are not read. A null text has size 0 and is taken 0 words; a
    null source is a source of its own. The same rows give the same mix on every run.
    """
    rows = stored(sized(docs))
    out = copies(rows, balance(rows, weigh, share, most), most)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")


def mixed_documents(docs: DataFrame, weigh, share: float = 1.5, most: int = 2) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their own columns."""
    plan = balance(stored(sized(docs)), weigh, share, most)
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("salt"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = copies(whole, plan, most).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
