"""URL filter: rules for known sites, and a logistic regression on character n-grams for all others."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and every path that starts like the rule's."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both are empty for null and for text without '://'."""
    after = F.when(F.coalesce(F.instr(url, "://"), F.lit(0)) > 0, F.expr("substring({u}, instr({u}, '://') + 3)".format(u="url"))).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def ruled(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule (the longest that fits, else null) and its verdict."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url").withColumn("host", host).withColumn("path", path).drop("url")

    def first(value) -> Column:
        fits = [
            F.when(((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path)), F.lit(value(r)))
            for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
        ]
        return F.coalesce(*fits, F.lit(None).cast("string"))

    return parts.withColumn("rule", first(lambda r: r.text)).withColumn("verdict", first(lambda r: r.verdict))


def grams(host: str, path: str) -> np.ndarray:
    """Distinct buckets of the character 2- to 5-grams of host and path, which are told apart."""
    found = []
    for salt, part in ((1, f".{host}."), (2, f"{path}$")):
        data = np.frombuffer(part.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        hashed = data + np.uint32(salt << 10)
        for n in range(2, 6):
            if len(data) < n:
                break
            hashed = hashed[:-1] * np.uint32(0x01000193) ^ data[n - 1 :]
            found.append((hashed * np.uint32(0x9E3779B1)) >> np.uint32(16))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def train(labelled: DataFrame, sample: int = 5000, epochs: int = 8, seed: int = 7) -> np.ndarray:
    """Weights (the last one is the bias) of blocking, from a small table of host, path and verdict.

    About ``sample`` distinct URLs are used, which hashes choose. Without any, every URL scores one half.
    """
    table = labelled.where("verdict is not null").select("host", "path", "verdict")
    n = table.count()
    chance = F.pmod(F.xxhash64("host", "path", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = sorted(map(tuple, table.where(chance < min(1.0, sample / max(n, 1))).distinct().collect()))
    data = [(grams(h, p), float(v == "block")) for h, p, v in rows]
    weights, rng = np.zeros(BUCKETS + 1), np.random.default_rng(seed)
    for epoch in range(epochs):
        for i in rng.permutation(len(data)):
            ids, blocked = data[i]
            norm = max(len(ids), 1) ** 0.5
            slope = 1 / (1 + np.exp(-np.clip(weights[ids].sum() / norm + weights[-1], -30, 30))) - blocked
            weights[ids] -= slope / norm / (1 + epoch)
            weights[-1] -= 0.1 * slope / (1 + epoch)
    return weights


def judge(pages: DataFrame, rules: list[Rule], weights: np.ndarray) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict (allow or block) and score.

    pages has page_id and url; other columns are not read. The longest fitting rule decides. For a URL that no
    rule fits, the model blocks from a probability (score) of one half on; score is null where a rule decides.
    """

    def run(batches):
        for batch in batches:
            score, verdict = [], []
            for h, p, v in zip(*(batch[c].to_pylist() for c in ("host", "path", "verdict"))):
                ids = grams(h, p) if v is None else None
                score.append(None if ids is None else 1 / (1 + np.exp(-np.clip(weights[ids].sum() / max(len(ids), 1) ** 0.5 + weights[-1], -30, 30))))
                verdict.append(v or ("block" if score[-1] >= 0.5 else "allow"))
            yield pa.record_batch({**{c: batch[c] for c in ("page_id", "host", "path", "rule")}, "verdict": pa.array(verdict, pa.string()), "score": pa.array(score, pa.float64())})

    return ruled(pages, rules).mapInArrow(run, "page_id long, host string, path string, rule string, verdict string, score double")
