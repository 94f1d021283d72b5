"""Text quality from trusted examples and unlabelled web text: non-negative positive-unlabelled learning.

Trusted good documents are the positives; all other web text is unlabelled and holds both kinds. Given the
estimated share of good documents (the class prior), the risk of calling bad text good is estimated as the
unlabelled risk less the positives' part in it. That estimate is kept from turning negative, which stops the
model from learning the unlabelled sample by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import slices, word_hashes

#: Bytes of text whose features are computed at once.
SLICE = 1 << 20
BUCKETS = 256
STATISTICS = 10
_KIND = np.arange(256, dtype=np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 65, 97, 48, 97


def _row(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Shares of character-kind trigrams (letters by case, digits, each sign by itself) and statistics of a text."""
    shape = np.zeros(BUCKETS)
    for at in range(0, max(0, len(data) - 2), 1 << 20):
        kind = _KIND[data[at : at + (1 << 20) + 2]].astype(np.uint32)
        three = (kind[:-2] * np.uint32(65599) + kind[1:-1]) * np.uint32(65599) + kind[2:]
        shape += np.bincount((three * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    n, length = len(words), max(len(data), 1)
    kinds = np.bincount(data, minlength=256)
    letters = kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum()
    signs = length - letters - kinds[48:58].sum() - kinds[[32, 10, 9, 13]].sum()
    follow = (words[1:] == words[:-1]).mean() if n > 1 else 0.0
    distinct = len(np.unique(words))
    more = [
        np.log1p(n) / 5, np.log1p(distinct) / np.log1p(max(n, 1)) if n else 0.0, 1 - distinct / max(n, 1), follow,
        kinds[65:91].sum() / max(letters, 1), min(signs / length * 5, 3), min(length / max(n, 1) / 8, 3),
        kinds[48:58].sum() / length, min(kinds[10] / length * 20, 3), float(n < 10),
    ]
    return np.concatenate([np.sqrt(shape / max(shape.sum(), 1)), more]).astype(np.float32)


def features(text: pa.Array) -> np.ndarray:
    """One feature row for each whole text; a null text counts as an empty one."""
    words, at, _ = word_hashes(text)
    rows = [np.frombuffer((x or "").encode("utf-8", "replace"), np.uint8) for x in text.to_pylist()]
    return np.array([_row(x, words[a:b]) for x, a, b in zip(rows, at[:-1], at[1:])], np.float32).reshape(-1, BUCKETS + STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, decay: float = 3e-4) -> QualityModel:
    """Minimise the non-negative risk prior * R(positive, +) + max(0, R(unlabelled, -) - prior * R(positive, -))."""
    both = np.concatenate([positive, unlabelled])
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(BUCKETS + STATISTICS), np.ones(BUCKETS + STATISTICS), np.zeros(BUCKETS + STATISTICS), np.log(prior / (1 - prior)))
    mean, scale = both.mean(0, dtype=np.float64), np.maximum(both.std(0, dtype=np.float64), 0.02)
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    w, first, second = np.zeros(p.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        yes, any_ = (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) for x in (p, u))
        # Logistic loss; the slope of -log(1 - s) is s, that of -log(s) is s - 1.
        bad = -np.log1p(-np.minimum(any_, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(yes, 1 - 1e-9)).mean()
        up = prior * np.append((yes - 1) @ p, (yes - 1).sum()) / len(p)
        down = np.append(any_ @ u, any_.sum()) / len(u) - prior * np.append(yes @ p, yes.sum()) / len(p)
        slope = (up + down if bad >= 0 else -down) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = 6000, seed: int = 7) -> QualityModel:
    """Fit on about ``sample`` trusted positives and as many unlabelled documents, which hashes of doc_id choose.

    docs has doc_id and text, labels has doc_id and quality (1: good); learn says which rows may be used. The
    class prior is the share of good ones among the labelled rows. With no labels it is one half.
    """
    learn = F.lit(True) if learn is None else learn
    marked = labels.where(learn).where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good, n = marked.agg(F.sum((F.col("quality") == 1).cast("long")), F.count("*")).first()
    known = docs.where(learn).where("doc_id is not null").select("doc_id", "text")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def drawn(df: DataFrame, size: int) -> np.ndarray:
        rows = df.where(chance < min(1.0, sample / max(size, 1))).select("text").mapInArrow(
            lambda batches: (pa.record_batch({"row": pa.array([x.tobytes() for x in features(b["text"])], pa.binary())}) for b in slices(batches, SLICE)),
            "row binary").collect()
        return np.frombuffer(b"".join(sorted(bytes(r["row"]) for r in rows)), np.float32).reshape(-1, BUCKETS + STATISTICS)

    trusted = marked.where("quality = 1").where(chance < min(1.0, sample / max(good or 0, 1))).select("doc_id")
    positive = drawn(known.join(trusted, "doc_id", "left_semi"), good or 0)
    prior = min(max((good or 0) / n, 0.05), 0.98) if n else 0.5
    return fit(positive, drawn(known, known.count()), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each whole text: doc_id, score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    A null text counts as an empty one.
    """

    def run(batches):
        for batch in slices(batches, SLICE):
            score = model.score(features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(score, pa.float64()), "predicted": pa.array(score >= 0.5).cast(pa.int32())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, with all their columns, that the model predicts to be good. A null text counts as an empty one."""

    def run(batches):
        for batch in batches:
            for part in slices([batch], SLICE):
                yield part.filter(pa.array(model.score(features(part["text"])) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
