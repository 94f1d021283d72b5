"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its hashed subwords (runs of 1 to 4 bytes of lower-case letters,
word edges included); a linear layer and a softmax turn it into language probabilities. Stochastic gradient
descent in numpy trains embeddings and layer together on a bounded sample of labelled rows and on a short
excerpt of each. A temperature fitted on rows kept out of training calibrates the probabilities, and a
threshold on them rejects texts of which too many would be named wrongly, most of them very short.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import slices

ORDERS = 4
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_BLOCK = 1 << 20
#: Subwords without meaning that every average also holds, so that short texts give less certain answers.
_BLANKS = 8


def subwords(text: str, buckets: int):
    """Bucket numbers of the text's subwords, in blocks; nothing for a text without letters."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    blank = data == 32
    data = data[~(blank & np.concatenate([[False], blank[:-1]]))]
    for at in range(0, max(0, len(data) - 1), _BLOCK):
        part = data[at : at + _BLOCK + ORDERS - 1].astype(np.uint32)
        hashed = part
        for n in range(1, ORDERS + 1):
            if n > 1:
                hashed = hashed[:-1] * np.uint32(0x01000193) ^ part[n - 1 :]
            yield ((hashed[:_BLOCK] * np.uint32(0x9E3779B1)) >> np.uint32(12)) % np.uint32(buckets)


def has_letter(text: str | None) -> bool:
    return text is not None and next(filter(str.isalpha, text), None) is not None


@dataclass(frozen=True)
class LanguageModel:
    """Trained scores of each subword bucket for each language, the temperature and the rejection threshold."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its calibrated probability and whether it is sure enough; 'und' without a letter."""
        if not self.languages or not has_letter(text):
            return "und", 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for ids in subwords(text, len(self.scores)):
            total += np.bincount(ids, minlength=len(self.scores)) @ self.scores if len(ids) > 4096 else self.scores[ids].sum(0)
            n += len(ids)
        shares = _softmax((total / (n + _BLANKS) + self.bias) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(shares[best] >= self.threshold)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _excerpt(text: str) -> str:
    words, chance = text.split(), zlib.crc32(text.encode("utf-8", "replace"))
    at = chance % len(words)
    return " ".join(words[at : at + 1 + chance // len(words) % 6])


def _counted(buckets: int):
    """Training rows, as the distinct buckets of a text and their shares: each whole text and one to six of its words.

    A fifth of the texts is held back for calibration, with their words and all their copies.
    """

    def run(batches):
        for batch in slices(batches):
            langs, held, ids, shares = [], [], [], []
            texts = [(x, y, zlib.crc32(y.encode("utf-8", "replace")) % 5 == 0) for x, y in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()) if has_letter(y)]
            for lang, text, back in [*texts, *((x, _excerpt(y), back) for x, y, back in texts)]:
                count = sum((np.bincount(x, minlength=buckets) for x in subwords(text, buckets)), np.zeros(buckets))
                found = np.flatnonzero(count)
                langs.append(lang)
                held.append(back)
                ids.append(found.astype(np.int32).tobytes())
                shares.append((count[found] / (count.sum() + _BLANKS)).astype(np.float32).tobytes())
            yield pa.record_batch({"lang": pa.array(langs, pa.string()), "held": pa.array(held, pa.bool_()), "ids": pa.array(ids, pa.binary()), "shares": pa.array(shares, pa.binary())})

    return run


def train(
    docs: DataFrame, learn: Column | None = None, sample: int = 3000, buckets: int = 1 << 15, width: int = 16,
    epochs: int = 6, error: float = 0.01, seed: int = 7,
) -> LanguageModel:
    """Fit on about ``sample`` labelled rows, spread evenly over languages, that hashes of doc_id choose.

    docs has doc_id, text and lang; learn says which rows may be used (all by default). Rows without text or
    lang are left out. Without any labelled row the model names no language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).where(F.lit(True) if learn is None else learn)
    known = known.select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((buckets, 0)), np.zeros(0), 1.0, 1.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / len(sizes) / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = known.where(chance < share[F.col("lang")]).select("lang", "text")
    rows = chosen.mapInArrow(_counted(buckets), "lang string, held boolean, ids binary, shares binary").collect()
    rows = sorted((r["held"], r["lang"], bytes(r["ids"]), bytes(r["shares"])) for r in rows)
    languages = tuple(sorted(sizes))
    rng = np.random.default_rng(seed)
    data = [(languages.index(lang), np.frombuffer(i, np.int32), np.frombuffer(s, np.float32)) for _, lang, i, s in rows]
    cut = sum(not held for held, *_ in rows) or len(data)  # the rows held back come last
    embed = rng.normal(0, 0.3, (buckets, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for i in rng.permutation(cut):
            lang, ids, shares = data[i]
            mean = shares @ embed[ids]
            slope = _softmax(mean @ layer + bias)
            slope[lang] -= 1
            back = layer @ slope
            layer -= rate * np.outer(mean, slope)
            bias -= 0.1 * rate * slope
            embed[ids] -= (rate * len(ids) ** 0.5) * np.outer(shares, back)
    scores = (embed @ layer).astype(np.float64)
    temperature, threshold = _calibrated([(x, s @ scores[i] + bias) for x, i, s in data[cut:]], error)
    return LanguageModel(languages, scores, bias.astype(np.float64), temperature, threshold)


def _calibrated(kept: list[tuple[int, np.ndarray]], error: float) -> tuple[float, float]:
    """The temperature that makes rows outside training likeliest, and the least probability from which on at
    most this share of them is wrong."""
    if not kept:
        return 1.0, 0.5
    truth, logits = np.array([x for x, _ in kept]), np.array([x for _, x in kept])
    line = np.arange(len(truth))
    loss = {t: -np.log(_softmax(logits / t)[line, truth] + 1e-12).mean() for t in np.geomspace(0.1, 20, 60)}
    best = min(loss, key=loss.get)
    shares = _softmax(logits / best)
    order = np.argsort(-shares.max(1), kind="stable")
    wrong = np.cumsum(shares.argmax(1)[order] != truth[order]) / (line + 1)
    fine = np.flatnonzero(wrong <= error)
    return float(best), float(shares.max(1)[order][fine[-1]]) if len(fine) else 1.0


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Name the language of each whole text: doc_id, lang_pred, score, sure.

    Only doc_id and text are read. A text that is null or has no letter is 'und' with score 0; sure is false
    where the score falls below the model's rejection threshold.
    """

    def run(batches):
        for batch in slices(batches):
            found = [model.predict(x) for x in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64()),
                "sure": pa.array([x[2] for x in found], pa.bool_()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, sure boolean")
