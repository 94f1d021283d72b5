"""Language-model scores of documents from a hidden Markov model of words.

Latent states, which settle on languages and kinds of text, follow each other and emit words. Frequent words have
probabilities of their own in every state. All other words share classes by their ending: a state emits a class,
and the class emits the word by its count, so every word counts, and unknown ones have their share. Baum-Welch
steps sum expected counts over all texts; the scaled forward recursion gives a text's exact likelihood.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import discard, shared_folder, slices, stored, word_hashes

CLASSES = 64


@dataclass(frozen=True)
class WordModel:
    """Frequent words by hash with their counts, totals, and the states' start, transition and emission shares."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    texts: int
    class_sizes: np.ndarray
    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray

    def symbols(self, words: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """The number of each frequent word, or the number of its class after them; the last number ends a text."""
        if not len(self.words):
            return _kind(tails)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words) + _kind(tails))


def _kind(tails: np.ndarray) -> np.ndarray:
    return ((tails.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(26)).astype(np.int64)


def _counted(batches):
    """Words of one task with their class and count; no word comes twice unless millions differ."""
    parts: list[np.ndarray] = []

    def merged() -> np.ndarray:
        rows = np.concatenate(parts) if parts else np.zeros((0, 3), np.uint64)
        words, first, own = np.unique(rows[:, 0], return_index=True, return_inverse=True)
        return np.stack([words, rows[first, 1], np.bincount(own, rows[:, 2].astype(np.float64), len(words)).astype(np.uint64)], 1)

    def batch(rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"word": rows[:, 0].copy().view(np.int64), "kind": rows[:, 1].astype(np.int32), "n": rows[:, 2].astype(np.int64)})

    for some in slices(batches):
        words, _, tails = word_hashes(some["text"])
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        parts.append(np.stack([found, _kind(tails[first]).astype(np.uint64), n.astype(np.uint64)], 1))
        if sum(map(len, parts)) > 3_000_000:
            parts = [merged()]
            if len(parts[0]) > 2_000_000:
                yield batch(parts.pop())
    yield batch(merged())


def _ended(model: WordModel, symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each with its end, and each text's first one (one more at the end)."""
    return np.insert(symbols, at[1:], len(model.emit) - 1), at + np.arange(len(at))


def _groups(at: np.ndarray, most: int):
    """Texts from long to short, in groups of about so many symbols."""
    order = np.argsort(-np.diff(at), kind="stable")
    sums = np.cumsum(np.diff(at)[order])
    first = 0
    while first < len(order):
        upto = max(first + 1, int(np.searchsorted(sums, (sums[first - 1] if first else 0) + most, "right")))
        yield order[first:upto]
        first = upto


def forward(model: WordModel, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """log10 of the likelihood of each text's symbols, all texts of a group one step at a time."""
    out = np.zeros(len(at) - 1)
    for rows in _groups(at, 1 << 20):
        first, size = at[rows], at[rows + 1] - at[rows]
        going = np.searchsorted(-size, -np.arange(size[0]), "left")
        state, log = None, np.zeros(len(rows))
        for t in range(size[0]):
            n = going[t]
            state = (model.start if t == 0 else state[:n] @ model.follow) * model.emit[symbols[first[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            log[:n] += np.log10(scale)
        out[rows] = log
    return out


def _joints(model: WordModel, symbols: np.ndarray, cut: np.ndarray, opens: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the pieces of a long text have to know of each other.

    For every piece: the shares of the states it begins in, by all earlier pieces; and how likely all later pieces are
    by the state that the next one begins in, up to a factor. Each piece is followed from every state at once.
    """
    k, follow, emit = len(model.start), model.follow.astype(np.float32), model.emit.astype(np.float32)
    enter, rest = np.repeat(model.start[None].astype(np.float32), len(cut) - 1, 0), np.ones((len(cut) - 1, k), np.float32)
    inner = np.flatnonzero(np.repeat(count > 1, count))
    if not len(inner):
        return enter, rest
    inner = inner[np.argsort(-np.diff(cut)[inner], kind="stable")]
    size = np.diff(cut)[inner]
    through = np.zeros((len(enter), k, k), np.float32)
    state = np.repeat(np.eye(k, dtype=np.float32)[None], len(inner), 0)
    for t, n in enumerate(np.searchsorted(-size, -np.arange(size[0]), "left")):
        through[inner[n : len(state)]] = state[n:]
        state = state[:n] * emit[symbols[cut[inner[:n]] + t]][:, None]
        state /= state.sum((1, 2), keepdims=True)
        state = (state.reshape(-1, k) @ follow).reshape(n, k, k)
    through[inner[: len(state)]] = state
    for first, n in zip(opens[count > 1], count[count > 1]):
        for i in range(first, first + n - 1):
            share = enter[i] @ through[i]
            enter[i + 1] = share / share.sum()
        for i in range(first + n - 1, first, -1):
            share = through[i] @ rest[i]
            rest[i - 1] = share / share.sum()
    return enter, rest


def expected(model: WordModel, symbols: np.ndarray, at: np.ndarray, piece: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of these texts: starts, transitions and emissions of each state.

    Texts of more than ``piece`` symbols are cut, so that their pieces run side by side and memory stays bounded. The
    counts are those of the uncut texts.
    """
    k = len(model.start)
    starts, follows, emits = np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit)
    follow, emit, ones = model.follow.astype(np.float32), model.emit.astype(np.float32), np.ones((k, k), np.float32)
    count = -(-np.diff(at) // piece)
    opens = np.cumsum(count) - count
    cut = np.append(np.repeat(at[:-1] - opens * piece, count) + np.arange(count.sum()) * piece, at[-1])
    enter, rest = _joints(model, symbols, cut, opens, count)
    goes_on = np.ones((len(enter), 1), bool)
    goes_on[opens + count - 1] = False
    is_first = np.zeros(len(enter))
    is_first[opens] = 1
    for rows in _groups(cut, 1 << 19):
        first, size = cut[rows], np.diff(cut)[rows]
        going = np.searchsorted(-size, -np.arange(size[0]), "left")
        edge = np.concatenate([[0], np.cumsum(going)])
        seen = np.concatenate([symbols[first[:n] + t] for t, n in enumerate(going)])
        shown = emit.take(seen, 0)
        ahead, state = np.empty_like(shown), enter[rows]
        for a, b in zip(edge, edge[1:]):
            now = np.multiply(state[: b - a], shown[a:b], out=ahead[a:b])
            scale = now @ ones  # the sum over states, once for each of them
            now /= scale
            shown[a:b] /= scale
            state = now @ follow
        last = ahead[edge[size - 1] + np.arange(len(rows))]
        ends = np.where(goes_on[rows], rest[rows] @ follow.T, np.float32(1))
        scale = (last * ends) @ ones
        ends /= scale
        follows += (last * goes_on[rows]).T @ (rest[rows] / scale)
        back = ends[: going[-1]]
        for t in range(size[0] - 1, 0, -1):
            n, here, before = going[t], slice(edge[t], edge[t + 1]), edge[t - 1]
            later = shown[here]
            later *= back
            ahead[here] *= back
            follows += ahead[before : before + n].T @ later
            back = np.concatenate([later @ follow.T, ends[n : going[t - 1]]])
        ahead[: going[0]] *= back
        starts += is_first[rows] @ ahead[: going[0]]
        for s in range(k):
            emits[:, s] += np.bincount(seen, ahead[:, s], len(emits))
    return starts, follows * model.follow, emits


def _numbered(texts: DataFrame, model: WordModel) -> DataFrame:
    """The symbols of every text with its end, as bytes of the smallest type that holds them all."""
    shared, kind = texts.sparkSession.sparkContext.broadcast(model), np.min_scalar_type(len(model.emit) - 1)

    def run(batches):
        for batch in slices(batches, 1 << 24):
            words, at, tails = word_hashes(batch["text"])
            symbols, at = _ended(shared.value, shared.value.symbols(words, tails), at)
            symbols = symbols.astype(kind)
            yield pa.record_batch({"symbols": pa.array([symbols[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    return texts.select("text").mapInArrow(run, "symbols binary")


def _step(texts: DataFrame, model: WordModel, blend: float = 50.0) -> WordModel:
    """One Baum-Welch step over a table of numbered texts; expected counts are summed where the texts are."""
    shared, k = texts.sparkSession.sparkContext.broadcast(model), len(model.start)
    kind = np.min_scalar_type(len(model.emit) - 1)

    def run(batches):
        model, sums = shared.value, None
        for batch in slices(batches, 1 << 23, "symbols"):
            rows = batch["symbols"].to_pylist()
            at = np.cumsum([0, *map(len, rows)]) // kind.itemsize
            found = expected(model, np.frombuffer(b"".join(rows), kind), at)
            sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
        if sums is not None:
            table = np.concatenate([sums[0][None], sums[1], sums[2]])
            some = np.flatnonzero(table.any(1))
            yield pa.record_batch([pa.array(some), *[pa.array(table[some, s]) for s in range(k)]], names=["line", *[f"s{s}" for s in range(k)]])

    lines = texts.select("symbols").mapInArrow(run, "line long, " + ", ".join(f"s{s} double" for s in range(k)))
    lines = lines.groupBy("line").agg(*[F.sum(f"s{s}").alias(f"s{s}") for s in range(k)]).collect()
    table = np.zeros((1 + k + len(model.emit), k))
    for r in lines:
        table[r["line"]] = r[1:]
    start, follow, emit = table[0] + 0.1, table[1 : k + 1] + 0.1, table[k + 1 :]
    usual = (emit.sum(1) + 0.01) / (emit.sum() + 0.01 * len(emit))
    emit = emit + blend * usual[:, None]
    return replace(model, start=start / start.sum(), follow=follow / follow.sum(1, keepdims=True), emit=emit / emit.sum(0))


def train(docs: DataFrame, states: int = 8, frequent: int = 50_000, rounds: int = 12, seed: int = 7) -> tuple[WordModel, DataFrame]:
    """The model, and the count of every word (word, kind, n), from all texts of docs.

    The ``frequent`` commonest words get probabilities of their own. A first Baum-Welch step turns random states into
    estimates and ``rounds`` more improve them. Every step reads all texts.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = stored(texts.mapInArrow(_counted, "word long, kind int, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")))
    size = F.floor(F.log2("n") * 16)
    steps = sorted(vocabulary.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), reverse=True)
    edge, total = 2**62, 0
    for r in steps:
        total += r["n"]
        if total > frequent:
            break
        edge = r["size"]
    top = vocabulary.where(size >= edge).select("word", "n").collect()
    top = np.array(sorted((r["word"] % 2**64, r["n"]) for r in top), np.uint64).reshape(-1, 2)
    rest = {r["kind"]: r["n"] for r in vocabulary.where(size < edge).groupBy("kind").agg((F.sum("n") + F.count("*")).alias("n")).collect()}
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n = texts.count()
    class_sizes = np.array([rest.get(c, 0) + 1 for c in range(CLASSES)], np.float64)
    rng, symbols = np.random.default_rng(seed), len(top) + CLASSES + 1
    usual = np.concatenate([top[:, 1].astype(np.float64), class_sizes, [n + 1]])
    emit = usual[:, None] * np.exp(rng.normal(0, 0.7, (symbols, states)))
    model = WordModel(
        top[:, 0].copy(), top[:, 1].astype(np.int64), tokens + n, distinct + (n > 0), n, class_sizes, np.full(states, 1 / states),
        np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(0))
    # Words are looked up once; the steps read their numbers.
    folder = f"{shared_folder(docs.sparkSession)}/numbered-{uuid.uuid4().hex}"
    _numbered(texts, model).write.parquet(folder)
    numbered = docs.sparkSession.read.schema("symbols binary").parquet(folder)
    for _ in range(rounds + 1):
        model = _step(numbered, model)
    discard(docs.sparkSession, folder)
    return model, vocabulary


def score(docs: DataFrame, learn: Column, **options) -> DataFrame:
    """Train on the rows that learn names and score all whole texts.

    docs has doc_id and text; other columns are not read. A-Z count as a-z; every text ends with a token of its own,
    which is all there is of a null or empty one. Returns doc_id, n_tokens, n_known (tokens that training texts
    hold), train_tokens, base_score (log10 probability by word counts with one added) and score (by the model).
    """
    model, vocabulary = train(docs.where(learn), **options)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        logs = np.log10(np.concatenate([model.counts + 1.0, np.ones(CLASSES), [model.texts + 1.0]]))
        share = np.concatenate([np.zeros(len(model.counts)), -np.log10(model.class_sizes), [0.0]])
        for batch in slices(batches, 1 << 24):
            words, first, tails = word_hashes(batch["text"])
            plain = model.symbols(words, tails)
            symbols, at = _ended(model, plain, first)
            size = np.diff(at)
            own = np.repeat(np.arange(len(size)), np.diff(first))
            rare = plain >= len(model.words)
            order = np.lexsort((words[rare], own[rare]))
            own, words = own[rare][order], words[rare][order]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (words[1:] != words[:-1])
            many = np.diff(np.append(np.flatnonzero(new), len(own)))
            edges = pa.array(np.searchsorted(own[new], np.arange(len(size) + 1)).astype(np.int32))
            known = np.add.reduceat((symbols < len(model.words)) | ((symbols == len(logs) - 1) & (model.texts > 0)), at[:-1], dtype=np.int64)
            yield pa.record_batch({
                "row": batch["row"], "doc_id": batch["doc_id"], "n_tokens": pa.array(size, pa.int64()), "known": pa.array(known),
                "base": pa.array(np.add.reduceat(logs[symbols], at[:-1]) - size * np.log10(model.tokens + model.distinct + 1)),
                "model": pa.array(forward(model, symbols, at) + np.add.reduceat(share[symbols], at[:-1])),
                "words": pa.ListArray.from_arrays(edges, pa.array(words[new].view(np.int64))), "many": pa.ListArray.from_arrays(edges, pa.array(many, pa.int64())),
            })

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = stored(rows.mapInArrow(run, "row long, doc_id long, n_tokens long, known long, base double, model double, words array<long>, many array<long>"))
    # Counts of rarer words come by a join: each text has such a word once, and no such word is in many texts.
    rare = scored.select("row", F.explode(F.arrays_zip("words", "many")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.many").alias("many"))
    rare = rare.join(vocabulary.select("word", "n"), "word").groupBy("row").agg(F.sum(F.col("many") * F.log10(F.col("n") + 1.0)).alias("more"), F.sum("many").alias("found"))
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + found).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"))
