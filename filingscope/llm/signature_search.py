"""Ranked lexical search over bit-sliced Bloom signatures.

The index cuts the documents into blocks of similar size. A block is a matrix of bits: a column for each document
and a row for each value of the hash functions. A term sets a few bits of its document, and more for every level
that its number of occurrences reaches. Joining the rows of a term and a level by AND gives a bitmap of the documents
that may hold it so often; it can show too many, never too few.

A search sums these bitmaps, weighted, into an upper bound of every document's score. The documents with the highest
bounds are scored exactly from their texts, which tells what a document must reach at least. Then every document whose
bound does not rule it out is scored exactly as well, so the ranking equals that of scoring everything.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import light, mixed, slices, stored, with_row_key, word_hashes

#: Bytes that belong to no term: all of ASCII but digits and letters.
GAPS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: A term's number of occurrences is known to lie between two of these.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 22])
#: Bits that a term and level set, and rows of the matrix for each of them, which leave a seventh of the bits set.
BITS, ROWS = 4, 28
#: Rows of a block of very short texts, so that they seldom seem to hold a rare term.
LEAST_ROWS = 2048
_INDEX = "rows binary, doc_ids array<long>, n_terms binary, height int, bits binary, words binary, counts binary"


def _places(terms: np.ndarray, level: np.ndarray, height: int) -> np.ndarray:
    """The matrix rows of terms at a level, one column for each hash function."""
    key = mixed(terms + (level.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    step = (key >> np.uint64(32))[:, None] * np.arange(BITS, dtype=np.uint64)
    return (((key & np.uint64(0xFFFFFFFF))[:, None] + step) % np.uint64(height)).astype(np.int64)


def _counted(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text: text number, term hash and occurrences; and every text's number of terms."""
    words, at, _ = word_hashes(text, gaps=GAPS)
    own = np.repeat(np.arange(len(text)), np.diff(at))
    order = np.lexsort((words, own))
    own, words = own[order], words[order]
    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (words[1:] != words[:-1]))) if len(own) else np.zeros(0, np.int64)
    return own[new], words[new], np.diff(np.append(new, len(own))), np.diff(at)


def _blocks(batches):
    """Signature blocks; the first one of a slice also has its vocabulary with document counts."""
    for batch in slices(batches):
        own, terms, often, total = _counted(batch["text"])
        words, counts = np.unique(terms, return_counts=True)
        level = np.searchsorted(LEVELS, often, "right")
        entry = np.repeat(np.arange(len(own)), level)
        depth = np.arange(len(entry)) - np.repeat(np.cumsum(level) - level, level)
        entries = np.bincount(own, level, len(total)).astype(np.int64)
        kind = np.ceil(2 * np.log2(np.maximum(entries, 1))).astype(np.int64)
        for k in np.unique(kind[total > 0]):
            docs = np.flatnonzero((kind == k) & (total > 0))
            column = np.full(len(total), -1)
            column[docs] = np.arange(len(docs))
            height = max(LEAST_ROWS, int(ROWS * entries[docs].max()))
            some = entry[column[own[entry]] >= 0]
            places = _places(terms[some], depth[column[own[entry]] >= 0], height)
            bits = np.zeros((height, len(docs)), bool)
            bits[places, column[own[some]][:, None]] = True
            yield pa.record_batch({
                "rows": pa.array([batch["row"].to_numpy()[docs].astype("<i8").tobytes()], pa.binary()),
                "doc_ids": pa.array([batch["doc_id"].take(pa.array(docs)).to_pylist()], pa.list_(pa.int64())),
                "n_terms": pa.array([total[docs].astype("<i8").tobytes()], pa.binary()), "height": pa.array([height], pa.int32()),
                "bits": pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary()), "counts": pa.array([counts.astype("<i8").tobytes()], pa.binary()),
            })
            words, counts = words[:0], counts[:0]


def index(docs: DataFrame) -> DataFrame:
    """Signature blocks of all documents (row, doc_id, text) with at least one term, stored."""
    return stored(docs.mapInArrow(_blocks, _INDEX))


@dataclass(frozen=True)
class Query:
    """Search items against one collection: distinct terms in ascending order, their weights and each item's terms."""

    terms: np.ndarray
    weights: np.ndarray
    items: list[np.ndarray]
    docs: int
    length: int

    def norm(self, n_terms: np.ndarray) -> np.ndarray:
        """How strongly each document's length holds down its counts."""
        return 50 + (50 * n_terms * self.docs) // max(self.length, 1)

    def bounds(self, n_terms: np.ndarray, height: int, bits: bytes) -> np.ndarray:
        """An upper bound of each document's score (column) for each item (row)."""
        matrix = np.frombuffer(bits, np.uint8).reshape(height, -1)
        norm, before, most = self.norm(n_terms), 0, np.zeros((len(self.terms), len(n_terms)), np.int64)
        for k in range(len(LEVELS)):
            often = LEVELS[k + 1] - 1 if k + 1 < len(LEVELS) else np.maximum(n_terms, LEVELS[k])
            value = _factor(often, norm)
            held = np.bitwise_and.reduce(matrix[_places(self.terms, np.full(len(self.terms), k), height)], axis=1)
            some = np.flatnonzero(held.any(1))
            most[some] += np.unpackbits(held[some], axis=1, count=len(n_terms)) * (value - before)
            before = value
        most *= self.weights[:, None]
        return np.array([most[i].sum(0) for i in self.items]).reshape(len(self.items), len(n_terms))


def _factor(often, norm):
    return (1_000_000_000 * often) // (1000 * often + 20 * norm)


def _document_counts(terms: np.ndarray):
    def run(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for words, counts in zip(batch["words"].to_pylist(), batch["counts"].to_pylist()):
                words = np.frombuffer(words, "<u8")
                if len(words):
                    at = np.minimum(np.searchsorted(words, terms), len(words) - 1)
                    total += np.where(words[at] == terms, np.frombuffer(counts, "<i8")[at], 0)
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(some, pa.int32()), "n": pa.array(total[some])})

    return run


def _highest(query: Query, k: int):
    """The k documents of a task with the highest bounds for each item."""

    def run(batches):
        best = [(np.zeros(0, np.int64),) * 3] * len(query.items)
        for batch in batches:
            for r in batch.to_pylist():
                rows, n_terms = (np.frombuffer(r[c], "<i8") for c in ("rows", "n_terms"))
                ids = np.array([2**63 - 1 if x is None else x for x in r["doc_ids"]])
                bounds = query.bounds(n_terms, r["height"], r["bits"])
                for item, bound in enumerate(bounds):
                    some = bound > (best[item][0].min() - 1 if len(best[item][0]) == k else 0)
                    if some.any():
                        joined = [np.append(a, b[some]) for a, b in zip(best[item], (bound, ids, rows))]
                        first = np.lexsort((joined[1], -joined[0]))[:k]
                        best[item] = tuple(x[first] for x in joined)
        n = [len(b[0]) for b in best]
        bound, ids, rows = (np.concatenate([b[c] for b in best] or [np.zeros(0, np.int64)]) for c in range(3))
        yield pa.record_batch({"item": pa.array(np.repeat(np.arange(len(best)), n), pa.int32()), "bound": pa.array(bound), "doc_id": pa.array(ids), "row": pa.array(rows)})

    return run


def _possible(query: Query, least: np.ndarray, last: np.ndarray):
    """All documents that may belong to an item's result: their bound is above least, or equal with an id up to last."""

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                rows, n_terms = (np.frombuffer(r[c], "<i8") for c in ("rows", "n_terms"))
                ids = np.array([2**63 - 1 if x is None else x for x in r["doc_ids"]])
                bounds = query.bounds(n_terms, r["height"], r["bits"])
                item, column = np.nonzero((bounds > least[:, None]) | ((bounds == least[:, None]) & (ids <= last[:, None])))
                yield pa.record_batch({"item": pa.array(item, pa.int32()), "row": pa.array(rows[column])})

    return run


def _exact(docs: DataFrame, query: Query, pairs: DataFrame) -> DataFrame:
    """Exact scores above 0 of pairs (item, row), from the whole texts: item, doc_id, row, score."""

    def run(batches):
        value = np.zeros(len(query.terms), np.int64)
        for batch in slices(batches):
            own, terms, often, total = _counted(batch["text"])
            at = np.minimum(np.searchsorted(query.terms, terms), max(len(query.terms) - 1, 0))
            some = query.terms[at] == terms
            own, at, often = own[some], at[some], often[some]
            edge, norm, found = np.searchsorted(own, np.arange(len(total) + 1)), query.norm(total), []
            for i, items in enumerate(batch["items"].to_pylist()):
                mine = slice(edge[i], edge[i + 1])
                value[at[mine]] = _factor(often[mine], norm[i]) * query.weights[at[mine]]
                found += [(item, i, int(value[query.items[item]].sum())) for item in items]
                value[at[mine]] = 0
            item, i, score = (np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            yield pa.record_batch({"item": pa.array(item, pa.int32()), "doc_id": batch["doc_id"].take(pa.array(i)), "row": batch["row"].take(pa.array(i)), "score": pa.array(score)})

    asked = stored(pairs.groupBy("row").agg(F.collect_set("item").alias("items")))
    scored = docs.join(light(asked), "row").select("row", "doc_id", "text", "items")
    return scored.mapInArrow(run, "item int, doc_id long, row long, score long").where("score > 0")


def _ranked(scores: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), F.asc_nulls_last("doc_id"), "row")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50, part: int = 1 << 21) -> DataFrame:
    """The k best documents for every item: item_id, rank (from 1), doc_id and score.

    docs has doc_id and text, items has item_id and text; other columns are ignored. Terms are runs of digits, letters
    and characters beyond ASCII; only A-Z count as a-z. An item scores a document by the sum, over its distinct
    terms, of a term's weight (the rarer, the higher) times a factor that grows with its occurrences and falls with
    the document's length. Equal scores rank by doc_id, a missing one last. Only scores above 0 count, so null and
    empty texts are never found and find nothing. Rows that repeat an item_id, or have none, are one item with the
    terms of all their texts; rows that repeat a doc_id are ranked each. Items are searched in parts of about ``part``
    characters.
    """
    spark, docs = docs.sparkSession, with_row_key(docs)
    blocks = index(docs)

    def sizes(batches):
        for batch in batches:
            n = [np.frombuffer(x, "<i8") for x in batch["n_terms"].to_pylist()]
            yield pa.record_batch({"docs": pa.array([len(x) for x in n], pa.int64()), "length": pa.array([int(x.sum()) for x in n], pa.int64())})

    n, length = blocks.select("n_terms").mapInArrow(sizes, "docs long, length long").agg(F.sum("docs"), F.sum("length")).first()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for p in range(parts if n else 0):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == p).where("text is not null").select("item_id", "text").collect()
        own: dict = {}
        for item, text in texts:
            own.setdefault(item, []).append(word_hashes(pa.array([text]), gaps=GAPS)[0])
        own = {item: np.unique(np.concatenate(x)) for item, x in own.items()}
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own.values()]))
        held = dict(blocks.select("words", "counts").mapInArrow(_document_counts(terms), "term int, n long").groupBy("term").agg(F.sum("n")).collect())
        if not held:
            continue
        known = np.array(sorted(held))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in known], np.int64)
        terms = terms[known]
        query = Query(terms, weights, [np.flatnonzero(np.isin(terms, x)) for x in own.values()], n, length)

        # More than k, so that k with high exact scores are among them.
        first = blocks.mapInArrow(_highest(query, 4 * k), "item int, bound long, doc_id long, row long")
        first = _exact(docs, query, stored(_ranked(first, "bound", 4 * k).select("item", "row")))
        least, last = np.ones(len(own), np.int64), np.full(len(own), 2**63 - 1)
        for r in _ranked(first, "score", k).where(F.col("rank") == k).collect():  # one row for each item
            least[r["item"]], last[r["item"]] = r["score"], 2**63 - 1 if r["doc_id"] is None else r["doc_id"]
        possible = blocks.mapInArrow(_possible(query, least, last), "item int, row long")
        best = _ranked(_exact(docs, query, possible), "score", k)
        names = spark.createDataFrame(list(enumerate(own)), "item int, item_id long")
        found = found.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found
