"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers of test sets are normalised to lower-case words and cut into windows of consecutive words.
One automaton over all windows reads every document once, whatever the number of test items.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import slices

#: Lower-case letters, digits and everything beyond ASCII belong to words; capitals count as small letters.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Each task holds the automaton, so test sets beyond this many characters are refused.
MOST_CHARACTERS = 200_000_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


def windows(items: list[tuple], width: int) -> dict[str, tuple[int, set[str]]]:
    """Each window, as text between blanks, with its number of words and the items that hold it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            some = words[k : k + width]
            found.setdefault(f" {b' '.join(some).decode('latin-1')} ", (len(some), set()))[1].add("" if item is None else str(item))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Words of each whole document that lie inside benchmark windows.

    docs has doc_id and text, benchmark has item_id and text; other columns are not read. An item of fewer words
    than the width is one window; without words it has none. Returns doc_id, n_words, n_hit (words inside any
    occurrence), n_items and items_sha256 (of the items found, sorted as text and joined by commas; a null item_id
    counts as ''), contaminated (a twentieth of the words or more are hit) and spans (start and end, in
    characters, of the hit stretches of the original text).
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters; check it in parts of up to {MOST_CHARACTERS}")
    table = windows([tuple(r) for r in benchmark.select("item_id", "text").collect()], width)
    shared = docs.sparkSession.sparkContext.broadcast([(k, n, sorted(v)) for k, (n, v) in table.items()])

    def run(batches):
        trie = ahocorasick.Automaton()
        for key, n, items in shared.value:
            trie.add_word(key, (n, items))
        if len(trie):
            trie.make_automaton()
        for batch in slices(batches):
            rows = [_scan(x, trie) for x in batch["text"].to_pylist()]
            columns = list(zip(*rows))
            yield pa.record_batch([batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, kinds)]], names=names)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), span]
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans array<struct<start: long, end: long>>")


def _scan(text: str | None, trie: ahocorasick.Automaton) -> tuple:
    words = _words(text)
    hits, items, blanks = None, set(), None
    if words and len(trie):
        line = f" {b' '.join(words).decode('latin-1')} "
        for end, (n, found) in trie.iter(line):
            if hits is None:
                hits = np.zeros(len(words) + 1, np.int64)
                blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            last = int(np.searchsorted(blanks, end))
            hits[last - n] += 1
            hits[last] -= 1
            items.update(found)
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    if hits is None:
        return len(words), 0, 0, digest, False, []
    hit = np.cumsum(hits[:-1]) > 0
    n = int(hit.sum())
    return len(words), n, len(items), digest, 20 * n >= len(words), _spans(text, hit)


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character offsets of runs of hit words in the original text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    gap = np.concatenate([[True], np.frombuffer(raw.tobytes().translate(_WORDS), np.uint8) == 32, [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    character = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return [{"start": int(character[starts[a]]), "end": int(character[ends[b - 1]])} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]
