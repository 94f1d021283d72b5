"""Write documents as token shards in the order in which training reads them.

A keyed Feistel permutation with cycle-walking deals the documents into groups. Each group's tokens are joined, cut
into sequences of one length and numbered in a range of the group's own. The same permutation gives every number its
place among all, so the order is random but needs no state and no count beforehand. Ranges of places become shards, and
the sequences that exist are numbered through all shards. A shard is a plain file of fixed-stride records: a reader finds any sequence by
multiplication, reads on from there, and can stop and resume anywhere.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import mixed, release_memory, shared_folder, slices, stored

#: How the byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space is cut into runs of this length at most before it is split.
_LONG_GAP = re.compile(r"\s{100000}")
#: Each group numbers its sequences in a range of this size.
_MOST = 1 << 32
_encodings: dict = {}


def permuted(number: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 to size - 1: a Feistel network whose results outside the range walk on."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mixed(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64))
    out = number.astype(np.uint64)
    out, walking = out.copy(), np.arange(len(number))
    while len(walking):
        a, b = out[walking] >> shift, out[walking] & low
        for k in keys:
            a, b = b, a ^ (mixed(b + k) & low)
        out[walking] = (a << shift) | b
        walking = walking[out[walking] >= np.uint64(size)]
    return out


def _encoding(ranks: bytes):
    """The tokenizer of a rank file, built once in each Python worker."""
    import tiktoken

    name = str(zlib.crc32(ranks))
    if name not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return _encodings[name]


def _pieces(text: str):
    """The text, cut where white space runs on for very long, which would overflow the splitting pattern."""
    at = 0
    for run in _LONG_GAP.finditer(text):
        yield text[at : run.end()]
        at = run.end()
    yield text[at:]


def _write(folder: str, shard: int, records):
    """Write one shard from records (bytes) and give each one's CRC-32."""
    store, path = fs.FileSystem.from_uri(folder)
    draft, name = f"{path}/{uuid.uuid4().hex}.part", f"{path}/shard-{shard:06d}.bin"
    found = []
    with store.open_output_stream(draft) as out:
        for record in records:
            out.write(record)
            found.append(zlib.crc32(record))
    if store.get_file_info(name).type == fs.FileType.NotFound:
        store.move(draft, name)
    else:  # an earlier attempt of this task has written the same bytes
        store.delete_file(draft)
    return found


def _packed(tokens: np.ndarray) -> bytes:
    """Tokens compressed for a shuffle."""
    return pa.Codec("zstd", 6).compress(tokens.tobytes(), asbytes=True)


def _unpacked(data: bytes, n: int, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(dtype).itemsize, "zstd", asbytes=True), dtype)


def _copies_last(rows, most: int = 1 << 25):
    """Rows (doc_id, tokens) in order, but a row that equals the one before it waits for the end, or till ``most`` bytes wait."""
    before, waiting, size = None, [], 0
    for row in rows:
        if row == before:
            waiting.append(row)
            size += len(row[2])
            if size > most:
                yield from waiting
                waiting, size = [], 0
        else:
            yield row
        before = row
    yield from waiting


def _sequences(rows, length: int, dtype: str, end: int):
    """Cut the joined tokens of rows (doc_id, number of tokens, packed tokens) into sequences: doc_ids, n_tokens, tokens."""
    record, fill, ids = np.full(length, end, dtype), 0, []
    for doc, n, data in rows:
        tokens, at = _unpacked(data, n, dtype), 0
        while at < n:
            some = min(length - fill, n - at)
            record[fill : fill + some] = tokens[at : at + some]
            ids.append(doc)
            fill, at = fill + some, at + some
            if fill == length:
                yield ids, fill, record
                fill, ids = 0, []
    if fill:
        record[fill:] = end
        yield ids, fill, record


def _in_groups(batches, *columns: str):
    """The rows of batches as (first column, iterator of the others), for runs of equal first columns."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    for key, some in itertools.groupby(rows, key=lambda r: r[0]):
        yield key, (r[1:] for r in some)


def write_shards(
    docs: DataFrame, key: int, tokenizer: str | None = None, folder: str | None = None, length: int = 2048, shard_docs: int = 10_000,
) -> DataFrame:
    """Write all documents as shards below a new folder and return one row for each sequence.

    docs has doc_id and text; other columns are not read. tokenizer is a rank file, by default byte_bpe_50k.tiktoken
    in TOKENIZER_DIR; the id after its last rank ends every document and fills the last sequence of a group. folder
    is where the new folder goes, by default spark.checkpoint.dir. A shard holds sequences of about ``shard_docs``
    documents.

    Columns: slot (number of the sequence in training order), shard, file, byte_offset, n_bytes, n_tokens (without
    filling), doc_ids (in order), crc32 of the bytes and origin. A document that is longer than what is left of its
    sequence goes on in the one with the next origin. A null or empty text is its end token alone. Rows that repeat a
    doc_id are written each time, and equal ones are kept apart; rows without one are placed by their text. The order
    depends on the key and the documents, not on how the table is stored.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    end = len(ranks.splitlines())
    dtype = "<u2" if end < 1 << 16 else "<u4"
    target = f"{(folder or shared_folder(docs.sparkSession)).rstrip('/')}/shards-{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(target)
    store.create_dir(path, recursive=True)
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, size = low or 0, (high or 0) - (low or 0) + 1
    shards = max(1, -(-rows // shard_docs))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def dealt(place: np.ndarray, among: int) -> pa.Array:
        return pa.array(np.minimum((place / among * shards).astype(np.int32), shards - 1))

    def encode(batches):
        encoding = _encoding(shared.value)
        for batch in slices(batches, 1 << 20):
            number, tokens = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                number.append(zlib.crc32(text.encode("utf-8", "replace")) % size if doc is None else doc - low)
                parts = [np.array(encoding.encode_ordinary(x), dtype) for x in _pieces(text)]
                tokens.append(np.concatenate([*parts, np.array([end], dtype)]))
            place = permuted(np.array(number, np.uint64), size, key)
            yield pa.record_batch({
                "part": dealt(place, size), "place": pa.array(place.astype(np.int64)), "doc_id": batch["doc_id"],
                "n": pa.array([len(x) for x in tokens], pa.int32()), "tokens": pa.array([_packed(x) for x in tokens], pa.binary()),
            })

    def cut(batches):
        """Each group's sequences, numbered in a range of the group's own, whose permutation gives their places."""
        for part, rows in _in_groups(batches, "part", "doc_id", "n", "tokens"):
            found = enumerate(_sequences(_copies_last(rows), length, dtype, end), part * _MOST)
            while some := [(i, ids, n, record.copy()) for i, (ids, n, record) in itertools.islice(found, 2048)]:
                origin, ids, n, data = zip(*some)
                place = permuted(np.array(origin, np.uint64), shards * _MOST, key + 1)
                shard = dealt(place, shards * _MOST).to_numpy()
                for k in np.unique(shard):  # what goes to one shard is compressed together
                    own = np.flatnonzero(shard == k)
                    yield pa.record_batch({
                        "shard": pa.array([k], pa.int32()), "place": pa.array([place[own].astype(np.int64)], pa.list_(pa.int64())),
                        "origin": pa.array([[origin[i] for i in own]], pa.list_(pa.int64())), "n_tokens": pa.array([[n[i] for i in own]], pa.list_(pa.int32())),
                        "doc_ids": pa.array([[ids[i] for i in own]], pa.list_(pa.list_(pa.int64()))),
                        "tokens": pa.array([_packed(np.concatenate([data[i] for i in own]))], pa.binary()),
                    })

    def write(batches):
        """Each shard's sequences, put in order in memory; the permutation keeps shards alike in size."""
        for shard, rows in _in_groups(batches, "shard", "place", "origin", "n_tokens", "doc_ids", "tokens"):
            place, origin, n, ids, records = [], [], [], [], []
            for *some, data in rows:
                for column, values in zip((place, origin, n, ids), some):
                    column.extend(values)
                records.append(_unpacked(data, len(some[0]) * length, dtype))
            records, order = np.concatenate(records).reshape(-1, length), np.argsort(place)
            crc = _write(target, shard, (records[i].tobytes() for i in order))
            yield pa.record_batch({
                "shard": pa.array([shard] * len(crc), pa.int32()), "position": pa.array(range(len(crc)), pa.int64()),
                "origin": pa.array([origin[i] for i in order], pa.int64()), "n_tokens": pa.array([n[i] for i in order], pa.int32()),
                "doc_ids": pa.array([ids[i] for i in order], pa.list_(pa.int64())), "crc32": pa.array(crc, pa.int64()),
            })
        release_memory()

    encoded = docs.select("doc_id", "text").mapInArrow(encode, "part int, place long, doc_id long, n int, tokens binary")
    grouped = encoded.repartitionById(shards, "part").sortWithinPartitions("part", "place", "doc_id", "tokens")
    sequences = grouped.mapInArrow(
        cut, "shard int, place array<long>, origin array<long>, n_tokens array<int>, doc_ids array<array<long>>, tokens binary")
    ordered = sequences.repartitionById(shards, "shard").sortWithinPartitions("shard")
    written = stored(ordered.mapInArrow(write, "shard int, position long, origin long, n_tokens int, doc_ids array<long>, crc32 long"))
    counts = written.groupBy("shard").agg(F.count("*").alias("n"))  # one row for each file
    first = counts.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))
    stride = length * np.dtype(dtype).itemsize
    return written.join(first, "shard").select(
        (F.col("first") + F.col("position")).alias("slot"), "shard", F.format_string(f"{target}/shard-%06d.bin", "shard").alias("file"),
        (F.col("position") * stride).alias("byte_offset"), F.lit(stride).alias("n_bytes"), "n_tokens", "doc_ids", "crc32", "origin")


def read_sequences(file: str, position: int = 0, count: int | None = None, length: int = 2048, dtype: str = "<u2") -> np.ndarray:
    """Sequences of one shard from a position on, one row of token ids each."""
    store, path = fs.FileSystem.from_uri(file)
    stride = length * np.dtype(dtype).itemsize
    with store.open_input_file(path) as source:
        source.seek(position * stride)
        data = source.read() if count is None else source.read(count * stride)
    return np.frombuffer(data, dtype).reshape(-1, length)
