"""Helpers shared by the document jobs: row splits, checkpoints and hashed words.

A document's words are the runs between ASCII white space. The numpy helpers
work on whole Arrow batches: every word becomes one 64-bit hash, computed from
prefix sums over the batch's bytes, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import checkpoint_dir

#: White space between words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"
_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_libc = ctypes.CDLL(None)


def in_fold(modulus: int, remainder: int, key: str = "doc_id") -> Column:
    """True for rows whose CRC-32 of the key, as text, leaves this remainder; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder that spark.checkpoint.dir names."""
    if checkpoint_dir(df.sparkSession) is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir."""
    folder = checkpoint_dir(spark)
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder


def light(df: DataFrame, most: int = 1 << 20) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most this many; else joins shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def with_row_key(docs: DataFrame, *keep: str) -> DataFrame:
    """row, doc_id, text and the columns to keep, where row tells all rows apart.

    It is doc_id, unless one is missing or repeats; then rows are numbered and stored, so that they keep their numbers.
    """
    n, known = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n == known:
        return docs.select(F.col("doc_id").alias("row"), "doc_id", "text", *keep)
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", *keep))


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder of files that the calling job wrote itself in this run and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with all bits well mixed (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base, or of its inverse, modulo 2**64."""
    if len(_powers[way]) < n:
        base = np.uint64(_BASE if way == "up" else pow(_BASE, -1, 1 << 64))
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def release_memory() -> None:
    """Give free memory back to the system. Python workers live on between tasks and would keep it from others."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):  # numpy's arrays, where the C library can do it
        _libc.malloc_trim(0)


def slices(batches, size: int = 1 << 23, column: str = "text"):
    """Record batches cut so that each holds about this many bytes of this column at most, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, upto - at)
            at = upto
        release_memory()


def word_hashes(text: pa.Array, lower: bool = True, gaps: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a string column, each row's first word (one more at the end), two last bytes.

    Null and empty texts have no words. A-Z count as a-z if lower is set. gaps says which bytes separate words, the
    blank among them.
    """
    rows = text.to_pylist()
    rows = [b"" if x is None else x.encode("utf-8", "replace") for x in rows]
    raw = b" ".join([*rows, b""])
    data = np.frombuffer(raw.translate(_LOWER) if lower else raw, np.uint8)
    edges = np.concatenate([[0], np.cumsum([len(x) + 1 for x in rows])]).astype(np.int64)
    gap = np.concatenate([[True], gaps[data], [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # in blocks, so that a very long text needs no more memory
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), "right")))
        base = starts[at]
        part = data[base : ends[upto - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part * _power("up", len(part)), dtype=np.uint64)])
        a, b = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = mixed((sums[b] - sums[a]) * _power("down", len(part))[a])
        at = upto
    tails = data[ends - 1].astype(np.uint16) + np.uint16(256) * data[np.maximum(ends - 2, starts)] if len(ends) else np.zeros(0, np.uint16)
    return out, np.searchsorted(starts, edges), tails
