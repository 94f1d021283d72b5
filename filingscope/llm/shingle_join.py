"""All links between documents whose word shingles overlap enough, by T-occurrence search over inverted lists.

A document can only be linked with one that is in at least T of the inverted lists of its own shingles, where T
follows from its size. The join has three steps:

1. Postings are dealt by shingle, which gives every list's length. Documents with fewer than T shingles in lists of
   two or more have no link and leave. Of the rest, only the shortest n - T + 1 lists are needed to bring linked
   documents together; frequent passages are in long lists, so they bring nobody together.
2. Documents that meet in such lists form neighbourhoods, which hold every link. Neighbourhoods are dealt into cells
   of bounded size.
3. In a cell every document searches the others by DivideSkip: its short lists are merged and counted, its long ones
   are probed by binary search for the few documents that can still reach T, and the exact similarity decides.

Only components are wanted, so a search skips documents that are connected with the asking one already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import connected, shingle_sets
from .rows import light, mixed, slices, stored, with_row_key

#: Lists of more documents than this count as long.
LONG = 64
_PACKED = "part int, bucket int, nodes binary, many binary, hashes binary, levels binary"


def _pack(part: np.ndarray, bucket: np.ndarray, nodes: np.ndarray, hashes: np.ndarray, levels: np.ndarray):
    """Postings as few rows: one for each part and bucket, with each node once and its number of values.

    Entries of a node must be next to each other. Values come as arrays of equal length.
    """
    order = np.lexsort((bucket, part))
    part, bucket, nodes, hashes, levels = (x[order] for x in (part, bucket, nodes, hashes, levels))
    cell = np.ones(len(part), bool)
    cell[1:] = (part[1:] != part[:-1]) | (bucket[1:] != bucket[:-1])
    run = cell.copy()
    run[1:] |= nodes[1:] != nodes[:-1]
    runs, cells = np.flatnonzero(run), np.flatnonzero(cell)
    many = np.diff(np.append(runs, len(part))).astype("<u4")
    at, upto = np.searchsorted(runs, cells), np.searchsorted(runs, np.append(cells[1:], len(part)))
    owner, ends = nodes[runs].astype("<i8"), np.append(cells[1:], len(part))
    return pa.record_batch({
        "part": pa.array(part[cells], pa.int32()), "bucket": pa.array(bucket[cells], pa.int32()),
        "nodes": pa.array([owner[a:b].tobytes() for a, b in zip(at, upto)], pa.binary()),
        "many": pa.array([many[a:b].tobytes() for a, b in zip(at, upto)], pa.binary()),
        "hashes": pa.array([hashes[a:b].astype("<u4").tobytes() for a, b in zip(cells, ends)], pa.binary()),
        "levels": pa.array([levels[a:b].astype("u1").tobytes() for a, b in zip(cells, ends)], pa.binary()),
    })


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The postings of packed rows: bucket, node, hash and level of each."""
    read = lambda c, kind: np.frombuffer(b"".join(table[c].to_pylist()), kind)
    many, hashes = read("many", "<u4"), read("hashes", "<u4")
    sizes = [len(x) // 4 for x in table["hashes"].to_pylist()]
    return np.repeat(table["bucket"].to_numpy(), sizes), np.repeat(read("nodes", "<i8"), many), hashes, read("levels", "u1")


def _signed(width: int):
    """One row for each text: its number of shingles and a 128-bit hash of their set."""

    def run(batches):
        for batch in slices(batches):
            sets, at = shingle_sets(batch["text"], width)
            count, full = np.diff(at), np.append(sets, np.uint64(0))
            key = [np.where(count > 0, np.add.reduceat(mixed(full ^ np.uint64(s)), at[:-1]), 0) for s in (1, 0x5DEECE66D)]
            yield pa.record_batch({
                "row": batch["row"], "doc_id": batch["doc_id"], "n_shingles": pa.array(count, pa.int64()),
                "set_a": pa.array(key[0].view(np.int64)), "set_b": pa.array(key[1].view(np.int64)),
            })

    return run


def _postings(width: int, parts: int):
    """Every shingle of every text, dealt by the upper half of its hash; the lower half is kept."""

    def run(batches):
        for batch in slices(batches):
            sets, at = shingle_sets(batch["text"], width)
            if len(sets):
                bucket = ((sets >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                nodes = np.repeat(batch["row"].to_numpy(), np.diff(at))
                yield _pack(bucket, bucket, nodes, sets.astype(np.uint32), np.zeros(len(sets), np.uint8))

    return run


def _lengths(parts: int):
    """Postings in lists of two or more, with the length of the list on a scale of eighths of powers of two."""

    def run(table: pa.Table) -> pa.Table:
        bucket, nodes, hashes, _ = _unpack(table)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(hashes[order].astype(np.int64)) != 0))
        length = np.diff(np.append(first, len(hashes)))
        level = np.empty(len(hashes), np.uint8)
        level[order] = np.repeat(np.minimum(255, np.log2(length) * 8), length).astype(np.uint8)
        some = level > 0
        part = (mixed(nodes[some].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
        return pa.Table.from_batches([_pack(part, bucket[some], nodes[some], hashes[some], level[some])])

    return run


def _sizes(parts: int):
    """Documents with their number of shingles, packed like postings of the bucket -1."""

    def run(batches):
        for batch in batches:
            nodes, size = batch["row"].to_numpy(), batch["n_shingles"].to_numpy()
            part = (mixed(nodes.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
            yield _pack(part, np.full(len(nodes), -1, np.int32), nodes, size, np.zeros(len(nodes), np.uint8))

    return run


def _shortest(percent: int):
    """Documents that can have a link, with the postings in the shortest lists that linked ones must share."""

    def run(table: pa.Table) -> pa.Table:
        bucket, nodes, hashes, level = _unpack(table)
        head = bucket < 0
        known, place = np.unique(nodes[head], return_index=True)
        size = hashes[head][place].astype(np.int64)
        own = np.searchsorted(known, nodes[~head])
        bucket, hashes, level = bucket[~head], hashes[~head], level[~head]
        repeated = np.bincount(own, minlength=len(known))
        spare = repeated - -(-percent * size // 100)  # more than so many short lists cannot be missed
        keep = spare[own] >= 0
        own, bucket, hashes, level = own[keep], bucket[keep], hashes[keep], level[keep]
        order = np.lexsort((hashes, bucket, level, own))
        own, bucket, hashes = own[order], bucket[order], hashes[order]
        central = np.bincount(own, level[order], len(known)) / np.maximum(size, 1)
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        short = rank <= spare[own]
        own, key = own[short], (bucket[short].astype(np.int64) << 32) | hashes[short]
        some = np.flatnonzero((spare >= 0) & (repeated > 0))
        edges = np.searchsorted(own, np.append(some, len(known)))
        return pa.table({
            "row": pa.array(known[some]), "n_shingles": pa.array(size[some]), "central": pa.array(central[some]),
            "keys": pa.array([key[a:b].astype("<i8").tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        })

    return run


def _listed(batches):
    """The kept postings of each document, dealt by bucket."""
    for batch in batches:
        keys = batch["keys"].to_pylist()
        nodes = np.repeat(batch["row"].to_numpy(), [len(x) // 8 for x in keys])
        keys = np.frombuffer(b"".join(keys), "<i8")
        if len(keys):
            yield _pack((keys >> 32).astype(np.int32), (keys >> 32).astype(np.int32), nodes, keys & 0xFFFFFFFF, np.zeros(len(keys), np.uint8))


def _neighbours(table: pa.Table) -> pa.Table:
    """Every member of a list tied to the smallest one."""
    _, nodes, hashes, _ = _unpack(table)
    order = np.lexsort((nodes, hashes))
    nodes, hashes = nodes[order], hashes[order]
    first = np.append(True, hashes[1:] != hashes[:-1])
    ties = np.stack([nodes[np.flatnonzero(first)][np.cumsum(first) - 1], nodes], 1)
    ties = np.unique(ties[ties[:, 0] != ties[:, 1]], axis=0)
    return pa.table({"a": pa.array(ties[:, 0]), "b": pa.array(ties[:, 1])})


def divide_skip(sets: np.ndarray, at: np.ndarray, asks: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (asking set, found set) between sets in different groups, enough to connect all that belong together.

    Set i is sets[at[i]:at[i + 1]], without repeats; group holds a number for what is connected already.
    """
    size, links, group = np.diff(at), [], group.copy()
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(sets, kind="stable")
    first = np.flatnonzero(np.append(True, sets[order][1:] != sets[order][:-1])) if len(sets) else np.zeros(0, np.int64)
    length = np.diff(np.append(first, len(sets)))
    members, number = owner[order], np.repeat(np.arange(len(first)), length)
    list_of = np.empty(len(sets), np.int64)
    list_of[order] = number
    postings = number * len(size) + members  # in ascending order, for binary search
    for i in np.flatnonzero(asks):
        mine = list_of[at[i] : at[i + 1]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        least = -(-percent * size[i] // 100)
        skip = min(least - 1, int((length[mine] > LONG).sum()))
        short, long = mine[: len(mine) - skip], mine[len(mine) - skip :]
        short = short[length[short] > 1]
        if not len(short):
            continue
        n = length[short]
        merged = np.sort(members[np.repeat(first[short] - np.cumsum(n) + n, n) + np.arange(n.sum())], kind="stable")
        edge = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        found, count = merged[edge], np.diff(np.append(edge, len(merged)))
        able = (count >= least - skip) & (group[found] != group[i])
        found, count = found[able], count[able]
        # The best of each group first: one link connects its whole group, so that the others need no look.
        best = np.lexsort((-count, group[found]))
        best = best[np.unique(group[found][best], return_index=True)[1]]
        rest = np.setdiff1d(np.arange(len(found)), best)
        for some in (best, rest):
            some = some[group[found[some]] != group[i]]
            if not len(some):
                continue
            probe = long[:, None] * len(size) + found[some]
            hit = postings[np.minimum(np.searchsorted(postings, probe), len(postings) - 1)] == probe
            shared = count[some] + hit.sum(0)
            linked = found[some][100 * shared >= percent * (size[i] + size[found[some]] - shared)]
            joined, one = np.unique(group[linked], return_index=True)
            links += [(int(i), int(linked[k])) for k in one]
            group[np.isin(group, joined)] = group[i]
    return links


def _search(percent: int):
    def run(cell: pa.Table) -> pa.Table:
        row, part = cell["row"].to_numpy(), cell["part"].to_numpy()
        texts = cell["shingles"].to_pylist()
        at = np.append(0, np.cumsum([len(x) // 8 for x in texts])).astype(np.int64)
        found = divide_skip(np.frombuffer(b"".join(texts), "<u8"), at, cell["asks"].to_numpy(), part, percent)
        a, b = ([row[x[k]] for x in found] for k in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(docs: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within cells; cells has one row for each document: row, part and cells (area, i, j, asks)."""

    def run(batches):
        for batch in slices(batches):
            sets, at = shingle_sets(batch["text"], width)
            packed = [sets[a:b].astype("<u8").tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch({"row": batch["row"], "part": batch["part"], "cells": batch["cells"], "shingles": pa.array(packed, pa.binary())})

    kinds = "row long, part long, cells array<struct<area: long, i: int, j: int, asks: boolean>>, shingles binary"
    sets = docs.select("row", "text").join(light(cells), "row").select("row", "part", "cells", "text").mapInArrow(run, kinds)
    dealt = sets.select("row", "part", "shingles", F.explode("cells").alias("cell")).select("row", "part", "shingles", "cell.*")
    return dealt.groupBy("area", "i", "j").applyInArrow(_search(percent), "a long, b long")


def _cell(area, i, j, asks) -> F.Column:
    return F.struct(area.cast("long").alias("area"), i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(asks).alias("asks"))


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 1 << 19) -> DataFrame:
    """Connect all documents whose sets of word shingles have a Jaccard similarity of percent / 100 or more.

    docs has doc_id and text; other columns are ignored. Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links, itself included. A text of fewer words than a shingle has its whole word sequence
    as its only one; a document without words has an empty set and no link. Rows without doc_id, or with one that
    repeats, count as documents of their own and come back each; a component in which no row has a doc_id has a
    null component_id. A cell holds about ``block`` shingles.
    """
    docs = with_row_key(docs)
    signed = stored(docs.mapInArrow(_signed(width), "row long, doc_id long, n_shingles long, set_a long, set_b long"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("head")))
    heads = classes.select(F.col("head").alias("row"), "n_shingles")
    copies = signed.select("row").join(heads, "row", "left_anti")
    once = docs.join(light(copies), "row", "left_anti")

    parts = max(1, -(-(heads.agg(F.sum("n_shingles")).first()[0] or 0) // (1 << 21)))
    repeated = once.mapInArrow(_postings(width, parts), _PACKED).groupBy("part").applyInArrow(_lengths(parts), _PACKED)
    able = repeated.union(heads.mapInArrow(_sizes(parts), _PACKED)).groupBy("part")
    able = stored(able.applyInArrow(_shortest(percent), "row long, n_shingles long, central double, keys binary"))
    near = able.select("row", "keys").mapInArrow(_listed, _PACKED).groupBy("part").applyInArrow(_neighbours, "a long, b long")
    areas = stored(connected(near.distinct()).select(F.col("node").alias("row"), F.col("component").alias("area")))

    # Small neighbourhoods share cells. Large ones are cut into blocks, each with their most typical member.
    members = areas.join(able.drop("keys"), "row")
    sizes = members.groupBy("area").agg(F.sum("n_shingles").alias("size"), F.max_by("row", F.struct("central", "row")).alias("hub"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("size") / block))
    members = stored(members.join(sizes, "area"))
    cells = max(1, -(-(sizes.where("blocks = 1").agg(F.sum("size")).first()[0] or 0) // block))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: _cell(F.col("area"), i, F.lit(0), True))
    own = F.pmod(F.xxhash64("row"), F.col("blocks"))
    shared = F.array(_cell(F.pmod(F.xxhash64("area"), F.lit(cells)), F.lit(-1), F.lit(0), True))
    first = F.when(F.col("blocks") == 1, shared).when(F.col("row") == F.col("hub"), every).otherwise(F.array(_cell(F.col("area"), own, F.lit(0), True)))
    links = stored(_links(docs, members.select("row", F.col("row").alias("part"), first.alias("cells")), width, percent))

    # What is still apart in a large neighbourhood: members outside its main group search all blocks.
    groups = connected(links).toDF("row", "part")
    large = members.where("blocks > 1").select("row", "area", "n_shingles", "blocks").join(groups, "row", "left")
    large = stored(large.withColumn("part", F.coalesce("part", "row")))
    per = large.groupBy("area", "part").agg(F.sum("n_shingles").alias("size"))
    per = per.groupBy("area").agg(F.max_by("part", F.struct("size", "part")).alias("main"), (F.sum("size") - F.max("size")).alias("outside"))
    large = large.join(per.where("outside > 0").withColumn("down", F.ceil(F.col("outside") / block)), "area")
    row, column = F.pmod(F.xxhash64("row", F.lit(1)), F.col("down")), F.pmod(F.xxhash64("row"), F.col("blocks"))
    answers = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: _cell(F.col("area"), i, column, False))
    asked = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: _cell(F.col("area"), row, j, True))
    second = F.when(F.col("part") == F.col("main"), answers).otherwise(
        F.concat(F.filter(answers, lambda c: c["i"] != row), asked))
    more = _links(docs, large.select("row", "part", second.alias("cells")), width, percent)
    groups = connected(links.union(more)).toDF("head", "component")

    found = classes.join(groups, "head", "left").select(*same, F.coalesce("component", "head").alias("component"))
    found = signed.join(found, same, "left").withColumn("component", F.coalesce("component", "row"))
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component").select("doc_id", "n_shingles", "component_id")
