"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks and union-find groups.

Two documents are linked if the Jaccard similarity of their sets of word shingles reaches a threshold; a
component holds all documents that links connect. Texts with the same set collapse into a class first, so
copies cost nothing later. Signatures of the classes are cut into bands; classes that share a band meet in
a bucket. Small buckets are compared completely. In a large one all members are first compared with its hub,
the member that meets most others, which joins nearly all that belong together; members outside the bucket's
largest group then meet all members, in blocks of bounded size. Every link is confirmed on full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import mixed, release_memory, slices, stored, word_hashes


def shingle_sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted within a row, and each row's first one (one more at the end).

    A row with fewer words than the width has its whole word sequence as its only shingle; without words, none.
    """
    words, at, _ = word_hashes(text)
    count = np.diff(at)
    own = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) - at[:-1][own]
    hashed = np.zeros(len(words), np.uint64)
    for k in range(width):
        ahead = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])
        inside = place + k < count[own]
        hashed = np.where(inside, mixed(hashed * np.uint64(31) + ahead + np.uint64(k)), hashed)
    keep = (place + width <= count[own]) | (place == 0)
    own, hashed = own[keep], hashed[keep]
    order = np.lexsort((hashed, own))
    own, hashed = own[order], hashed[order]
    first = np.ones(len(own), bool)
    first[1:] = (own[1:] != own[:-1]) | (hashed[1:] != hashed[:-1])
    return hashed[first], np.searchsorted(own[first], np.arange(len(count) + 1))


def super_min_hash(sets: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of size ranks for each set (as 32-bit hashes of the ranks).

    Every element visits the positions in an order of its own, shuffled step by step; at step j it offers a
    rank in [j, j + 1). A set is complete as soon as every position holds a rank below the next step, so large
    sets stop after one or two steps.
    """
    rows = len(at) - 1
    ranks = np.full((rows, size), np.inf)
    own = np.repeat(np.arange(rows), np.diff(at))
    order = np.broadcast_to(np.arange(size, dtype=np.uint16), (len(sets), size)).copy()
    element, line = sets, np.arange(len(sets))
    for j in range(size):
        if not len(element):
            break
        draw = mixed(element + np.uint64(0x9E3779B97F4A7C15 * (j + 1) % 2**64))
        k = j + (draw % np.uint64(size - j)).astype(np.int64)
        slot = order[line, k].copy()
        order[line, k] = order[line, j]
        order[line, j] = slot
        rank = j + (mixed(draw) >> np.uint64(12)).astype(np.float64) / 2.0**52
        np.minimum.at(ranks.reshape(-1), own * size + slot, rank)
        going = ranks.max(1)[own] > j + 1
        element, own, line = element[going], own[going], line[going]
    return (mixed(ranks.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _signed(width: int, bands: int, rows: int):
    """One row for each document: shingle count, a 128-bit hash of the set, the signature and its band keys."""

    def run(batches):
        for batch in slices(batches, 1 << 20):
            sets, at = shingle_sets(batch["text"], width)
            count = np.diff(at)
            ranks = super_min_hash(sets, at, bands * rows)
            full = np.concatenate([sets, [np.uint64(0)]])
            key = [np.where(count > 0, np.add.reduceat(mixed(full ^ np.uint64(s)), at[:-1]), 0) for s in (1, 0x5DEECE66D)]
            keys = np.zeros((len(count), bands), np.uint64)
            for k in range(rows):
                keys = mixed(keys * np.uint64(31) + ranks[:, k::rows])
            keys = mixed(keys + np.arange(bands, dtype=np.uint64))
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(count, pa.int64()),
                "set_a": pa.array(key[0].view(np.int64)),
                "set_b": pa.array(key[1].view(np.int64)),
                "signature": pa.array([x.tobytes() for x in ranks], pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64)),
            })

    return run


def _agreement(batches):
    """Pairs with the share of signature positions on which both sides agree."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32) for c in ("sig_a", "sig_b"))
        share = (a == b).reshape(batch.num_rows, -1).mean(1) if batch.num_rows else np.zeros(0)
        yield pa.record_batch({"a": batch["a"], "b": batch["b"], "agree": pa.array(share, pa.float64())})


def _full_sets(width: int):
    def run(batches):
        for batch in slices(batches, 1 << 20):
            sets, at = shingle_sets(batch["text"], width)
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": pa.ListArray.from_arrays(at.astype(np.int32), sets.view(np.int64))})

    return run


def _crossing(percent: int):
    """Links between the asking members of a cell and all others in different groups; one for each two groups."""

    def run(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        ids, group, size = (cell[c].to_numpy() for c in ("doc_id", "part", "n_shingles"))
        group, a, b = group.copy(), [], []
        flat = pa.concat_arrays(cell["shingles"].chunks).flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(size)])
        others = np.repeat(~asks, size)
        order = np.argsort(flat[others], kind="stable")
        known, owner = flat[others][order], np.repeat(np.arange(len(ids)), size)[others][order]
        for i in np.flatnonzero(asks):
            own = flat[at[i] : at[i + 1]]
            low = np.searchsorted(known, own, "left")
            n = np.searchsorted(known, own, "right") - low
            found = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            shared = np.bincount(found, minlength=len(ids))
            linked = (shared > 0) & (100 * shared >= percent * (size[i] + size - shared)) & (group != group[i])
            groups, first = np.unique(group[linked], return_index=True)
            if len(groups):
                b.extend(ids[linked][first])
                a.extend([ids[i]] * len(groups))
                group[np.isin(group, groups)] = group[i]
        release_memory()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def links_across(members: DataFrame, groups: DataFrame, docs: DataFrame, width: int, percent: int, block: int = 1 << 18) -> DataFrame:
    """Links (a, b) between members of one bucket that are in different groups so far.

    members has band, doc_id and n_shingles. Of two such members at least one is outside the bucket's largest
    group. These ask all members: both sides are dealt into blocks of about ``block`` shingles, and each cell of
    two blocks is one task's work.
    """
    members = members.join(groups.toDF("doc_id", "part"), "doc_id", "left")
    members = members.select("band", "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("part"))
    parts = members.groupBy("band", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    most = F.struct("n", "part")
    split = parts.groupBy("band").agg(
        F.max_by("part", most).alias("main"), F.sum("size").alias("size"),
        (F.sum("size") - F.max_by("size", most)).alias("outside"), F.count("*").alias("parts"),
    ).where("parts > 1")
    members = stored(members.join(split, "band"))
    texts = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.mapInArrow(_full_sets(width), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    down, across = (F.ceil(F.col(c) / block).cast("int") for c in ("outside", "size"))
    mine = lambda blocks: F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    cell = lambda i, j, asks: F.struct(i.alias("i"), j.alias("j"), F.lit(asks).alias("asks"))
    answers = F.transform(F.sequence(F.lit(0), down - 1), lambda i: cell(i, mine(across), False))
    asked = F.transform(F.sequence(F.lit(0), across - 1), lambda j: cell(mine(down), j, True))
    cells = F.when(F.col("part") == F.col("main"), answers).otherwise(F.concat(answers, asked))
    dealt = members.select("band", "doc_id", "part", F.explode(cells).alias("cell")).join(sets, "doc_id")
    dealt = dealt.select("band", "cell.*", "doc_id", "part", F.size("shingles").cast("long").alias("n_shingles"), "shingles")
    return dealt.groupBy("band", "i", "j").applyInArrow(_crossing(percent), "a long, b long")


def _forest(batches):
    """Union-find over the links of one task: each node with the smallest node it is connected to here."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = [x for x in parent if root(x) != x]
    yield pa.record_batch({"a": pa.array(nodes, pa.int64()), "b": pa.array([root(x) for x in nodes], pa.int64())})


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with links: the smallest node reachable over links (a, b).

    Union-find shrinks each task's links to a forest; then all neighbours of a node are tied to the smallest of
    them, over and over, until every node is tied to its component's smallest node alone.
    """
    edges = stored(links.select("a", "b").mapInArrow(_forest, "a long, b long"))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # Large star: larger neighbours move to the smallest one. Small star: so do the node and its smaller neighbours.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = stored(small.where("a > b").distinct())
        ties = new.groupBy("a").agg(F.count("*").alias("n"))
        loose = new.select(F.col("b").alias("a")).distinct().join(ties, "a", "left_semi").limit(1).count()
        edges = new
        if not loose and not ties.where("n > 1").limit(1).count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 16, rows: int = 4, small: int = 16
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    docs has doc_id and text; other columns are ignored. Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (doc_id is component_id). A document without words
    is linked with nothing. A row without doc_id joins its copies' class; if the whole class has none, its
    component_id is null and it is kept. Rows that repeat a doc_id all come back. Buckets of up to ``small``
    classes compare all pairs at once; larger ones start from one hub and then compare what is still apart.
    """
    docs = docs.select("doc_id", "text")
    kinds = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"
    signed = stored(docs.mapInArrow(_signed(width, bands, rows), kinds))
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("head"))
    heads = signed.join(classes.where("head is not null").select(F.col("head").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    heads = heads.dropDuplicates(["doc_id", *same])

    met = heads.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    crowd = met.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = stored(met.join(crowd, "band"))
    central = met.groupBy("doc_id").agg(F.sum("crowd").alias("central"))
    met = met.join(central, "doc_id")
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("central"), "doc_id"))
    hub = met.withColumn("place", rank).where((F.col("place") == 1) | (F.col("crowd") <= small))
    hub = hub.select("band", "place", F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"))
    near = (100 * F.least("n_shingles", "size_b") >= percent * F.greatest("n_shingles", "size_b")) & (F.col("doc_id") != F.col("b"))
    pairs = met.join(hub, "band").where(near).groupBy(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))
    pairs = pairs.agg(F.min("place").alias("place"))
    signature = heads.select("doc_id", "signature")
    pairs = stored(pairs)
    agree = (
        pairs.join(signature.toDF("a", "sig_a"), "a").join(signature.toDF("b", "sig_b"), "b")
        .select("a", "b", "sig_a", "sig_b").mapInArrow(_agreement, "a long, b long, agree double")
    )
    # Five standard errors below the threshold: a linked pair falls short of it once in millions.
    t = percent / 100
    floor = t - 5 * (t * (1 - t) / (bands * rows)) ** 0.5
    pairs = stored(pairs.join(agree.where(F.col("agree") >= floor), ["a", "b"]))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets(width), "doc_id long, shingles array<long>"))
    sets = sets.dropDuplicates(["doc_id"])

    def confirmed(some: DataFrame) -> DataFrame:
        both = some.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        both = both.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        return both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")

    # Most members are linked with their bucket's hub; only what is still apart is compared further.
    links = stored(confirmed(pairs.where("place = 1")))
    groups = stored(connected(links))
    a, b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    apart = pairs.where("place > 1").join(a, "a", "left").join(b, "b", "left")
    apart = apart.where("coalesce(group_a, a) <> coalesce(group_b, b)")
    large = met.where(F.col("crowd") > small).select("band", "doc_id", "n_shingles")
    links = links.union(confirmed(apart)).union(links_across(large, groups, docs, width, percent))
    groups = connected(links)

    named = classes.join(groups.withColumnRenamed("node", "head"), "head", "left")
    named = named.select(*same, F.coalesce("component", "head").alias("component"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    out = signed.select("doc_id", *same).join(named, same, "left").withColumn("component_id", alone)
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
