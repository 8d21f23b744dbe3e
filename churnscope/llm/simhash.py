"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees."""

from __future__ import annotations

from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.staging import stored, text_blocks

BITS = 64
HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if more than half of the word shingles' hashes have it.

    Words are runs of non-blank characters, A to Z lower-cased; a text with
    fewer words than a shingle is one shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, ends = [0, *ends[:-1]], ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 65536):
        part = hashes[k:k + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text column as a long (the unsigned value's bits)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [simhash(t, shingle) for block in text_blocks(texts) for t in block]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return of(text)


class BKTree:
    """Fingerprints by Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (d := (node[0] ^ value).bit_count()) and d in node[1]:
            node = node[1][d]
        if d:
            node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        """Stored fingerprints at most ``radius`` bits away, by the triangle inequality."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            at, children = todo.pop()
            d = (at ^ value).bit_count()
            if d <= radius:
                found.append(at)
            if children:
                todo += [child for k, child in children.items() if d - radius <= k <= d + radius]
        return found


def link_shard(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a shard that reach each other: one per fingerprint at most."""
    tree, parent = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for v in values:
        for near in tree.within(v, radius):
            parent[top(near)] = top(v)
        tree.add(v)
    return [(v, top(v)) for v in values if top(v) != v]


def shard_masks(fingerprints: int, radius: int, shard_size: int = 32) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree on all bits of at least one.

    The bits are cut into radius + n blocks; at least n of them must agree, and
    a mask covers n blocks. More fingerprints get wider masks, so that shards
    of unrelated fingerprints stay near ``shard_size``; every choice is exact.
    """
    agree = 1
    while fingerprints > shard_size * 2 ** (BITS * agree / (radius + agree)):
        agree += 1
    edges = [round(BITS * k / (radius + agree)) for k in range(radius + agree + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(distinct: DataFrame, radius: int, tree_size: int = 2000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within ``radius`` bits of each other, directly or in steps.

    Fingerprints that agree on a mask's bits form a shard, and each shard gets
    its own tree. A shard above ``tree_size`` is cut into parts, and every pair
    of parts gets a tree, so no task holds a large shard and no link is lost.
    """
    masks = shard_masks(distinct.count(), radius)
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "bits"))
    shard = keyed.withColumn("many", F.count("*").over(Window.partitionBy("mask", "bits"))).where("many > 1")
    parts = F.ceil(F.col("many") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.least(own, j) * parts + F.greatest(own, j))
    dealt = shard.select("mask", "bits", F.explode(pairs).alias("part"), "fp")

    def link(batches):
        def members():
            for batch in batches:
                yield from zip(zip(*(batch.column(k).to_pylist() for k in range(3))), batch.column(3).to_numpy().view(np.uint64).tolist())

        found: list[tuple[int, int]] = []
        for _, rows in groupby(members(), key=itemgetter(0)):
            found += link_shard([fp for _, fp in rows], radius)
            if len(found) > 50_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    def as_batch(found):
        links = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    by = ["mask", "bits", "part"]
    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group the documents whose fingerprints reach each other in steps of at most ``radius`` bits.

    Returns one row per document: ``doc_id``, ``fp`` (fingerprint as a long),
    ``group`` (a key of the group, never null) and ``component_id`` (the
    group's smallest doc_id; null if it has none). Texts that are null, empty
    or blank have fingerprint 0 and are linked like any other. Repeated rows
    and repeated ids each keep their row. Other columns are ignored.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    return _grouped(prints, radius)


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fp"), radius))
    groups = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(least, "group").select("fp", "group", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Of several rows with that id one stays, and so it does where all ids of a
    group are null. All columns of ``docs`` are kept as they are.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              fingerprint(F.col("text"), shingle).alias("fp")), "documents")
    prints = rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "fp", "row")
    first = (_grouped(prints, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("group").agg(F.min("row").alias("row")))
    return rows.join(first, "row", "left_semi").select("doc.*")
