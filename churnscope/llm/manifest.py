"""A Merkle tree over a dataset: one root that changes with any document, and a short proof for each of them.

Documents are leaves. Every source has a tree of its own, whose roots are the
leaves of a last tree. Nodes are labelled with the interval of leaf ranks that
they cover, so no tree is ever walked: an ancestor is a node whose interval
contains a leaf, and siblings are what an ancestor's parent covers besides it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.staging import stored

RUN = 3  # nodes that share a parent
BAND = 3  # levels that are joined at once: a join key then holds up to 27 nodes and their ancestors below the next band
NO_STEPS = "cast(array() as array<struct<left: string, right: string>>)"


def joined_digest(parts: Column) -> Column:
    """SHA-256, in lower-case hexadecimal, of texts put one after another."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(text: Column, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars")) -> Column:
    """Digest of a document: its fields and ``text``, each as length in bytes, colon and value, or ``-`` if null."""
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (*[F.col(f).cast("string") for f in fields], text)]
    return joined_digest(F.array(*written))


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``low``, each row's rank (from 0) in its ``tree``, and ``size``, the tree's rows.

    Rows are dealt to tasks by ranges of tree and order, so a large tree is
    sorted by many tasks; what earlier tasks hold of it is added to the ranks.
    """
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "leaves").withColumn("block", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "block").agg(F.min("place").alias("first"), F.count("*").alias("many"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("many").over(tree.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "block", (earlier - F.col("first")).alias("shift"), F.sum("many").over(tree).alias("size"))
    return placed.join(parts, ["tree", "block"]).withColumn("low", F.col("place") + F.col("shift")).drop("place", "block", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes, level by level: ``tree``, ``size``, the ranks ``low`` to ``high`` (exclusive) that they cover and their ``digest``."""
    level = leaves.select("tree", "size", "low", (F.col("low") + 1).alias("high"), "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [level], 1
    while width < largest:
        children = F.array_sort(F.collect_list(F.struct("low", "digest")))
        level = stored(level.where(F.col("size") > width).groupBy("tree", "size", F.floor(F.col("low") / (RUN * width)).alias("node"))
                       .agg(F.min("low").alias("low"), F.max("high").alias("high"), joined_digest(children["digest"]).alias("digest")).drop("node"), "nodes")
        levels.append(level)
        width *= RUN
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree``, its ``size`` and its root's digest as ``root``."""
    return reduce(DataFrame.union, levels).where("low = 0 and high = size").select("tree", "size", F.col("digest").alias("root"))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``low`` and ``steps`` of every leaf, with the columns of ``above`` (one row for each tree, ``steps`` that follow its root).

    A step has the siblings' digests on the left and on the right, joined.
    """
    carried = [c for c in above.columns if c not in ("tree", "size", "steps")]
    bands = range(0, max(1, len(levels) - 1), BAND)
    found = None
    for first in reversed(bands):
        span = RUN ** (first + BAND)  # ranks that share ancestors above this band
        bucket = F.floor(F.col("low") / span).alias("bucket")
        # Trees whose root lies in this band or right above it start here.
        starts = above.where((F.col("size") <= span) & (F.col("size") > (RUN ** first if first else 0))).select("tree", F.lit(0).cast("long").alias("bucket"), "steps", *carried)
        if found is not None:
            starts = starts.union(found.select("tree", F.floor(F.col("low") / span), "steps", *carried))
        kin = reduce(DataFrame.union, [level.where(F.col("size") > RUN ** k).select(
            F.col("tree").alias("of"), bucket.alias("in"), F.lit(k).alias("level"), F.col("low").alias("from"), F.col("high").alias("to"), "digest",
            (F.col("low") - F.col("low") % RUN ** (k + 1)).alias("parent_from"), F.lit(RUN ** (k + 1)).alias("parent_width"))
            for k, level in enumerate(levels[first:first + BAND], first)])
        units = levels[first].select("tree", bucket, "low")
        related = units.join(kin, (F.col("tree") == F.col("of")) & (F.col("bucket") == F.col("in"))
                             & (F.col("low") >= F.col("parent_from")) & (F.col("low") < F.col("parent_from") + F.col("parent_width")))
        side = F.when(F.col("to") <= F.col("low"), -1).when(F.col("from") > F.col("low"), 1).otherwise(0)
        own = related.groupBy("tree", "bucket", "low").agg(F.array_sort(F.collect_list(F.struct("level", "from", side.alias("side"), "digest"))).alias("kin"))
        digests = lambda level, side: F.array_join(F.transform(F.filter("kin", lambda n: (n["level"] == level) & (n["side"] == side)), lambda n: n["digest"]), "")
        steps = F.transform(F.filter("kin", lambda n: n["side"] == 0), lambda a: F.struct(digests(a["level"], -1).alias("left"), digests(a["level"], 1).alias("right")))
        own = own.select("tree", "bucket", "low", steps.alias("own"))
        lone = levels[0].where("size = 1").select("tree", F.lit(0).cast("long"), "low", F.expr(NO_STEPS))
        own = own.union(lone) if first == 0 else own
        found = own.join(starts, ["tree", "bucket"]).select("tree", "low", F.concat("own", "steps").alias("steps"), *carried)
        if first:
            found = stored(found, "proofs")
    return found


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest for a whole proof: all siblings, level by level, from left to right."""
    return joined_digest(F.transform(steps, lambda step: F.concat(step["left"], step["right"])))


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """Every leaf with its source's root (``subroot``), the dataset's ``root`` and the ``steps`` that lead there.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (see :func:`leaf_digest`);
    further columns stay. Leaves of a source follow each other by ``doc_id``
    (null first; equal ids by digest, so repeated rows are leaves of their own),
    sources by their bytes (null first). An empty table gives an empty manifest.
    """
    rows = leaves.select(F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree"),
                         "doc_id", F.col("leaf").alias("digest"))
    ranked = stored(_ranked(rows, ["doc_id", "digest"]), "ranked")
    levels = _levels(ranked)
    sources = stored(_roots(levels), "sources")
    tops = stored(_ranked(sources.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("size").alias("leaves"), F.col("root").alias("digest")), ["source"]), "tops")
    top_levels = _levels(tops)
    whole = _roots(top_levels).withColumn("steps", F.expr(NO_STEPS))
    to_root = _proofs(top_levels, whole).join(tops.select("tree", "low", "source", "leaves", F.col("digest").alias("subroot")), ["tree", "low"])
    above = stored(to_root.select(F.col("source").alias("tree"), F.col("leaves").alias("size"), "steps", "subroot", "root"), "sources")
    return ranked.select("tree", "low", "row").join(_proofs(levels, above), ["tree", "low"]).select("row.*", "subroot", "root", "steps")


def verify(docs: DataFrame, found: str) -> DataFrame:
    """Build the manifest of ``docs`` and check the text in column ``found`` against it.

    One row for each document: ``doc_id``, its ``leaf``, the roots, a digest of
    its proof, the root that follows from the text found, and whether that is the root.
    """
    text = F.col("text")
    later = F.when(text.eqNullSafe(F.col(found)), F.col("leaf")).otherwise(leaf_digest(F.col(found)))
    leaves = docs.withColumn("leaf", leaf_digest(text)).select("doc_id", "source", "leaf", later.alias("later"))
    return (dataset_manifest(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                                            fold(F.col("later"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
