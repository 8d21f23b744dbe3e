"""Stratified splits and folds, and SMOTE oversampling.

Randomness comes from MD5 of ``seed:purpose:key``, so every draw depends only
on the seed and the customer key, never on partitioning, row order or task
retries.

Ranking within a class would put each class in one task if done with a plain
window. Instead each row also gets a range from the first four hex digits of
its hash: rows are ordered inside their (class, range) task, and a small table
of per-range counts adds the rows of all lower ranges. The result is the same
global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import KEY

HASH_RANGE_DIGITS = 4


def seeded_hash(key: str, seed: int, purpose: str) -> F.Column:
    """Hex MD5 of ``seed:purpose:key``; its order is a seeded shuffle."""
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key).cast("string")))


def seeded_uniform(ident: F.Column, seed: int, purpose: str) -> F.Column:
    """A uniform draw in [0, 1) from 52 bits of ``md5(seed:purpose:id)``."""
    h = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), ident.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long").cast("double") / F.lit(float(2 ** 52))


def seeded_rank(df: DataFrame, strata: list[str], key: str, seed: int, purpose: str,
                rank_name: str = "_rank", size_name: str = "_stratum_size") -> DataFrame:
    """1-based rank of each row in its stratum by seeded hash (ties by key), plus the stratum size."""
    h = seeded_hash(key, seed, purpose)
    prefix = F.conv(F.substring(h, 1, HASH_RANGE_DIGITS), 16, 10).cast("int")
    hashed = df.withColumn("_h", h).withColumn("_hr", prefix)
    counts = hashed.groupBy(*strata, "_hr").agg(F.count(F.lit(1)).alias("_c"))
    lower = Window.partitionBy(*strata).orderBy("_hr").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(*strata, "_hr",
                            F.coalesce(F.sum("_c").over(lower), F.lit(0)).alias("_off"),
                            F.sum("_c").over(whole).alias(size_name))
    inner = Window.partitionBy(*strata, "_hr").orderBy("_h", key)
    # At most (strata x 16^4) rows: a bounded broadcast.
    ranked = hashed.withColumn("_in", F.row_number().over(inner)).join(
        F.broadcast(offsets), [*strata, "_hr"], "inner")
    return ranked.withColumn(rank_name, (F.col("_off") + F.col("_in")).cast("long")) \
        .drop("_h", "_hr", "_off", "_in")


def stratified_split(df: DataFrame, label: str = "label", key: str = KEY,
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: exactly round(share x n) rows of each class (halves up) are test rows."""
    ranked = seeded_rank(df, [label], key, seed, "split")
    n_test = F.floor(F.col("_stratum_size") * F.lit(test_share) + F.lit(0.5))
    return ranked.withColumn("is_test", F.col("_rank") <= n_test).drop("_rank", "_stratum_size")


def stratified_folds(df: DataFrame, label: str = "label", key: str = KEY,
                     n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` 0..n-1 dealt round-robin in seeded order within each class."""
    ranked = seeded_rank(df, [label], key, seed, "folds")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(n_folds)).cast("int")) \
        .drop("_rank", "_stratum_size")


def smote(minority: DataFrame, neighbours: DataFrame, cols: list[str], n_new: int,
          key: str = KEY, k: int = 5, seed: int = 42) -> DataFrame:
    """``n_new`` synthetic rows interpolated between minority rows and their neighbours.

    Base rows are dealt round-robin in seeded order, so each minority row
    seeds either floor or ceil of n_new / m rows; the neighbour rank and the
    gap are seeded draws per synthetic id. Returns synthetic_id,
    base_customerID, neighbour_customerID, gap and features (doubles).
    """
    spark = minority.sparkSession
    if n_new <= 0:
        schema = (f"synthetic_id bigint, base_{key} string, neighbour_{key} string, gap double, "
                  "features array<double>")
        return spark.createDataFrame([], schema)
    # A minority row meets its neighbours' keys before it is repeated for its synthetic rows, which are many more.
    vectors = minority.select(key, F.array(*[F.col(c).cast("double") for c in cols]).alias("_x"), F.lit(0).alias("_s"))
    near = neighbours.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("rank", f"neighbour_{key}"))).alias("_near"))
    base = seeded_rank(vectors, ["_s"], key, seed, "smote-base").join(near, key)
    m = F.col("_stratum_size")
    r = F.col("_rank") - 1
    per_row = F.floor(F.lit(n_new) / m).cast("long") + F.when(r < F.pmod(F.lit(n_new), m), 1).otherwise(0)
    ids = base.where(per_row > 0).withColumn("_j", F.explode(F.sequence(F.lit(0), (per_row - 1).cast("int")))) \
        .withColumn("synthetic_id", r + F.col("_j") * m)
    sid = F.col("synthetic_id")
    drawn = (F.floor(seeded_uniform(sid, seed, "smote-neighbour") * F.lit(k)) + 1).cast("int")
    draws = ids.select(key, "_x", "synthetic_id", F.col("_near")[drawn].alias("_nb"), seeded_uniform(sid, seed, "smote-gap").alias("gap"))
    joined = draws.join(vectors.select(F.col(key).alias("_nb"), F.col("_x").alias("_nbx")), "_nb")
    feats = F.array(*[F.col("_x")[i] + F.col("gap") * (F.col("_nbx")[i] - F.col("_x")[i]) for i in range(len(cols))])
    return joined.select(sid.cast("long").alias("synthetic_id"), F.col(key).alias(f"base_{key}"),
                         F.col("_nb").alias(f"neighbour_{key}"), "gap", feats.alias("features"))
