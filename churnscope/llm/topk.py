"""Exact nearest vectors by inner product with Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = 2.0 ** 53  # integers up to here are exact as doubles
MOST_TASKS = 20_000  # more blocks than this share tasks
MATCHES = "query_id long, vec_id long, score long"


def threshold_search(vectors: np.ndarray, order: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> list[int]:
    """Rows of ``vectors`` with the ``k`` highest inner products with ``query``, ties to the smaller id.

    ``order`` lists, for every dimension, the rows from the lowest to the
    highest value. Each list is read from the end that suits the query's sign,
    deeper and deeper, and each new row is scored in full. No row still unread
    can beat the sum of the values that the lists have come down to, so the
    search stops once that bound is below the k-th score.
    """
    n = len(vectors)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    best = np.empty(0, dtype=np.int64)
    scores = np.empty(0, dtype=vectors.dtype)
    seen, depth, reached = np.zeros(n, dtype=bool), 0, min(n, max(k, 32))
    while True:
        new = np.zeros(n, dtype=bool)
        new[order[n - reached:n - depth, up]] = True
        new[order[depth:reached, down]] = True
        if reached == n:
            new[:] = True
        rows = np.flatnonzero(new & ~seen)
        seen[rows] = True
        best, scores = np.concatenate([best, rows]), np.concatenate([scores, vectors[rows] @ query])
        first = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[first], scores[first]
        bound = query[up] @ vectors[order[n - reached, up], up] + query[down] @ vectors[order[reached - 1, down], down]
        if reached == n or (len(best) == k and bound < scores[-1]):
            return best.tolist()
        depth, reached = reached, min(n, reached * 4)


def _search_block(k: int):
    def search(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        asked = block["asked"].to_numpy(zero_copy_only=False)
        values = np.array(block["vector"].combine_chunks().flatten(), dtype=np.int64).reshape(len(ids), -1)
        top = float(np.abs(values.astype(np.float64)).max(initial=0))
        values = values.astype(np.float64 if top * top * max(1, values.shape[1]) < EXACT else object)
        vectors, own = values[~asked], ids[~asked]
        order = np.argsort(vectors, axis=0, kind="stable")
        found = []
        for query_id, query in zip(ids[asked].tolist(), values[asked]) if len(own) else ():
            # One more than asked for each row that bears the query's own id, which is no candidate.
            rows = threshold_search(vectors, order, own, query, k + int((own == query_id).sum()))
            found += [(query_id, int(own[r]), int(vectors[r] @ query)) for r in rows if own[r] != query_id][:k]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on its rows. Components are scaled and rounded down to integers, so scores
    are exact. Every row whose id differs from the query's is a candidate, and
    repeated rows each count. Of several query rows with one id the smallest
    vector is asked. Rows without an id, without a vector, or with a null or
    non-finite component take no part; only vectors of equal length meet.
    Candidates and queries meet in blocks of bounded size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("size"), is_query.alias("asked"))
    queries = rows.where("asked").groupBy("vec_id", "size").agg(F.min("vector").alias("vector"))
    shards, groups = max(1, -(-rows.count() // block_rows)), max(1, -(-queries.count() // block_rows))
    dealt = (rows.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("asked", F.lit(False)))
    asking = (queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).withColumn("asked", F.lit(True)))
    columns = ["shard", "group", "size", "vec_id", "vector", "asked"]
    # Searching costs far more than its few bytes suggest, so the number of tasks follows the blocks.
    blocks = dealt.select(columns).union(asking.select(columns)).repartition(min(shards * groups, MOST_TASKS), "shard", "group", "size")
    found = blocks.groupBy("shard", "group", "size").applyInArrow(_search_block(k), MATCHES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
