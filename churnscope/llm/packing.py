"""Pack tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has at most as
many rows as a sequence has tokens, however large the corpus is. The plan says
which places exist for pieces of each length; pieces then take those places by
their rank among the pieces of that length.
"""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.bytepairs import byte_pairs
from churnscope.llm.staging import stored, text_blocks

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLAN = "size long, first_rank long, end_rank long, first_sequence long, at long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of each document's ``text`` and a closing ``end_id``, cut into pieces that fit a sequence.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Only documents with
    more than ``capacity`` ids are cut; their first piece may be shorter. A null
    or empty text is the closing id alone. Special tokens written in a text
    get their own ids. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def cut(batches):
        encode, end = byte_pairs(tokenizer_json).encode, np.uint32(end_id).tobytes()
        for batch in batches:
            keys = batch.column("doc_id")
            at = 0
            for texts in text_blocks(batch.column("text")):
                of, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(texts, at):
                    tokens = encode(text or "") + end
                    begin, size = 0, len(tokens) // 4
                    for k, stop in enumerate(range((size - 1) % capacity + 1, size + 1, capacity)):
                        of.append(row)
                        piece.append(k)
                        start.append(begin)
                        length.append(stop - begin)
                        ids.append(tokens[4 * begin:4 * stop])
                        begin = stop
                at += len(texts)
                yield pa.record_batch([
                    keys.take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram ``{length: pieces}``.

    Sequences in the same state are handled together, so the work depends on
    the number of lengths and not on the number of pieces. Returns rows (size,
    first_rank, end_rank, first_sequence, at): the pieces of that size ranked
    first_rank up to end_rank take place ``at`` in consecutive sequences.
    """
    plan = []
    alike: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> runs (first sequence, how many)
    sequences = 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]

        def place(first: int, many: int, each: int) -> None:
            """Put the next ``each`` pieces into every one of ``many`` sequences."""
            nonlocal rank
            for k in range(each):
                plan.append((size, rank, rank + many, first, capacity - room + k * size))
                rank += many
            alike[room - each * size].append((first, many))

        while left:
            room = next((r for r in range(size, capacity) if alike.get(r)), capacity)
            each = room // size  # best fit goes on filling the sequence that it has just used
            if room < capacity:
                first, many = alike[room].pop()
            else:
                first, many = sequences, -(-left // each)
                sequences += many
            full = min(many, left // each)
            if full:
                place(first, full, each)
                left -= full * each
            if full < many and left:
                place(first + full, 1, left)
                full, left = full + 1, 0
            if full < many:
                alike[room].append((first + full, many - full))
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity`` by its ``length`` (1 to capacity).

    Adds ``sequence_id`` and ``offset`` (places in a sequence follow each other
    without gaps from 0); existing columns of these names are replaced. Rows are
    ranked within their length block by block, where a block is what one task
    wrote, so no length has to fit into one task. Repeated rows are placed like
    any others; an empty table stays empty.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*kept).alias("item"), F.col("length").cast("long").alias("size"),
                                F.monotonically_increasing_id().alias("row")), "pieces")
    rows = rows.withColumn("block", F.shiftright("row", 33))
    totals = rows.groupBy("size", "block").agg(F.count("*").alias("many"))
    counts = {r["size"]: r["many"] for r in totals.groupBy("size").agg(F.sum("many").alias("many")).collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN)  # its size depends on capacity alone

    earlier = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("size", "block", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "block").orderBy("row")) - 1
    ranked = rows.withColumn("within", within).join(before, ["size", "block"]).withColumn("rank", F.col("before") + F.col("within"))
    taken = ranked.join(F.broadcast(plan.withColumnRenamed("size", "planned")), (F.col("size") == F.col("planned"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    return taken.select("item.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                        F.col("at").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise and pack documents: the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``."""
    return pack(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
