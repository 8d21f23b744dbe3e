"""Structured Streaming jobs: subscriber state from the change feed, value and KPIs from the score stream.

Each stream reads Parquet files as they arrive and hands every micro-batch to
``foreachBatch``. Work per batch grows with the batch, not with the customer
base:

* the batch is reduced to one winning row per customer (a max over an ordering
  struct, combined map-side);
* the stored winners of just those customers are looked up and the customers
  whose winner really changed form the batch's delta, appended to a change log;
* report and KPI counters are adjusted by the old and new contribution of
  those customers only.

The current table is the base rows overridden by the log (compacted into a
snapshot every few batches). Folding a batch is idempotent, and a batch whose
epoch is already published is skipped, so a replay after a failure changes
nothing; progress lives in the stream's checkpoint folder, so a restart
neither loses nor repeats input. Late rows are never dropped: no watermark
discards them, because a winner is decided by its own timestamps, not by
arrival. Each batch publishes one commit of
:class:`~churnscope.sources.versioned.VersionedTable`, so readers always see a
complete state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope.functions.columns import HIGH_RISK, KEY, LABEL, SEGMENT_DIMENSIONS, cents, is_yes, nan_to_null
from churnscope.operators import reports, scores, updates, value
from churnscope.sources.versioned import VersionedTable

COMPACT_EVERY = 16


def run_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
               handle: Callable[[DataFrame, int], None], files_per_batch: int | None = 1,
               until_done: bool = True, base_path: str | None = None):
    """Stream Parquet files under ``source`` through ``handle``; with ``until_done``, process what is there and stop.

    ``source`` is a folder that receives files, or a path pattern inside
    ``base_path`` (such as one table file of a data folder). A micro-batch takes
    ``files_per_batch`` files; if that is None, all that have arrived. Every batch looks up its customers
    in the whole stored state, so a backlog cut into batches would cost the square of its size.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    writer = reader.parquet(source).writeStream.foreachBatch(handle) \
        .option("checkpointLocation", checkpoint)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


class ChangeLog:
    """Per-key winners stored as a snapshot plus appended deltas, reduced on read."""

    def __init__(self, spark: SparkSession, reduce: Callable[[DataFrame], DataFrame],
                 compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.reduce = reduce
        self.compact_every = compact_every

    def paths(self, head: dict | None) -> list[str]:
        if not head:
            return []
        return ([head["snapshot"]] if head.get("snapshot") else []) + list(head.get("deltas", []))

    def winners(self, head: dict | None, keys: DataFrame | None = None) -> DataFrame | None:
        paths = self.paths(head)
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        if keys is not None:
            rows = rows.join(keys, KEY, "left_semi")
        return self.reduce(rows)

    def next_layout(self, table: VersionedTable, head: dict | None, delta_path: str) -> dict:
        """Snapshot and delta list after appending ``delta_path``; compacts every few batches."""
        deltas = list(head.get("deltas", [])) if head else []
        snapshot = head.get("snapshot") if head else None
        deltas.append(delta_path)
        if len(deltas) >= self.compact_every:
            seq = (head["seq"] + 1) if head else 0
            target = f"{table.root}/snapshot-{seq:010d}"
            sources = ([snapshot] if snapshot else []) + deltas
            self.reduce(self.spark.read.parquet(*sources)).write.mode("overwrite").parquet(target)
            snapshot, deltas = target, []
        return {"snapshot": snapshot, "deltas": deltas}


def segment_counters(rows: DataFrame, sign: int, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Signed churn-report counters of present customer rows per segment."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(label).alias("segment_type"), F.col(c).cast("string").alias("segment_value"))
        for label, c in dimensions
    ])).alias("_d")
    s = F.lit(sign)
    stacked = rows.select(pairs, LABEL, "MonthlyCharges").select("_d.*", LABEL, "MonthlyCharges")
    return stacked.groupBy("segment_type", "segment_value").agg(
        (F.count(F.lit(1)) * s).alias("customer_count"),
        (F.count_if(is_yes(LABEL)) * s).alias("_churned"),
        (F.coalesce(F.sum(cents("MonthlyCharges")), F.lit(0)) * s).alias("_charge_cents"),
        (F.count("MonthlyCharges") * s).alias("_charge_n"),
    )


def add_counters(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Sum signed counters by key; groups that reach zero customers drop out."""
    total = frames[0]
    for f in frames[1:]:
        total = total.unionByName(f)
    measures = [c for c in total.columns if c not in keys]
    summed = total.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in measures])
    return summed


class SubscriberStateStream:
    """Current subscriber table and churn driver report, kept up to date from the change feed."""

    def __init__(self, spark: SparkSession, base: DataFrame, state_root: str, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.base = base
        self.table = VersionedTable(spark, state_root)
        self.log = ChangeLog(spark, updates.reduce_changes, compact_every)

    @staticmethod
    def _present(changes: DataFrame) -> DataFrame:
        return changes.where(F.col("op") != F.lit("delete"))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Fold one micro-batch in. A batch that comes again changes nothing, so none is skipped by its number."""
        head = self.table.latest()
        # The batch is read once: all its columns are parsed each time, whichever are needed.
        seen = updates.winning_changes(batch, F.max("update_id").alias("_newest")).persist()
        fresh = seen.drop("_newest")
        old = delta = None
        try:
            keys = fresh.select(KEY)
            old = self.log.winners(head, keys)
            if old is None:
                delta = fresh
            else:
                old = old.persist()
                winner = updates.combine_changes(old, fresh)
                delta = winner.join(old.select(KEY, F.col("last_update_id").alias("_old_id")), KEY, "left") \
                    .where(~F.col("last_update_id").eqNullSafe(F.col("_old_id"))).drop("_old_id")
            delta = delta.persist()
            changed = delta.select(KEY)
            # Rows leaving the report: the previous winner's image, or the base row if there was none.
            if old is None:
                prior_changes, untouched = None, changed
            else:
                prior_changes = old.join(changed, KEY, "left_semi")
                untouched = changed.join(old.select(KEY), KEY, "left_anti")
            leaving = [self.base.join(untouched, KEY, "left_semi")]
            if prior_changes is not None:
                leaving.append(self._present(prior_changes).select(*self.base.columns))
            counters = [segment_counters(self._present(delta), +1)]
            counters += [segment_counters(rows, -1) for rows in leaving]
            if head is not None and head["parts"].get("counters"):
                counters.append(self.spark.read.parquet(head["parts"]["counters"]))
            else:
                counters.append(segment_counters(self.base, +1))
            total = add_counters(counters, ["segment_type", "segment_value"]) \
                .where(F.col("customer_count") != 0)
            top = seen.agg(F.max("_newest").alias("m")).first()["m"]
            prev = head.get("max_update_id") if head else None
            known = [x for x in (top, prev) if x is not None]
            seq = (head["seq"] + 1) if head else 0
            delta_path = f"{self.table.root}/delta-{seq:010d}"
            delta.write.mode("overwrite").parquet(delta_path)
            layout = self.log.next_layout(self.table, head, delta_path)
            self.table.commit({"counters": total},
                              {"epoch": epoch, "max_update_id": max(known) if known else None, **layout})
        finally:
            seen.unpersist()
            if old is not None:
                old.unpersist()
            if delta is not None:
                delta.unpersist()

    def current(self) -> DataFrame:
        """Base rows overridden by the logged winners; deleted customers absent."""
        winners = self.log.winners(self.table.latest())
        if winners is None:
            return self.base.select("*", F.lit(None).cast("long").alias("last_update_id"),
                                    F.lit(None).cast("timestamp").alias("last_changed_at"))
        return updates.apply_changes(self.base, winners)

    def report(self) -> DataFrame:
        head = self.table.latest()
        if head is None:
            return reports.churn_by_segment(self.base)
        counters = self.spark.read.parquet(head["parts"]["counters"])
        return reports.churn_measures(counters, ["segment_type", "segment_value"]).orderBy(
            F.col("segment_type").asc(), F.col("churn_rate_pct").desc(), F.col("segment_value").asc_nulls_first())


def _reduce_scores(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg(F.max("_w").alias("_w"))


class ScoreStream:
    """Latest current-model score per customer, value table and KPIs, kept up to date from a score stream."""

    def __init__(self, spark: SparkSession, customers: DataFrame, state_root: str,
                 model_version: str = scores.CURRENT_MODEL, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.customers = customers
        self.model_version = model_version
        self.table = VersionedTable(spark, state_root)
        self.log = ChangeLog(spark, _reduce_scores, compact_every)

    @staticmethod
    def _kpi_counters(values: DataFrame, sign: int) -> DataFrame:
        high = F.col("risk_tier") == F.lit(HIGH_RISK)
        s = F.lit(sign)
        return values.agg(
            (F.coalesce(F.sum(F.when(high, cents("MonthlyCharges"))), F.lit(0)) * s).alias("_rev_cents"),
            (F.coalesce(F.sum(F.when(high, cents("predicted_cltv"))), F.lit(0)) * s).alias("_cltv_cents"),
            (F.count(F.when(high, F.col("predicted_cltv"))) * s).alias("_cltv_n"),
        ).withColumn("_one", F.lit(1))

    def _values(self, winners: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        base = self.customers if keys is None else self.customers.join(keys, KEY, "left_semi")
        probs = winners.select(KEY, nan_to_null(F.col("_w.raw")).alias("churn_probability"))
        return value.value_rows(base, probs)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Fold one micro-batch in. A batch that comes again changes nothing, so none is skipped by its number."""
        head = self.table.latest()
        one = batch.where(F.col("model_version") == F.lit(self.model_version))
        fresh = one.groupBy(KEY).agg(F.max(scores.latest_order()).alias("_w")).persist()
        old = delta = None
        try:
            keys = fresh.select(KEY)
            old = self.log.winners(head, keys)
            if old is None:
                delta = fresh
            else:
                old = old.persist()
                winner = _reduce_scores(old.unionByName(fresh))
                delta = winner.join(old.select(KEY, F.col("_w").alias("_old")), KEY, "left") \
                    .where(~F.col("_w").eqNullSafe(F.col("_old"))).drop("_old")
            delta = delta.persist()
            changed = delta.select(KEY)
            counters = [self._kpi_counters(self._values(delta, changed), +1)]
            if old is not None:
                counters.append(self._kpi_counters(self._values(old.join(changed, KEY, "left_semi"), changed), -1))
            if head is not None:
                counters.append(self.spark.read.parquet(head["parts"]["counters"]))
            total = add_counters(counters, ["_one"])
            seq = (head["seq"] + 1) if head else 0
            delta_path = f"{self.table.root}/delta-{seq:010d}"
            delta.write.mode("overwrite").parquet(delta_path)
            layout = self.log.next_layout(self.table, head, delta_path)
            self.table.commit({"counters": total}, {"epoch": epoch, **layout})
        finally:
            fresh.unpersist()
            if old is not None:
                old.unpersist()
            if delta is not None:
                delta.unpersist()

    def values(self) -> DataFrame:
        winners = self.log.winners(self.table.latest())
        if winners is None:
            empty = self.spark.createDataFrame([], f"{KEY} string, churn_probability double")
            return value.value_rows(self.customers, empty)
        return self._values(winners)

    def kpis(self) -> DataFrame:
        """Headline figures from the static customer counts and the running high-risk counters."""
        head = self.table.latest()
        static = self.customers.agg(F.count(F.lit(1)).alias("_n"), F.count_if(is_yes(LABEL)).alias("_churned")) \
            .withColumn("_one", F.lit(1))
        if head is None:
            counters = self._kpi_counters(self.values(), +1)
        else:
            counters = self.spark.read.parquet(head["parts"]["counters"])
        joined = static.join(counters, "_one")
        n = F.col("_n")
        return joined.select(
            n.cast("long").alias("total_customers"),
            F.when(n > 0, F.col("_churned").cast("double") / n).alias("overall_churn_rate"),
            (F.col("_rev_cents").cast("double") / F.lit(100.0)).alias("revenue_at_risk"),
            F.when(F.col("_cltv_n") > 0, (F.col("_cltv_cents").cast("double") / F.lit(100.0)) / F.col("_cltv_n"))
            .alias("avg_cltv_high_risk"),
        )
