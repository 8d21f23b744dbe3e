"""Reports over time from the change feed: dated records, monthly revenue, retention of signups, and what followed a score.

A busy account can hold a large share of the feed, so no step orders or joins
all changes of one customer in one task. Changes are first reduced to one per
customer and month, cut into hours, or spread over several join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import EXPORT_COLUMNS, KEY, is_yes, rate_pct, risk_tier
from churnscope.operators.scores import latest_scores
from churnscope.operators.updates import IMAGE_COLUMNS

MICROS_PER_HOUR = 3_600_000_000
SPREAD = 16  # join keys that share the changes of one busy customer
BUSY = 10_000  # changes from which a customer counts as busy


def month_number(at: str) -> F.Column:
    """Months since year 0 of a timestamp's UTC calendar month."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / (24 * MICROS_PER_HOUR)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def first_day(month: str) -> F.Column:
    """The first day of a numbered month."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.pmod(F.col(month), F.lit(12)) + 1, F.lit(1))


def stays(op: F.Column, churn: F.Column) -> F.Column:
    """Whether a record is one of a present customer."""
    return (op != "delete") & ~is_yes(churn)


def subscriber_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every record a customer has had, with the time span in which it held.

    A record holds from ``valid_from`` (null: from the start) up to but not
    including ``valid_to`` (null: still). Of changes at the same moment the one
    with the largest ``update_id`` counts; a delete only ends the record before.
    """
    newest = F.max(F.struct("update_id", "op", *IMAGE_COLUMNS)).alias("change")
    changes = feed.groupBy(KEY, "changed_at").agg(newest).withColumn("hour", F.floor(F.unix_micros("changed_at") / MICROS_PER_HOUR))
    # The next change lies in the same hour, or it is the first one of the next hour that has any.
    hours = changes.groupBy(KEY, "hour").agg(F.min("changed_at").alias("first"))
    later = hours.select(KEY, "hour", F.lead("first").over(Window.partitionBy(KEY).orderBy("hour")).alias("later"))
    same_hour = F.lead("changed_at").over(Window.partitionBy(KEY, "hour").orderBy("changed_at"))
    dated = (changes.withColumn("next", same_hour).join(later, [KEY, "hour"]).where("change.op <> 'delete'")
             .select(KEY, F.col("changed_at").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"),
                     F.col("change.update_id").alias("update_id"), *[F.col(f"change.{c}").alias(c) for c in IMAGE_COLUMNS]))
    first = hours.groupBy(KEY).agg(F.min("first").alias("valid_to"))
    initial = customers.select(EXPORT_COLUMNS).join(first, KEY, "left").withColumn("valid_from", F.lit(None).cast("timestamp")) \
        .withColumn("update_id", F.lit(None).cast("long"))
    return dated.unionByName(initial.select(dated.columns))


def last_change_by_month(feed: DataFrame) -> DataFrame:
    """The last change of each customer in each month with any: ``op``, ``Churn``, ``MonthlyCharges`` and the month's first ``insert``."""
    last = F.max(F.struct("changed_at", "update_id", "op", "Churn", "MonthlyCharges")).alias("last")
    months = feed.groupBy(KEY, month_number("changed_at").alias("month")).agg(
        last, F.min(F.when(F.col("op") == "insert", month_number("changed_at"))).alias("insert"))
    return months.select(KEY, "month", "insert", "last.op", "last.Churn", "last.MonthlyCharges")


def signup_retention(feed: DataFrame) -> DataFrame:
    """How many customers of each signup month remain at the end of every month since.

    A customer signs up with its earliest ``insert``; customers without one are
    left out. Customers can return, so counts may rise.
    """
    months = last_change_by_month(feed)
    last_month = feed.agg(F.max(month_number("changed_at"))).first()[0]
    own = Window.partitionBy(KEY)
    until = F.coalesce(F.lead("month").over(own.orderBy("month")) - 1, F.lit(last_month))
    states = (months.withColumn("signup", F.min("insert").over(own)).withColumn("until", until).where("until >= signup")
              .select("signup", stays(F.col("op"), F.col("Churn")).alias("stays"), F.explode(F.sequence(F.greatest("month", "signup"), "until")).alias("month")))
    # A customer has one state at the end of each month from its signup on, so the rows of a month are the whole cohort.
    counts = states.groupBy("signup", "month").agg(F.count("*").alias("cohort_size"), F.count_if("stays").alias("retained_count"))
    return counts.select(first_day("signup").alias("signup_month"), (F.col("month") - F.col("signup")).alias("months_since_signup"),
                         "cohort_size", "retained_count", rate_pct("retained_count", "cohort_size").alias("retention_rate_pct"))


def _charge(stays: F.Column) -> F.Column:
    """What a customer pays a month, exactly; 0 for one who left or whose charge is missing or negative."""
    monthly = F.col("MonthlyCharges")
    return F.when(stays & (monthly > 0) & ~F.isnan(monthly), monthly).otherwise(0.0).cast("decimal(28,10)")


def revenue_movement(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """New, expanded, reduced and lost recurring revenue of each month that the feed spans, between opening and closing revenue."""
    initial = customers.select(KEY, _charge(~is_yes("Churn")).alias("initial"))
    months = last_change_by_month(feed).select(KEY, "month", _charge(stays(F.col("op"), F.col("Churn"))).alias("b"))
    before = F.coalesce(F.lag("b").over(Window.partitionBy(KEY).orderBy("month")), "initial", F.lit(0))
    moves = months.join(initial, KEY, "left").withColumn("a", before)
    a, b = F.col("a"), F.col("b")
    kinds = {"new_revenue": (a == 0, b), "expansion_revenue": ((b > a) & (a > 0), b - a),
             "contraction_revenue": ((a > b) & (b > 0), a - b), "lost_revenue": (b == 0, a)}
    sums = moves.groupBy("month").agg(*[F.sum(F.when(condition, amount).otherwise(0)).alias(name) for name, (condition, amount) in kinds.items()],
                                      F.count_if((a > 0) & (b == 0)).alias("lost_customers"), F.sum(b - a).alias("change"))
    span = feed.agg(F.min(month_number("changed_at")).alias("first"), F.max(month_number("changed_at")).alias("last"))
    filled = span.select(F.explode(F.sequence("first", "last")).alias("month")).join(sums, "month", "left").fillna(0)
    opening = initial.agg(F.coalesce(F.sum("initial"), F.lit(0))).first()[0]
    # One row a month: few enough to add up in one task.
    closing = F.lit(opening) + F.sum("change").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    total = filled.withColumn("closing_revenue", closing).withColumn("opening_revenue", F.col("closing_revenue") - F.col("change"))
    amounts = ["opening_revenue", *kinds, "closing_revenue"]
    return total.select(first_day("month").alias("month"), *[F.col(c).cast("double").alias(c) for c in amounts], "lost_customers")


def _parts(rows: DataFrame, busy: DataFrame, part: F.Column) -> DataFrame:
    """Adds ``part``: the given one for busy customers, 0 for all others."""
    return rows.join(F.broadcast(busy), KEY, "left").withColumn("part", F.when(F.col("_busy"), part).otherwise(0)).drop("_busy")


def outcomes_after_scores(customers: DataFrame, feed: DataFrame, scores: DataFrame, hours: int = 720) -> DataFrame:
    """Whether each customer left within ``hours`` of its latest score, per model version, with its ``Contract`` when scored.

    Only customers that were there when scored count. One has left if any change
    in that time deletes it or marks it as churned, even if a later one reverts it.
    """
    scored = latest_scores(scores).where("churn_probability is not null and not isnan(churn_probability)") \
        .select(KEY, "model_version", F.col("churn_probability").alias("p"), "scored_at")
    # Only busy customers are spread, so all other scores are shuffled once. Each has BUSY changes: a short list.
    busy = feed.groupBy(KEY).agg(F.count("*").alias("n")).where(F.col("n") >= BUSY).select(KEY, F.lit(True).alias("_busy"))
    changes = _parts(feed.select(KEY, "changed_at", "update_id", "Contract", stays(F.col("op"), F.col("Churn")).alias("stays")),
                     busy, F.pmod(F.xxhash64("update_id"), F.lit(SPREAD)).cast("int"))
    asked = _parts(scored, busy, F.lit(SPREAD - 1)).withColumn("part", F.explode(F.sequence(F.lit(0), "part")))
    known = F.col("changed_at") <= F.col("scored_at")
    soon = ~known & (F.unix_micros("changed_at") <= F.unix_micros("scored_at") + hours * MICROS_PER_HOUR)
    seen = asked.join(changes, [KEY, "part"]).groupBy(KEY, "model_version").agg(
        F.max(F.when(known, F.struct("changed_at", "update_id", "stays", "Contract"))).alias("state"), F.max(soon & ~F.col("stays")).alias("has_left"))
    initial = customers.select(KEY, F.struct((~is_yes("Churn")).alias("stays"), "Contract").alias("initial"))
    there = scored.join(seen, [KEY, "model_version"], "left").join(initial, KEY, "left").where(F.coalesce("state.stays", "initial.stays"))
    contract = F.when(F.col("state").isNotNull(), F.col("state.Contract")).otherwise(F.col("initial.Contract"))
    return there.select(KEY, "model_version", "p", risk_tier("p").alias("risk_tier"), contract.alias("Contract"), F.coalesce("has_left", F.lit(False)).alias("has_left"))


def attrition_after_scores(customers: DataFrame, feed: DataFrame, scores: DataFrame, hours: int = 720) -> DataFrame:
    """How many customers of each risk tier left within ``hours`` of being scored, per model version."""
    return outcomes_after_scores(customers, feed, scores, hours).groupBy("model_version", "risk_tier").agg(
        F.count("*").alias("customer_count"), F.count_if("has_left").alias("left_count"),
        (F.count_if("has_left") / F.count("*")).alias("attrition_rate"),
        (F.sum(F.col("p").cast("decimal(30,15)")).cast("double") / F.count("*")).alias("mean_probability"))
