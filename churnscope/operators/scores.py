"""Outside churn scores: the current score per customer and model, and its coverage.

A customer may be scored many times; the latest ``scored_at`` wins and ties go
to the larger usable probability. The winner is found with a max over an
ordering struct, which combines map-side before the shuffle, so a customer
scored very often never collects its history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import KEY, nan_to_null

CURRENT_MODEL = "rf_2026_06"
PREVIOUS_MODEL = "rf_2026_03"


def _usable(p: F.Column) -> F.Column:
    return p.isNotNull() & ~F.isnan(p)


def latest_order(p: str = "churn_probability", at: str = "scored_at") -> F.Column:
    """Ordering of score rows: latest first, then usable, then the larger value."""
    prob = F.col(p)
    return F.struct(
        F.col(at).alias("at"),
        _usable(prob).alias("usable"),
        F.when(_usable(prob), prob).alias("value"),
        prob.alias("raw"),
    )


def latest_scores(scores: DataFrame, keys: tuple[str, ...] = (KEY, "model_version")) -> DataFrame:
    """One row per key: the winning score as stored (NaN stays NaN) and how many rows there were."""
    agg = scores.groupBy(*keys).agg(
        F.max(latest_order()).alias("_w"),
        F.count(F.lit(1)).alias("n_scores"),
    )
    return agg.select(*keys, F.col("_w.raw").alias("churn_probability"),
                      F.col("_w.at").alias("scored_at"), F.col("n_scores").cast("long"))


def current_scores(scores: DataFrame, model_version: str = CURRENT_MODEL) -> DataFrame:
    """The winning score of one model version per customer, NaN read as null.

    Grouping by the key alone keeps the output hash-partitioned by customerID,
    so the join with the customer table needs no further shuffle.
    """
    one = scores.where(F.col("model_version") == F.lit(model_version))
    latest = latest_scores(one, (KEY,))
    return latest.select(KEY, nan_to_null("churn_probability").alias("churn_probability"), "scored_at")


def attach_scores(customers: DataFrame, scores: DataFrame, model_version: str = CURRENT_MODEL) -> DataFrame:
    """Left join of customers with their current score; scores of unknown keys drop out."""
    return customers.select(KEY).join(current_scores(scores, model_version), KEY, "left")


def score_coverage(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored, usable, unscored and orphan keys per model version."""
    keys = customers.select(KEY, F.lit(True).alias("_known"))
    latest = latest_scores(scores)
    joined = latest.join(keys, KEY, "left")
    n_customers = customers.agg(F.count(F.lit(1)).alias("customers"))
    per_version = joined.groupBy("model_version").agg(
        F.count_if(F.col("_known").isNotNull()).alias("scored"),
        F.count_if(F.col("_known").isNotNull() & _usable(F.col("churn_probability"))).alias("usable"),
        F.count_if(F.col("_known").isNull()).alias("orphan_keys"),
    )
    # The customer count is a one-row aggregate: joined on a constant key.
    out = per_version.withColumn("_one", F.lit(1)).join(
        F.broadcast(n_customers.withColumn("_one", F.lit(1))), "_one")
    return out.select(
        "model_version", F.col("customers").cast("long"), F.col("scored").cast("long"),
        F.col("usable").cast("long"), (F.col("customers") - F.col("scored")).cast("long").alias("unscored"),
        F.col("orphan_keys").cast("long"),
    )


def score_drift(customers: DataFrame, scores: DataFrame, high_risk: float = 0.6) -> DataFrame:
    """Mean scores of the previous and the current model per contract and payment method, over customers scored by both."""
    previous = current_scores(scores, PREVIOUS_MODEL).select(KEY, F.col("churn_probability").alias("previous"))
    current = current_scores(scores, CURRENT_MODEL).select(KEY, F.col("churn_probability").alias("current"))
    both = customers.select(KEY, "Contract", "PaymentMethod").join(previous, KEY).join(current, KEY).where("previous is not null and current is not null")
    segment = F.explode(F.array(F.struct(F.lit("Contract Type").alias("segment_type"), F.col("Contract").alias("segment_value")),
                                F.struct(F.lit("Payment Method").alias("segment_type"), F.col("PaymentMethod").alias("segment_value"))))
    return both.select(segment.alias("s"), "previous", "current").groupBy("s.segment_type", "s.segment_value").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("previous").alias("mean_previous"), F.avg("current").alias("mean_current"),
        F.avg(F.col("current") - F.col("previous")).alias("mean_change"), F.count_if(F.col("previous") > high_risk).alias("high_risk_previous"),
        F.count_if(F.col("current") > high_risk).alias("high_risk_current"))
