"""Customer lifetime value, risk tiers and the dashboard figures built on them.

The per-customer value table is one projection over customers joined to their
score; every summary below is one aggregation over it. Money is summed as
decimals so totals do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import (
    GROSS_MARGIN,
    HIGH_RISK,
    KEY,
    SEGMENT_DIMENSIONS,
    clean_number,
    col,
    is_yes,
    money_sum,
    predicted_cltv,
    risk_tier,
    round_half_even,
    tenure_cohort,
    tier_order,
)
from churnscope.operators.scores import CURRENT_MODEL, current_scores

VALUE_COLUMNS = ["customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn", "churn_probability",
                 "predicted_cltv", "historical_value_to_date", "risk_tier"]


def value_columns(p: str = "churn_probability", total: str = "TotalCharges", margin: float = GROSS_MARGIN) -> list[F.Column]:
    """The value-table columns from raw charges and an unrounded probability.

    Tier and value come from the unrounded probability; numbers are rounded
    half to even to 2 places last.
    """
    cleaned = clean_number(total)
    return [
        F.col(KEY),
        F.col("tenure"),
        round_half_even("MonthlyCharges", 2).alias("MonthlyCharges"),
        round_half_even(cleaned, 2).alias("TotalCharges"),
        F.col("Churn"),
        round_half_even(p, 2).alias("churn_probability"),
        round_half_even(predicted_cltv("MonthlyCharges", p, margin), 2).alias("predicted_cltv"),
        round_half_even(cleaned, 2).alias("historical_value_to_date"),
        risk_tier(p).alias("risk_tier"),
    ]


def value_rows(customers: DataFrame, probabilities: DataFrame, margin: float = GROSS_MARGIN) -> DataFrame:
    """Per-customer value table from customers, a (customerID, churn_probability) table and the gross margin."""
    base = customers.select(KEY, "tenure", "MonthlyCharges", "TotalCharges", "Churn")
    joined = base.join(probabilities.select(KEY, "churn_probability"), KEY, "left")
    return joined.select(*value_columns(margin=margin))


def value_from_scores(customers: DataFrame, scores: DataFrame, model_version: str = CURRENT_MODEL,
                      margin: float = GROSS_MARGIN) -> DataFrame:
    return value_rows(customers, current_scores(scores, model_version), margin)


def exact_mean(c) -> F.Column:
    """Mean of 2-place amounts: an exact decimal sum divided once by the count."""
    return F.try_divide(money_sum(c), F.count(col(c)))


def tier_summary(values: DataFrame) -> DataFrame:
    """Customers, mean value and monthly revenue per non-null tier, Low to High."""
    agg = values.where(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        exact_mean("predicted_cltv").alias("_avg"),
        money_sum("MonthlyCharges").alias("_rev"),
    )
    return agg.select(
        "risk_tier", "customer_count",
        round_half_even("_avg", 2).alias("avg_predicted_cltv"),
        round_half_even(F.coalesce("_rev", F.lit(0.0)), 2).alias("total_revenue_at_risk"),
    ).orderBy(tier_order("risk_tier"))


def tier_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("risk_tier").agg(F.count(F.lit(1)).cast("long").alias("customer_count")) \
        .orderBy(tier_order("risk_tier"))


def dashboard_kpis(values: DataFrame) -> DataFrame:
    """Total customers, churn rate (a fraction), high-tier revenue and mean high-tier value."""
    high = F.col("risk_tier") == F.lit(HIGH_RISK)
    n = F.count(F.lit(1))
    return values.agg(
        n.cast("long").alias("total_customers"),
        F.when(n > 0, F.count_if(is_yes("Churn")).cast("double") / n).alias("overall_churn_rate"),
        F.coalesce(F.sum(F.when(high, F.col("MonthlyCharges").cast("decimal(18,2)"))), F.lit(0))
        .cast("double").alias("revenue_at_risk"),
        exact_mean(F.when(high, F.col("predicted_cltv"))).alias("avg_cltv_high_risk"),
    )


def high_risk(values: DataFrame) -> DataFrame:
    return values.where(F.col("risk_tier") == F.lit(HIGH_RISK))


def call_list(values: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` high-risk customers with the highest value; a top-k, so Spark keeps only n rows per task."""
    cand = high_risk(values).where(F.col("predicted_cltv").isNotNull())
    order = [F.col("predicted_cltv").desc(), F.col(KEY).asc()]
    top = cand.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "predicted_cltv",
                      "churn_probability", "MonthlyCharges", "tenure")


def call_list_by_group(values: DataFrame, group: str, n: int = 20) -> DataFrame:
    """Per-group call lists; the rank filter becomes a per-group limit before the shuffle."""
    cand = high_risk(values).where(F.col("predicted_cltv").isNotNull())
    w = Window.partitionBy(group).orderBy(F.col("predicted_cltv").desc(), F.col(KEY).asc())
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(group, "rank", KEY, "predicted_cltv", "churn_probability", "MonthlyCharges")


def value_vs_risk(values: DataFrame) -> DataFrame:
    return values.select(KEY, "churn_probability", "predicted_cltv", "risk_tier")


def revenue_at_risk_by_segment(values_with_segments: DataFrame,
                               dimensions: list[tuple[str, str]] = SEGMENT_DIMENSIONS) -> DataFrame:
    """High-risk counts and revenue per segment value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(label).alias("segment_type"), F.col(c).cast("string").alias("segment_value"))
        for label, c in dimensions
    ])).alias("_dim")
    high = F.col("risk_tier") == F.lit(HIGH_RISK)
    stacked = values_with_segments.select(pairs, "risk_tier", "MonthlyCharges").select(
        "_dim.segment_type", "_dim.segment_value", "risk_tier", "MonthlyCharges")
    return stacked.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        F.count_if(high).cast("long").alias("high_risk_count"),
        F.coalesce(F.sum(F.when(high, F.col("MonthlyCharges").cast("decimal(18,2)"))), F.lit(0))
        .cast("double").alias("revenue_at_risk"),
    )


def cohort_value_summary(values: DataFrame) -> DataFrame:
    high = F.col("risk_tier") == F.lit(HIGH_RISK)
    return values.groupBy(tenure_cohort("tenure").alias("tenure_cohort")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        exact_mean("predicted_cltv").alias("avg_predicted_cltv"),
        money_sum("MonthlyCharges").alias("monthly_revenue"),
        F.count_if(high).cast("long").alias("high_risk_count"),
    ).orderBy("tenure_cohort")


def value_at_risk(values: DataFrame) -> DataFrame:
    """Customers, monthly revenue and lifetime value per tenure cohort and risk tier (null: no tier)."""
    total = lambda c: F.coalesce(money_sum(c), F.lit(0.0))
    return values.groupBy(tenure_cohort("tenure").alias("tenure_cohort"), "risk_tier").agg(
        F.count(F.lit(1)).alias("customer_count"), total("MonthlyCharges").alias("monthly_revenue"),
        total("predicted_cltv").alias("total_predicted_cltv"))


def _deciles(step: float, count: int) -> list[float]:
    return [round(step * i, 10) for i in range(1, count + 1)]


def grouped_quantiles(df: DataFrame, group: str, value: str, qs: list[float], accuracy: int) -> DataFrame:
    """Approximate quantiles per group with the exact group size.

    ``percentile_approx`` keeps a bounded sketch per group that merges
    map-side, so no group is ever sorted whole.
    """
    agg = df.where(col(value).isNotNull() & ~F.isnan(col(value))).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_v"),
        F.count(F.lit(1)).cast("long").alias("n_values"),
    )
    qarr = F.array(*[F.lit(q) for q in qs])
    exploded = agg.select(group, "n_values", F.posexplode("_v").alias("_i", "value"))
    return exploded.select(group, F.element_at(qarr, F.col("_i") + 1).cast("double").alias("q"),
                           "value", "n_values")


def cltv_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of predicted value per tier and over all customers with a value."""
    qs = _deciles(0.1, 9)
    with_value = values.where(F.col("predicted_cltv").isNotNull())
    per_tier = with_value.where(F.col("risk_tier").isNotNull()).select("risk_tier", "predicted_cltv")
    overall = with_value.select(F.lit("All").alias("risk_tier"), "predicted_cltv")
    return grouped_quantiles(per_tier.unionByName(overall), "risk_tier", "predicted_cltv", qs, accuracy)


def score_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1..99 of the current usable score per model version."""
    qs = _deciles(0.01, 99)
    return grouped_quantiles(latest, "model_version", "churn_probability", qs, accuracy)
