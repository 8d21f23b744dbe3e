"""How long customers stay: survival curves per contract, and customer value discounted over the expected stay.

Customers who are still there tell only that they stayed at least this long.
They count as at risk up to their tenure and never as lost (the Kaplan-Meier
estimate). All steps after the first count work on one row per contract and
month of tenure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import GROSS_MARGIN, KEY, is_yes

HORIZON_MONTHS = 36
DISCOUNT_RATE = 0.10


def with_contract(customers: DataFrame) -> DataFrame:
    """Customers with a known tenure, and their contract without outer spaces and in lower case."""
    return customers.where("tenure >= 0").withColumn("contract_group", F.lower(F.trim("Contract")))


def survival_curve(customers: DataFrame) -> DataFrame:
    """Share of customers that remain after each month of tenure, per contract; a null contract is a group of its own."""
    ended = with_contract(customers).groupBy("contract_group", "tenure").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(is_yes("Churn")).alias("left_count"))
    months = ended.groupBy("contract_group").agg(F.max("tenure").alias("longest")) \
        .select(F.col("contract_group").alias("contract"), F.explode(F.sequence(F.lit(0), "longest")).alias("month"))
    same = F.col("contract").eqNullSafe(F.col("contract_group")) & (F.col("month") == F.col("tenure"))
    filled = months.join(ended, same, "left").select(
        "contract", F.col("month").alias("tenure"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "left_count")])
    by_month = Window.partitionBy("contract").orderBy("tenure")
    at_risk = F.sum("ended").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = filled.withColumn("at_risk", at_risk).withColumn("loss_rate", F.col("left_count") / F.col("at_risk"))
    remaining = F.product(1 - F.col("loss_rate")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rated.select("contract", "tenure", "at_risk", "left_count", "loss_rate", remaining.alias("share_remaining"))


def discounted_value(customers: DataFrame, horizon: int = HORIZON_MONTHS, margin: float = GROSS_MARGIN,
                     discount: float = DISCOUNT_RATE) -> DataFrame:
    """Expected months and discounted margin of every customer who has not left, over the next ``horizon`` months.

    Months beyond the longest tenure of a contract take its mean loss rate: customers lost per month served.
    """
    known = with_contract(customers)
    beyond = known.groupBy("contract_group").agg(
        (F.count_if(is_yes("Churn")) / F.sum(F.col("tenure").cast("long") + 1)).alias("mean_loss"))
    curve = survival_curve(customers).select("contract", F.col("tenure").alias("month"), "loss_rate")
    ahead = known.where(~is_yes("Churn")).select("contract_group", "tenure").distinct() \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.join(curve, F.col("contract_group").eqNullSafe(F.col("contract")) & (F.col("tenure") + F.col("k") == F.col("month")), "left") \
        .select(F.col("contract_group").alias("group"), "tenure", "k", "loss_rate")
    ahead = ahead.join(beyond, F.col("group").eqNullSafe(F.col("contract_group")))
    following = Window.partitionBy("group", "tenure").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stay = F.product(1 - F.coalesce("loss_rate", "mean_loss")).over(following)
    stays = ahead.select("group", F.col("tenure").alias("since"), "k", stay.alias("stay")).groupBy("group", "since").agg(
        F.sum("stay").alias("expected_months"), F.sum(F.col("stay") / F.pow(F.lit(1 + discount), F.col("k") / 12)).alias("discounted_months"))
    staying = known.where(~is_yes("Churn")).select(KEY, "contract_group", "tenure", "MonthlyCharges")
    return staying.join(stays, F.col("contract_group").eqNullSafe(F.col("group")) & (F.col("tenure") == F.col("since"))).select(
        KEY, F.col("contract_group").alias("contract"), "tenure", "expected_months",
        (F.col("MonthlyCharges") * margin * F.col("discounted_months")).alias("discounted_value"))
