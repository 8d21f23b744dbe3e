"""Search all combinations of customer attributes for segments with unusually high churn.

A segment can only be large enough if each wider segment around it is. So the
search goes from one condition to two and three, and looks only at customers'
conditions that were frequent before. At most 1 / ``least_share`` segments of
one set of columns can be large enough, so the tables of found segments stay
small however many customers there are.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import EXPORT_COLUMNS, KEY, is_yes
from churnscope.sources.tables import ensure_checkpoint_dir

ATTRIBUTES = [c for c in EXPORT_COLUMNS if c not in (KEY, "tenure", "MonthlyCharges", "TotalCharges", "Churn")]

# All ways to pick one, two or three of a customer's conditions, in their order.
CHOICES = {
    1: "transform(conditions, a -> array(a))",
    2: "flatten(transform(conditions, (a, i) -> transform(slice(conditions, i + 2, size(conditions)), b -> array(a, b))))",
    3: "flatten(flatten(transform(conditions, (a, i) -> transform(slice(conditions, i + 2, size(conditions)), (b, j) -> "
       "transform(slice(conditions, i + j + 3, size(conditions)), c -> array(a, b, c))))))",
}


def churn_segments(customers: DataFrame, least_share: float = 0.01, least_lift: float = 1.5) -> DataFrame:
    """Every segment of one to three conditions that is large, has high churn, and more churn than each wider segment.

    A segment holds at least ``least_share`` of all customers and has at least
    ``least_lift`` times their churn rate. A null is no condition.
    """
    conditions = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ATTRIBUTES]))
    # Customers who agree in all attributes are counted once for all.
    profiles = customers.groupBy(conditions.alias("conditions")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(is_yes("Churn")).alias("churned")).persist()
    total = profiles.agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned")).first()
    everyone, lost = total["customers"] or 0, total["churned"] or 0

    wider = customers.sparkSession.createDataFrame([([], everyone, lost)], "segment array<string>, customers long, churned long")
    least = int((Decimal(str(least_share)) * everyone).to_integral_value(ROUND_CEILING))
    ensure_checkpoint_dir(customers.sparkSession)
    left, found = profiles, []
    for size, choices in CHOICES.items():
        large = left.select(F.explode(F.expr(choices)).alias("segment"), "customers", "churned").groupBy("segment") \
            .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned")) \
            .where(F.col("customers") >= least).checkpoint()
        around = large.select("*", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("dropped")) \
            .withColumn("around", F.filter("segment", lambda _, i: i != F.col("dropped")))
        outer = wider.select(F.col("segment").alias("around"), F.col("customers").alias("outer_customers"), F.col("churned").alias("outer_churned"))
        exact = lambda a, b: F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")
        more = exact("churned", "outer_customers") > exact("outer_churned", "customers")
        found.append(around.join(outer, "around").groupBy("segment", "customers", "churned").agg(F.every(more).alias("more")).where("more"))
        if size == 1:  # conditions that are rare on their own are rare in every combination
            frequent = [r["segment"][0] for r in large.select("segment").collect()]
            known = F.array(*map(F.lit, frequent)) if frequent else F.array().cast("array<string>")
            kept = F.filter("conditions", lambda c: F.array_contains(known, c))
            left = profiles.select(kept.alias("conditions"), "customers", "churned").groupBy("conditions") \
                .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"))
        wider = large
    profiles.unpersist()
    lift = (F.col("churned") / F.col("customers")) / F.lit(lost / everyone if lost else None).cast("double")
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    high = whole("churned") * F.lit(Decimal(everyone)) >= whole("customers") * F.lit(Decimal(str(least_lift)) * lost)
    return reduce(DataFrame.unionByName, found).where(high).select(
        F.array_join("segment", " & ").alias("segment"), F.size("segment").alias("conditions"),
        F.col("customers").alias("customer_count"), F.col("churned").alias("churned_count"), lift.alias("lift"))
