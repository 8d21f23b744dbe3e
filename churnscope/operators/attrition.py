"""Monthly attrition: who was at risk at the start of each month, who left in it, and a model of that chance.

A customer's months between two changes share one state, so changes are first
reduced to one row per customer and month; a busy account is no larger than a
quiet one after that.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import KEY
from churnscope.operators.history import month_number, stays

STATE = ["op", "Churn", "Contract", "tenure", "MonthlyCharges"]
NUMBERS = ["log_changes", "changes_a_month", "months_since_change", "times_left", "months_known", "tenure_months", "charge"]


def customer_months(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per customer at risk and ``month`` (numbered) that the feed spans, with whether it ``left`` in that month.

    The record is the one that held when the month began. Deleted or churned
    customers are not at risk until a change brings them back. A customer left if
    any change in the month deletes it or marks it as churned, even if a later one
    reverts that. The history columns (:data:`NUMBERS`) know only earlier months;
    repeated deliveries count once.
    """
    span = feed.agg(F.min(month_number("changed_at")).alias("first"), F.max(month_number("changed_at")).alias("last")).first()
    first, last = (0, -1) if span["first"] is None else (span["first"], span["last"])
    gone = ~stays(F.col("op"), F.col("Churn"))
    changed = feed.groupBy(KEY, month_number("changed_at").alias("known")).agg(
        F.max(F.struct("changed_at", "update_id", *STATE)).alias("state"), F.count_distinct("update_id").alias("n"), F.max(gone).cast("int").alias("gone"))
    exported = customers.select(KEY, F.lit(first - 1).alias("known"), F.lit("export").alias("op"), *STATE[1:], F.lit(0).cast("long").alias("n"), F.lit(0).alias("gone"))
    months = exported.unionByName(changed.select(KEY, "known", *[f"state.{c}" for c in STATE], "n", "gone"))
    own = Window.partitionBy(KEY).orderBy("known")
    before = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = months.select(
        KEY, "known", *STATE, F.sum("n").over(before).alias("changes"), F.sum("gone").over(before).alias("times_left"),
        F.lead("known").over(own).alias("next"), F.lead("gone").over(own).alias("next_gone"))
    held = spans.where((F.col("known") < last) & stays(F.col("op"), F.col("Churn"))) \
        .withColumn("month", F.explode(F.sequence(F.col("known") + 1, F.coalesce("next", F.lit(last)))))
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    known = F.col("month") - first
    return held.select(
        KEY, "month", "Contract", "MonthlyCharges", F.coalesce(((F.col("month") == F.col("next")) & (F.col("next_gone") == 1)).cast("int"), F.lit(0)).alias("left"),
        F.log1p("changes").alias("log_changes"), (F.col("changes") / F.greatest(known, F.lit(1))).alias("changes_a_month"),
        (F.col("month") - F.col("known")).cast("double").alias("months_since_change"), F.col("times_left").cast("double").alias("times_left"),
        known.cast("double").alias("months_known"), number("tenure").alias("tenure_months"), number("MonthlyCharges").alias("charge"))


def fit_attrition(months: DataFrame) -> PipelineModel:
    """Logistic regression of ``left`` on customer-months; its mean prediction equals the share that left."""
    return Pipeline(stages=[
        StringIndexer(inputCol="Contract", outputCol="contract_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="contract_index", outputCol="contract_flags", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "contract_flags"], outputCol="features"),
        LogisticRegression(labelCol="left", maxIter=100),
    ]).fit(months)


def score_attrition(model: PipelineModel, months: DataFrame) -> DataFrame:
    """Adds ``attrition_probability``, the chance of leaving within the month."""
    return model.transform(months).select(*months.columns, vector_to_array("probability")[1].alias("attrition_probability"))
