"""Classification metrics over scored rows: exact ROC-AUC, confusion matrix, per-class report.

Exact ROC-AUC needs, for every positive, the number of negatives scoring
below it. Rows are first reduced to one row per distinct score (a map-side
combined aggregation). Scores that agree in their first bits form a range:
each range is ordered on its own, and a table of totals per range supplies the
negatives of all lower ranges. The number of ranges grows with the scores up to
a fixed size, which one task can order, so no task ever sorts the whole table.
Integer counts keep the result independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import KEY, LABEL, is_yes, round_half_even
from churnscope.operators.scores import CURRENT_MODEL, current_scores

RANGE_BITS = 17  # at most 65,536 ranges between a score and its double
CLASS_NAMES = {0: "No Churn", 1: "Churn"}


def scored_rows(customers: DataFrame, scores: DataFrame, model_version: str = CURRENT_MODEL) -> DataFrame:
    """Customers with a usable current score: customerID, label, p."""
    labels = customers.select(KEY, is_yes(LABEL).cast("int").alias("label"))
    current = current_scores(scores, model_version).where(F.col("churn_probability").isNotNull())
    return labels.join(current, KEY).select(KEY, "label", F.col("churn_probability").alias("p"))


def with_prediction(df: DataFrame, p: str = "p", cut: float = 0.5) -> DataFrame:
    """Likelier class: 1 only when p is above the cut (a tie gives 0)."""
    return df.withColumn("prediction", (F.col(p) > F.lit(cut)).cast("int"))


def leading_bits(x: F.Column, bits: int) -> F.Column:
    """A double rounded to its first ``bits`` significant bits; a larger number never gets a smaller result.

    The high part of Veltkamp's splitting. Numbers too large for it stay as they are.
    """
    scaled = x * F.lit(float(2 ** (53 - bits) + 1))
    return F.when(F.abs(x) < F.lit(2.0 ** 900), scaled - (scaled - x)).otherwise(x)


def roc_auc(df: DataFrame, label: str = "label", score: str = "p",
            groups: list[str] | None = None, range_bits: int = RANGE_BITS) -> DataFrame:
    """Exact ROC-AUC per group: ties count half; null when a class is empty.

    Rows without a score only keep their group in the result. Without groups
    there is always one row, also for an empty table.

    Returns the group columns, ``n_rows``, ``n_positive`` and ``roc_auc``.
    """
    groups = list(groups or [])
    gk = groups or ["_all"]
    base = df if groups else df.withColumn("_all", F.lit(0))
    per_score = base.groupBy(*gk, score).agg(
        F.count_if((F.col(label) == 1) & F.col(score).isNotNull()).alias("_pos"),
        F.count_if((F.col(label) == 0) & F.col(score).isNotNull()).alias("_neg"),
    )
    ranged = per_score.withColumn("_range", F.coalesce(leading_bits(F.col(score).cast("double"), range_bits), F.lit(0.0)))
    totals = ranged.groupBy(*gk, "_range").agg(F.sum("_neg").alias("_range_neg"))
    before = Window.partitionBy(*gk).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*gk, "_range", F.coalesce(F.sum("_range_neg").over(before), F.lit(0))
                            .alias("_neg_before_range"))
    inside = Window.partitionBy(*gk, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.withColumn("_neg_inside", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    joined = below.join(offsets, [*gk, "_range"])
    # Twice the Mann-Whitney statistic, an exact integer that can exceed a bigint.
    twice_below = F.lit(2) * (F.col("_neg_before_range") + F.col("_neg_inside")) + F.col("_neg")
    twice_u = F.sum(F.col("_pos").cast("decimal(18,0)") * twice_below.cast("decimal(19,0)"))
    agg = (joined.groupBy(*groups) if groups else joined).agg(
        twice_u.alias("_u2"), F.coalesce(F.sum("_pos"), F.lit(0)).alias("_p"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_u2").cast("double") / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")))
    return agg.select(*groups, (F.col("_p") + F.col("_n")).cast("long").alias("n_rows"),
                     F.col("_p").cast("long").alias("n_positive"), auc.alias("roc_auc"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     groups: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp in one aggregation; an empty cell is 0."""
    y, yhat = F.col(label), F.col(prediction)
    aggs = [
        F.count_if((y == 0) & (yhat == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).cast("long").alias("tp"),
    ]
    return df.groupBy(*(groups or [])).agg(*aggs)


def confusion_long(counts: DataFrame) -> DataFrame:
    """The four cells as rows named by class."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(CLASS_NAMES[a]).alias("actual"), F.lit(CLASS_NAMES[p]).alias("predicted"),
                 F.col(name).alias("count"))
        for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    ]))
    return counts.select(cells.alias("_c")).select("_c.actual", "_c.predicted", "_c.count")


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def class_report_columns(places: int = 3) -> list[F.Column]:
    """precision, recall and F1 per class from the four counts, each 0 where undefined."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    out = []
    for name, p, r in (("no_churn", p0, r0), ("churn", p1, r1)):
        out += [round_half_even(p, places).alias(f"precision_{name}"),
                round_half_even(r, places).alias(f"recall_{name}"),
                round_half_even(_f1(p, r), places).alias(f"f1_{name}")]
    return out


def class_report(counts: DataFrame) -> DataFrame:
    wide = counts.select(*class_report_columns())
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("class"), F.col(f"precision_{name}").alias("precision"),
                 F.col(f"recall_{name}").alias("recall"), F.col(f"f1_{name}").alias("f1"))
        for name in ("no_churn", "churn")
    ]))
    return wide.select(rows.alias("_r")).select("_r.*")


def score_calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Observed churn against mean predicted probability in equal-width bands."""
    band = F.least(F.floor(F.col("p") * F.lit(bands)), F.lit(bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        # Exact decimal sum: the mean does not depend on partitioning.
        F.try_divide(F.sum(F.col("p").cast("decimal(30,15)")).cast("double"), F.count("p"))
        .alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("churn_share"),
    ).orderBy("band")
