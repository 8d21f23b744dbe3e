"""Batch jobs over outside scores: attaching, coverage, value rows, tiers and dashboard figures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import GROSS_MARGIN, KEY, is_yes, risk_tier, round_half_even
from churnscope.operators import history, metrics, scores, value
from churnscope.operators.reports import adoption_funnel, churn_by_segment, tenure_cohorts
from churnscope.plans.inputs import (
    load_customers,
    load_scored_rows,
    load_value_rows,
    load_value_rows_with_segments,
)
from churnscope.sources import exports
from churnscope.sources.tables import job_dir, read_scores, read_updates

log = logging.getLogger(__name__)


def attach_scores_job(spark: SparkSession, data_dir: str,
                      model_version: str = scores.CURRENT_MODEL) -> DataFrame:
    return scores.attach_scores(load_customers(spark, data_dir), read_scores(spark, data_dir), model_version)


def latest_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.latest_scores(read_scores(spark, data_dir))


def score_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_coverage(load_customers(spark, data_dir), read_scores(spark, data_dir))


def export_value_from_scores_job(spark: SparkSession, data_dir: str, margin: float = GROSS_MARGIN) -> DataFrame:
    """Value rows from outside scores, exported as CSV, with the tier summary logged."""
    values = load_value_rows(spark, data_dir, margin=margin).persist()
    exports.write_csv(values, f"{job_dir(spark, 'export_value_from_scores', data_dir)}/cltv_by_customer")
    report_tiers(values)
    return values


def report_tiers(values: DataFrame) -> None:
    for row in value.tier_summary(values).collect():
        log.info("tier %s", row.asDict())
    log.info("high risk revenue %s", value.dashboard_kpis(values).first()["revenue_at_risk"])


def tier_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.tier_summary(load_value_rows(spark, data_dir))


def tier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.tier_counts(load_value_rows(spark, data_dir))


def dashboard_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.dashboard_kpis(load_value_rows(spark, data_dir))


def call_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.call_list(load_value_rows(spark, data_dir))


def call_list_by_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.call_list_by_group(load_value_rows_with_segments(spark, data_dir), "Contract")


def value_vs_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.value_vs_risk(load_value_rows(spark, data_dir))


def high_risk_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.high_risk(load_value_rows(spark, data_dir))


def revenue_at_risk_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.revenue_at_risk_by_segment(load_value_rows_with_segments(spark, data_dir))


def cohort_value_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.cohort_value_summary(load_value_rows(spark, data_dir))


def value_at_risk_by_cohort_and_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lifetime value crossed by cohort and tier, to split a retention budget."""
    return value.value_at_risk(load_value_rows(spark, data_dir))


def attrition_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers whom a model rated risky did leave in the 30 days after."""
    return history.attrition_after_scores(load_customers(spark, data_dir), read_updates(spark, data_dir), read_scores(spark, data_dir))


def cltv_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.cltv_quantiles(load_value_rows(spark, data_dir))


def score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = scores.latest_scores(read_scores(spark, data_dir))
    return value.score_quantiles(latest)


def dashboard_csv_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports and the value table as CSV folders; returns what was written."""
    base = load_customers(spark, data_dir).persist()
    values = value.value_from_scores(base, read_scores(spark, data_dir))
    out = job_dir(spark, "dashboard_csv_exports", data_dir)
    written = []
    for name, df in (("churn_by_segment", churn_by_segment(base)),
                     ("service_adoption_funnel", adoption_funnel(base)),
                     ("cohort_retention", tenure_cohorts(base))):
        exports.write_report_csv(df, f"{out}/{name}")
        written.append(name)
    exports.write_csv(values, f"{out}/cltv_by_customer")
    written.append("cltv_by_customer")
    files = spark.createDataFrame([(n, f"{out}/{n}") for n in written], "export string, path string")
    counts = [spark.read.options(**exports.CSV_READ_OPTIONS).csv(f"{out}/{n}")
              .agg(F.lit(n).alias("export"), F.count(F.lit(1)).cast("long").alias("rows")) for n in written]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return files.join(total, "export")


def class_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_prediction(load_scored_rows(spark, data_dir))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(load_scored_rows(spark, data_dir)).select("roc_auc", "n_rows", "n_positive")


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = metrics.with_prediction(load_scored_rows(spark, data_dir))
    return metrics.confusion_long(metrics.confusion_counts(scored))


def class_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = metrics.with_prediction(load_scored_rows(spark, data_dir))
    return metrics.class_report(metrics.confusion_counts(scored))


def fold_auc_summary_job(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Exact ROC-AUC of the given score per stratified fold."""
    from churnscope.operators.sampling import stratified_folds

    folded = stratified_folds(load_scored_rows(spark, data_dir), "label", KEY, n_folds, seed)
    aucs = metrics.roc_auc(folded, groups=["fold"])
    return aucs.select(F.col("fold").cast("int"), "n_rows", "n_positive",
                       round_half_even("roc_auc", 4).alias("roc_auc")).orderBy("fold")


def roc_auc_by_model_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of every model version over the customers it scored usably."""
    base = load_customers(spark, data_dir)
    latest = scores.latest_scores(read_scores(spark, data_dir))
    usable = latest.withColumn("p", F.nanvl("churn_probability", F.lit(None).cast("double")))
    labels = base.select(KEY, is_yes("Churn").cast("int").alias("label"))
    rows = usable.join(labels, KEY, "left").select("model_version", "label", "p")
    return metrics.roc_auc(rows, groups=["model_version"])


def score_drift_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the current model moved risk, compared with the previous one."""
    return scores.score_drift(load_customers(spark, data_dir), read_scores(spark, data_dir))


def tier_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and monthly charges moving between tiers from the older to the current model."""
    base = load_customers(spark, data_dir).select(KEY, "MonthlyCharges")
    raw = read_scores(spark, data_dir)
    old = scores.latest_scores(raw.where(F.col("model_version") == scores.PREVIOUS_MODEL), (KEY,))
    new = scores.latest_scores(raw.where(F.col("model_version") == scores.CURRENT_MODEL), (KEY,))
    pairs = old.select(KEY, risk_tier("churn_probability").alias("old_tier")).join(
        new.select(KEY, risk_tier("churn_probability").alias("new_tier")), KEY).join(base, KEY)
    return pairs.groupBy("old_tier", "new_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        F.coalesce(F.sum(F.col("MonthlyCharges").cast("decimal(18,2)")), F.lit(0)).cast("double")
        .alias("monthly_charges"),
    )


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_calibration(load_scored_rows(spark, data_dir))
