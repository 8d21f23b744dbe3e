"""Batch jobs over the subscriber export: loading, quality, reports and features.

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame; jobs that publish output also write it under the shared
workspace (see :mod:`churnscope.sources.tables`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import EXPORT_COLUMNS, KEY, is_unparseable
from churnscope.operators import features as feat
from churnscope.operators import reports, survival
from churnscope.operators.customers import quarantined, split_export
from churnscope.operators.segment_search import churn_segments
from churnscope.plans.inputs import load_customers, load_features
from churnscope.sources import exports
from churnscope.sources.tables import job_dir, read_subscribers

log = logging.getLogger(__name__)


def churn_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_segment(load_customers(spark, data_dir))


def adoption_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.adoption_funnel(load_customers(spark, data_dir))


def tenure_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tenure_cohorts(load_customers(spark, data_dir))


def top_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_segments(reports.churn_by_segment(load_customers(spark, data_dir)))


def churn_by_column_job(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return reports.churn_by_column(load_customers(spark, data_dir), columns)


def segment_cohort_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_cohort_matrix(load_customers(spark, data_dir))


def clean_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.clean_charges(load_customers(spark, data_dir)).select(KEY, "TotalCharges")


def derived_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.derived_features(load_customers(spark, data_dir))


def binary_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.binary_encoding(load_customers(spark, data_dir))


def one_hot_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.level_table(load_customers(spark, data_dir))


def one_hot_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = load_customers(spark, data_dir).persist()
    return feat.one_hot_long(base, feat.fit_levels(base))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = load_features(spark, data_dir)
    return features


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = load_features(spark, data_dir)
    return feat.dataset_profile(features)


def subscriber_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column nulls, distinct values, padded text and unparseable charges of the raw export."""
    raw = read_subscribers(spark, data_dir)
    text_cols = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in EXPORT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
        if c in text_cols:
            aggs.append(F.count_if(F.col(c).rlike(r"^\s|\s$")).alias(f"{c}__padded"))
    aggs.append(F.count_if(is_unparseable("TotalCharges")).alias("TotalCharges__unparseable"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"{c}__nulls").cast("long").alias("null_count"),
            F.col(f"{c}__distinct").cast("long").alias("distinct_values"),
            (F.col(f"{c}__padded") if c in text_cols else F.lit(None)).cast("long").alias("padded_count"),
            (F.col("TotalCharges__unparseable") if c == "TotalCharges" else F.lit(None)).cast("long")
            .alias("unparseable_count"),
        ) for c in EXPORT_COLUMNS
    ]))
    return wide.select(rows.alias("_r")).select("_r.*")


def quarantined_subscribers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined(read_subscribers(spark, data_dir))


def load_subscribers_job(spark: SparkSession, data_dir: str, table: str = "customers") -> DataFrame:
    """Replace the named table with the loaded customers; quarantined rows go to a side table.

    The export is shuffled once into distinct versions; the loaded table, the
    quarantine and the counts all come from that. Returns the row counts of
    the load.
    """
    versions, loaded, held, counts = split_export(read_subscribers(spark, data_dir))
    versions.persist()
    try:
        out = job_dir(spark, "load_subscribers", data_dir)
        exports.replace_table(spark, feat.clean_charges(loaded), table, f"{out}/{table}")
        exports.write_parquet(held, f"{out}/{table}_quarantine")
        result = counts.first()
    finally:
        versions.unpersist()
    log.info("loaded %s", result.asDict())
    return spark.createDataFrame([tuple(result)], counts.schema)


def named_table_query_job(spark: SparkSession, data_dir: str, table: str = "customers") -> DataFrame:
    """SQL with a common table expression over the named customer table."""
    load_subscribers_job(spark, data_dir, table)
    return spark.sql(CONTRACT_TOTALS_SQL.format(table=table))


# Customers and summed cleaned charges per contract, over the named table.
CONTRACT_TOTALS_SQL = """
WITH per_customer AS (
    SELECT Contract, TotalCharges FROM {table}
)
SELECT Contract,
       COUNT(*) AS customer_count,
       ROUND(SUM(TotalCharges), 2) AS total_charges
FROM per_customer
GROUP BY Contract
"""


def csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV with shuffled columns, read it back by header name."""
    raw = read_subscribers(spark, data_dir)
    shuffled = [EXPORT_COLUMNS[i] for i in exports.SHUFFLED_ORDER]
    path = f"{job_dir(spark, 'csv_round_trip', data_dir)}/subscribers_csv"
    exports.write_csv(raw.select(*shuffled), path)
    back = exports.read_export_csv(spark, path)
    return back.select(KEY, "tenure", "MonthlyCharges", "TotalCharges", "Churn", "Contract")


def feature_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features, levels = load_features(spark, data_dir)
    path = f"{job_dir(spark, 'feature_round_trip', data_dir)}/features"
    exports.write_feature_table(features, levels, path)
    back, _ = exports.read_feature_table(spark, path)
    return back


def descriptive_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the named table, build the three reports, export them as CSV and log the top segments."""
    load_subscribers_job(spark, data_dir)
    base = load_customers(spark, data_dir).persist()
    drivers = reports.churn_by_segment(base)
    out = job_dir(spark, "descriptive_reports", data_dir)
    exports.write_report_csv(drivers, f"{out}/churn_by_segment")
    exports.write_report_csv(reports.adoption_funnel(base), f"{out}/service_adoption_funnel")
    exports.write_report_csv(reports.tenure_cohorts(base), f"{out}/cohort_retention")
    for row in reports.top_segments(drivers).collect():
        log.info("top segment %s", row.asDict())
    return drivers


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    """Where the feature table of a data folder is stored."""
    return f"{job_dir(spark, 'build_feature_table', data_dir)}/features"


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table with its key and its levels beside it; log its shape."""
    features, levels = load_features(spark, data_dir)
    path = feature_table_path(spark, data_dir)
    exports.write_feature_table(features, levels, path)
    back, _ = exports.read_feature_table(spark, path)
    log.info("feature table: %d rows, %d features", back.count(), len(feat.feature_names(back)))
    return back


def survival_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers that remain after each month of tenure, per contract."""
    return survival.survival_curve(load_customers(spark, data_dir))


def discounted_customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every current customer by the stay that the contract lets expect."""
    return survival.discounted_value(load_customers(spark, data_dir))


def churn_segment_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three attributes with unusually high churn."""
    return churn_segments(load_customers(spark, data_dir))
