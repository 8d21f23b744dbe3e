"""Shared inputs of the jobs: trusted customers, features, value rows and scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.functions.columns import GROSS_MARGIN, KEY
from churnscope.operators import features as feat
from churnscope.operators.customers import customers
from churnscope.operators.metrics import scored_rows
from churnscope.operators.model import feature_rows
from churnscope.operators.scores import CURRENT_MODEL
from churnscope.operators.value import value_from_scores
from churnscope.sources.tables import read_scores, read_subscribers


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers: exact repeats once, conflicting keys left out."""
    return customers(read_subscribers(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.Levels]:
    """The feature table with the levels learned from the same customers."""
    base = load_customers(spark, data_dir).persist()
    levels = feat.fit_levels(base)
    return feat.feature_table(base, levels), levels


def load_training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    features, _ = load_features(spark, data_dir)
    rows, names = feature_rows(features)
    return rows, names


def load_value_rows(spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL,
                    margin: float = GROSS_MARGIN) -> DataFrame:
    return value_from_scores(load_customers(spark, data_dir), read_scores(spark, data_dir), model_version, margin)


def load_value_rows_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value rows plus the raw segment columns of each customer."""
    base = load_customers(spark, data_dir)
    values = value_from_scores(base, read_scores(spark, data_dir))
    segs = base.select(KEY, "Contract", "PaymentMethod", "InternetService")
    return values.join(segs, KEY)


def load_scored_rows(spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL) -> DataFrame:
    return scored_rows(load_customers(spark, data_dir), read_scores(spark, data_dir), model_version)
