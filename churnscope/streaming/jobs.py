"""Streaming jobs of a data folder: the change feed and the score stream run to the end of what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.changefeed import CURRENT_COLUMNS
from churnscope.plans.inputs import load_customers
from churnscope.sources.tables import CHURN_SCORES, SUBSCRIBER_UPDATES, job_dir, read_table, stream_source
from churnscope.streaming.feeds import ScoreStream, SubscriberStateStream, run_stream
from churnscope.operators.value import VALUE_COLUMNS


def _state_stream(spark: SparkSession, data_dir: str, name: str) -> SubscriberStateStream:
    root = job_dir(spark, name, data_dir)
    stream = SubscriberStateStream(spark, load_customers(spark, data_dir).persist(), f"{root}/state")
    schema = read_table(spark, data_dir, SUBSCRIBER_UPDATES).schema
    run_stream(spark, stream_source(data_dir, SUBSCRIBER_UPDATES), schema, f"{root}/checkpoint", stream.handle,
               files_per_batch=None, base_path=data_dir)
    return stream


def _score_stream(spark: SparkSession, data_dir: str, name: str) -> ScoreStream:
    root = job_dir(spark, name, data_dir)
    stream = ScoreStream(spark, load_customers(spark, data_dir).persist(), f"{root}/state")
    schema = read_table(spark, data_dir, CHURN_SCORES).schema
    run_stream(spark, stream_source(data_dir, CHURN_SCORES), schema, f"{root}/checkpoint", stream.handle,
               files_per_batch=None, base_path=data_dir)
    return stream


def stream_subscriber_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _state_stream(spark, data_dir, "stream_subscriber_state").current().select(*CURRENT_COLUMNS)


def stream_churn_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _state_stream(spark, data_dir, "stream_churn_by_segment").report()


def stream_customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_stream(spark, data_dir, "stream_customer_value").values().select(*VALUE_COLUMNS)


def stream_dashboard_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_stream(spark, data_dir, "stream_dashboard_kpis").kpis()
