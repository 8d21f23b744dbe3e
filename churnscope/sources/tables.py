"""Parquet tables of a data folder and the shared workspace for job output."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

SUBSCRIBERS = "subscribers"
SUBSCRIBER_UPDATES = "subscriber_updates"
CHURN_SCORES = "churn_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern for streaming one table of a data folder.

    The file stream source watches folders or patterns; a one-alternative
    brace pattern lets it read a single delivered table file, with the data
    folder as its base path. A folder of arriving files is passed as is.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBERS)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBER_UPDATES)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHURN_SCORES)


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for job output and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; without that setting the
    SQL warehouse folder is used, which is also visible to every executor.
    """
    conf = spark.conf
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{workspace_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """The stable output folder of one job over one data folder.

    Reruns over the same data folder replace its output or resume its stored
    state; another data folder gets a folder of its own.
    """
    base = f"{workspace_root(spark)}/churnscope/{job}"
    if data_dir is None:
        return base
    scope = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{scope}"
