"""Shared pieces of the corpus operators: stored intermediate tables and bounded blocks of text."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from churnscope.sources.tables import workspace_root


def scratch_path(spark, name: str) -> str:
    """A new folder name in the cluster's shared folder, never used before."""
    return f"{workspace_root(spark)}/churnscope/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later reads then neither repeat the work behind the table nor depend on
    the executors that did it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_blocks(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in order, as lists of Python strings of bounded total size (a longer text comes alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop
