"""A table replaced atomically by versions, with a commit record per version.

Each version is written to its own folder first; only then is a small commit
record written. Readers follow the newest commit record, so they see either
the old or the new version, never a partial write. The record also carries
progress (such as the highest applied update) so a rerun resumes after it.
Everything goes through Spark readers and writers, so the root can live on
any shared file system the cluster uses.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> dict | None:
        """The newest commit record, or None before the first commit."""
        try:
            records = self.spark.read.text(f"{self.root}/_commits/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # state that can't be read must not be started afresh
                raise
            return None
        commits = [json.loads(r["value"]) for r in records if r["value"].strip()]
        return max(commits, key=lambda c: c["seq"]) if commits else None

    def read(self, part: str = "data") -> DataFrame | None:
        head = self.latest()
        if head is None or part not in head["parts"]:
            return None
        return self.spark.read.parquet(head["parts"][part])

    def commit(self, parts: dict[str, DataFrame], meta: dict | None = None) -> dict:
        """Write each part as a new version, then publish the commit record."""
        head = self.latest()
        seq = 0 if head is None else head["seq"] + 1
        paths = {}
        for name, df in parts.items():
            path = f"{self.root}/v{seq:010d}/{name}"
            # A failed earlier attempt at this version was never published: overwrite it.
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
        record = {"seq": seq, "parts": paths, **(meta or {})}
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.root}/_commits/{seq:010d}")
        return record
