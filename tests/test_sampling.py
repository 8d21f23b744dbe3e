import math
import random

import pytest
from pyspark.sql import functions as F
from churnscope.operators import sampling as S


def _labelled(spark, n=1003, share=0.27, seed=1):
    rnd = random.Random(seed)
    return spark.createDataFrame([(f"c{i:05d}", int(rnd.random() < share)) for i in range(n)],
                                 "customerID string, label int")


def test_split_is_exact_and_partition_independent(spark):
    df = _labelled(spark)
    a = S.stratified_split(df, "label", "customerID", 0.2, 42)
    b = S.stratified_split(df.repartition(7), "label", "customerID", 0.2, 42)
    sizes = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count("*").alias("n")).collect()}
    tests = {r["label"]: r["n"] for r in a.where("is_test").groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, n in sizes.items():
        assert tests[label] == math.floor(0.2 * n + 0.5)
    assert sorted(a.collect()) == sorted(b.collect())
    other = S.stratified_split(df, "label", "customerID", 0.2, 7)
    assert sorted(a.collect()) != sorted(other.collect())


def test_folds_balanced(spark):
    df = _labelled(spark)
    f = S.stratified_folds(df, "label", "customerID", 5, 42)
    counts = f.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in counts if r["label"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert f.count() == df.count()


def _points(spark, n, dims, seed, dupes=0):
    rnd = random.Random(seed)
    pts = [[round(rnd.gauss(0, 1) * (10 if d == 0 else 1), 3) for d in range(dims)] for _ in range(n)]
    pts += [list(pts[0]) for _ in range(dupes)]
    cols = [f"f{d}" for d in range(dims)]
    rows = [(f"k{i:04d}", *p) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "customerID string, " + ", ".join(f"{c} double" for c in cols)), rows, cols


def _brute(rows, k):
    out = {}
    for a in rows:
        ds = sorted((sum((x - y) * (x - y) for x, y in zip(a[1:], b[1:])), b[0]) for b in rows if b[0] != a[0])
        out[a[0]] = [(key, math.sqrt(d)) for d, key in ds[:k]]
    return out


def test_synthetic_rows_are_moved_once(spark):
    df, _, cols = _points(spark, 60, 4, 3)
    near = df.select("customerID", F.lit(1).alias("rank"), F.col("customerID").alias("neighbour_customerID"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = S.smote(df, near, cols, 100, k=1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.split("Generate explode")[0].count("Exchange hashpartitioning") == 1
