import datetime as dt

from churnscope.functions.columns import EXPORT_COLUMNS
from churnscope.operators import value
from churnscope.streaming.feeds import ScoreStream, run_stream
from tests.test_updates import BASE_SCHEMA

SCORE_SCHEMA = "customerID string, model_version string, churn_probability double, scored_at timestamp"


def _customer(key, monthly, churn):
    vals = dict.fromkeys(EXPORT_COLUMNS)
    vals.update(customerID=key, tenure=10, MonthlyCharges=monthly, TotalCharges="100.00", Churn=churn)
    return tuple(vals[c] for c in EXPORT_COLUMNS)


def t(day):
    return dt.datetime(2026, 6, day)


# Made-up scores: later batches carry an older score (must not win), NaN, another model and an unknown key.
BATCHES = [
    [("A", "rf_2026_06", 0.9, t(2)), ("B", "rf_2026_06", 0.2, t(2)), ("C", "rf_2026_03", 0.95, t(2))],
    [("A", "rf_2026_06", 0.1, t(1)), ("B", "rf_2026_06", 0.7, t(3)), ("X", "rf_2026_06", 0.9, t(3))],
    [("C", "rf_2026_06", float("nan"), t(4)), ("B", "rf_2026_06", 0.65, t(3)), ("D", "rf_2026_06", 0.61, t(5))],
]


def test_score_stream_equals_batch(spark, tmp_path):
    customers = spark.createDataFrame(
        [_customer("A", 50.0, "Yes"), _customer("B", 80.0, "No"), _customer("C", 20.0, "No"),
         _customer("D", 99.99, "Yes"), _customer("E", 10.0, "No")], BASE_SCHEMA)
    source, state, ckpt = tmp_path / "scores", str(tmp_path / "state"), str(tmp_path / "ckpt")
    all_rows = []
    for i, rows in enumerate(BATCHES):
        all_rows += rows
        spark.createDataFrame(rows, SCORE_SCHEMA).coalesce(1).write.parquet(str(source / f"batch={i}"))
        stream = ScoreStream(spark, customers, state, compact_every=2)
        run_stream(spark, str(source) + "/*", spark.createDataFrame([], SCORE_SCHEMA).schema, ckpt, stream.handle)
    stream = ScoreStream(spark, customers, state, compact_every=2)
    batch_values = value.value_from_scores(customers, spark.createDataFrame(all_rows, SCORE_SCHEMA))
    assert sorted(stream.values().collect()) == sorted(batch_values.collect())
    assert stream.kpis().first() == value.dashboard_kpis(batch_values).first()
    got = {r["customerID"]: (r["churn_probability"], r["risk_tier"]) for r in stream.values().collect()}
    assert got["A"] == (0.9, "High Risk") and got["B"] == (0.7, "High Risk")
    assert got["C"] == (None, None) and got["E"] == (None, None)


def test_small_files_that_wait_together_are_one_batch(spark, tmp_path):
    source, seen = tmp_path / "scores", []
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCORE_SCHEMA).coalesce(1).write.parquet(str(source / f"batch={i}"))
    schema = spark.createDataFrame([], SCORE_SCHEMA).schema
    run_stream(spark, str(source) + "/*", schema, str(tmp_path / "ckpt"), lambda batch, epoch: seen.append(batch.count()), files_per_batch=None)
    assert seen == [sum(map(len, BATCHES))]


def test_a_large_backlog_is_one_batch(spark, tmp_path):
    source, seen = tmp_path / "scores", []
    source.mkdir()
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCORE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"small{i}"))
        small = next((tmp_path / f"small{i}").glob("part-*")).read_bytes()
        footer = 8 + int.from_bytes(small[-8:-4], "little")
        with open(source / f"large{i}.parquet", "wb") as large:  # a hole before the footer makes it large and takes no space
            large.write(small[:-footer])
            large.seek(400_000_000, 1)
            large.write(small[-footer:])
    schema = spark.createDataFrame([], SCORE_SCHEMA).schema
    run_stream(spark, str(source), schema, str(tmp_path / "ckpt"), lambda batch, epoch: seen.append(batch.count()), files_per_batch=None)
    assert seen == [sum(map(len, BATCHES))]
