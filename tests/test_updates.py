import datetime as dt

from pyspark.sql import functions as F

from churnscope.functions.columns import EXPORT_COLUMNS
from churnscope.streaming.feeds import SubscriberStateStream, run_stream

IMAGE = [c for c in EXPORT_COLUMNS if c != "customerID"]
TYPES = {"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"}
FEED_SCHEMA = ("update_id bigint, customerID string, op string, changed_at timestamp, ingested_at timestamp, "
               + ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in IMAGE))
BASE_SCHEMA = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in EXPORT_COLUMNS)


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def base_row(key, tenure):
    vals = dict.fromkeys(EXPORT_COLUMNS)
    vals.update(customerID=key, tenure=tenure, Contract="Month-to-month", Churn="No", MonthlyCharges=10.0)
    return tuple(vals[c] for c in EXPORT_COLUMNS)


def change(uid, key, op, changed, ingested, tenure):
    img = dict.fromkeys(IMAGE)
    if op != "delete":
        img.update(tenure=tenure, Contract="Two year", Churn="Yes", MonthlyCharges=20.0)
    return (uid, key, op, changed, ingested, *[img[c] for c in IMAGE])


FEED = [
    change(1, "A", "update", t(2), t(2), 5),
    change(2, "A", "update", t(3), t(3), 6),
    change(3, "A", "update", t(1), t(10), 99),    # late and older: must not win
    change(3, "A", "update", t(1), t(10), 99),    # delivered twice
    change(4, "B", "delete", t(4), t(4), None),
    change(5, "C", "insert", t(5), t(5), 1),
    change(6, "D", "update", t(6), t(6), 7),
    change(7, "D", "update", t(6), t(6, 1), 8),   # same change time: larger update_id wins
]


def _state(rows):
    return sorted((r["customerID"], r["tenure"], r["last_update_id"]) for r in rows)


EXPECTED = [("A", 6, 2), ("C", 1, 5), ("D", 8, 7), ("E", 3, None)]


def test_stream_survives_restart(spark, tmp_path):
    base = spark.createDataFrame([base_row(k, i) for i, k in enumerate("ABDE")], BASE_SCHEMA)
    source = tmp_path / "feed"
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    # Deliver the feed in ingestion order as three files, restarting the stream in between.
    parts = [feed.where("update_id <= 2"), feed.where("update_id between 3 and 5"), feed.where("update_id > 5")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(source / f"batch={i}"))
        stream = SubscriberStateStream(spark, base, state)
        run_stream(spark, str(source) + "/*", feed.schema, ckpt, stream.handle)
    stream = SubscriberStateStream(spark, base, state)
    assert _state(stream.current().collect()) == EXPECTED
    report = {(r["segment_type"], r["segment_value"]): r["customer_count"] for r in stream.report().collect()}
    assert report[("Contract Type", "Two year")] == 3
    assert report[("Contract Type", "Month-to-month")] == 1


def test_a_batch_is_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(value):
        reads.add(1)
        return True

    base = spark.createDataFrame([base_row(k, i) for i, k in enumerate("ABDE")], BASE_SCHEMA)
    stream = SubscriberStateStream(spark, base, str(tmp_path / "state"))
    stream.handle(spark.createDataFrame(FEED, FEED_SCHEMA).where(counted("update_id")), 0)
    assert reads.value == len(FEED)
    assert stream.table.latest()["max_update_id"] == 7 and _state(stream.current().collect()) == EXPECTED
