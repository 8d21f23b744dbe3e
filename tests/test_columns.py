from pyspark.sql import functions as F

from churnscope.functions import columns as C
from churnscope.operators import features as feat


def test_clean_number_edge_cases(spark):
    rows = [(" ",), ("25",), ("  1040.50 ",), ("abc",), ("NaN",), ("1d",), (None,), ("1,234.50",),
            ("Infinity",), ("-3.5e2",), ("",), ("5.",), (".5",), ("1e400",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(C.clean_number("t")).collect()]
    assert got == [0.0, 25.0, 1040.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -350.0, 0.0, 5.0, 0.5, 0.0]


def test_cohorts_flags_and_spend_rate(spark):
    # (tenure, TotalCharges, InternetService) -> cleaned, spend rate, new flag, internet flag, cohort
    rows = [
        (0, " ", "No", 0.0, 0.0, 1, 0, "1. 0-6 mo (new)"),
        (0, "25", "DSL", 25.0, 25.0, 1, 1, "1. 0-6 mo (new)"),
        (6, "300", "DSL", 300.0, 50.0, 1, 1, "1. 0-6 mo (new)"),
        (7, "490", "Fiber optic", 490.0, 70.0, 0, 1, "2. 7-12 mo"),
        (12, "600", "DSL", 600.0, 50.0, 0, 1, "2. 7-12 mo"),
        (13, "abc", "DSL", 0.0, 0.0, 0, 1, "3. 13-24 mo"),
        (24, "NaN", "DSL", 0.0, 0.0, 0, 1, "3. 13-24 mo"),
        (25, "1d", "DSL", 0.0, 0.0, 0, 1, "4. 25-48 mo"),
        (48, None, "DSL", 0.0, 0.0, 0, 1, "4. 25-48 mo"),
        (49, "980", "No", 980.0, 20.0, 0, 0, "5. 49+ mo (loyal)"),
        (None, "10", None, 10.0, None, 0, 1, "5. 49+ mo (loyal)"),
    ]
    df = spark.createDataFrame(
        [(f"k{i}", r[0], r[1], r[2]) + ("No",) * 6 for i, r in enumerate(rows)],
        "customerID string, tenure int, TotalCharges string, InternetService string, OnlineSecurity string, "
        "OnlineBackup string, DeviceProtection string, TechSupport string, StreamingTV string, StreamingMovies string")
    out = feat.clean_charges(df).select(
        "customerID", "TotalCharges", *feat.derived_columns(), C.tenure_cohort("tenure").alias("cohort"))
    got = {r["customerID"]: r for r in out.collect()}
    for i, r in enumerate(rows):
        g = got[f"k{i}"]
        assert g["TotalCharges"] == r[3]
        assert g["charges_per_tenure_month"] == r[4]
        assert g["is_new_customer"] == r[5]
        assert g["has_internet"] == r[6]
        assert g["cohort"] == r[7]


def test_value_and_tier(spark):
    rows = [(50.0, 0.0, 0.0, 1500.0, None), (50.0, 0.01, 0.01, 1500.0, "Low Risk"),
            (80.0, 0.3, 0.3, 160.0, "Low Risk"), (80.0, 0.304, 0.3, 157.89, "Medium Risk"),
            (100.0, 0.6, 0.6, 100.0, "Medium Risk"), (100.0, 0.75, 0.75, 80.0, "High Risk"),
            (20.0, 1.0, 1.0, 12.0, "High Risk"), (20.0, None, None, None, None),
            (20.0, 0.6000001, 0.6, 20.0, "High Risk"), (20.0, float("nan"), None, None, None)]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "m double, p double")
    p = C.nan_to_null("p")
    out = df.select(C.round_half_even(p, 2).alias("pr"),
                    C.round_half_even(C.predicted_cltv("m", p), 2).alias("v"),
                    C.risk_tier(p).alias("t")).collect()
    for r, g in zip(rows, out):
        assert g["pr"] == r[2]
        assert g["t"] == r[4]
        if r[3] is None:
            assert g["v"] is None
        elif r[1] != 0.6000001:
            assert g["v"] == r[3]


def test_exact_rates_and_means(spark):
    df = spark.createDataFrame([(1, 8, 12345, 2), (1, 200, -3, 2), (201, 20000, 5, 2), (0, 5, 0, 0)],
                               "k long, n long, s long, c long")
    got = df.select(C.rate_pct("k", "n").alias("r"), C.mean_cents_rounded("s", "c").alias("m")).collect()
    assert [g["r"] for g in got] == [12.5, 0.5, 1.01, 0.0]
    assert [g["m"] for g in got] == [61.73, -0.02, 0.03, None]


def test_yes_is_exact(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("Yes ",), (None,), ("No",)], "x string")
    assert [r[0] for r in df.select(C.yes_flag("x")).collect()] == [1, 0, 0, 0, 0]
    assert df.select(F.lit(1)).count() == 5


def test_include_lowest_tier(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (-0.1,)], "p double")
    assert [r[0] for r in df.select(C.risk_tier("p")).collect()] == [None, "Low Risk", None]
    assert [r[0] for r in df.select(C.risk_tier("p", include_lowest=True)).collect()] == ["Low Risk", "Low Risk", None]
