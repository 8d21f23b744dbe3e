from churnscope.functions.columns import EXPORT_COLUMNS
from churnscope.operators.customers import customers, load_counts, quarantined


def _row(key, tenure, churn, total="10.00"):
    base = dict.fromkeys(EXPORT_COLUMNS)
    base.update(customerID=key, tenure=tenure, Churn=churn, TotalCharges=total, MonthlyCharges=20.0,
                SeniorCitizen=0, gender=None)
    return tuple(base[c] for c in EXPORT_COLUMNS)


SCHEMA = ", ".join(f"{c} {'int' if c in ('SeniorCitizen', 'tenure') else 'double' if c == 'MonthlyCharges' else 'string'}"
                   for c in EXPORT_COLUMNS)


def test_repeats_once_and_conflicts_quarantined(spark):
    rows = [
        _row("A", 1, "Yes"), _row("A", 1, "Yes"),          # exact repeat with nulls: kept once
        _row("B", 2, "No"), _row("B", 3, "No"),             # conflicting: quarantined
        _row("C", None, None), _row("C", None, None),       # repeat whose nulls must compare equal
        _row("D", 5, "No"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    keys = sorted(r["customerID"] for r in customers(df).collect())
    assert keys == ["A", "C", "D"]
    q = quarantined(df).collect()
    assert sorted((r["customerID"], r["tenure"], r["n_versions"]) for r in q) == [("B", 2, 2), ("B", 3, 2)]
    c = load_counts(df).first().asDict()
    assert c == {"input_rows": 7, "repeated_rows": 2, "quarantined_rows": 2, "loaded_rows": 3}
