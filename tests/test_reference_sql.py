"""Jobs against their reference SQL over the smallest tables, compared row for row."""

import math

import duckdb
import pytest

from churnscope.plans import reporting
from churnscope.plans.sql import reference_sql


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("subscribers", "subscriber_updates", "churn_scores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


SUMMED_JOBS = {"survival_curve": reporting.survival_curve_job, "discounted_customer_value": reporting.discounted_customer_value_job}


@pytest.mark.parametrize("name", sorted(SUMMED_JOBS))
def test_job_with_sums_of_fractions_equals_reference_sql(spark, duck, small_dir, name):
    df = SUMMED_JOBS[name](spark, small_dir)
    res = duck.execute(reference_sql()[name])
    assert df.columns == [d[0] for d in res.description]
    found, expected = _sorted(df.collect()), _sorted(res.fetchall())
    assert len(found) == len(expected) > 0
    for a, b in zip(found, expected):
        assert all(x == pytest.approx(y, rel=1e-12, abs=1e-15) if isinstance(x, float) else x == y for x, y in zip(a, b))
