"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 columns of the subscriber export, in export order.
EXPORT_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]
INT_COLUMNS = ["SeniorCitizen", "tenure"]
DOUBLE_COLUMNS = ["MonthlyCharges"]

KEY = "customerID"
LABEL = "Churn"

# The six optional add-on services counted by the adoption funnel.
ADDON_SERVICES = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies",
]
# Yes/No columns encoded as 0/1 (the label included).
BINARY_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
# Multi-level columns one-hot encoded with the first sorted level dropped.
CATEGORICAL_COLUMNS = [
    "gender", "MultipleLines", "InternetService", "Contract", "PaymentMethod",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies",
]
# Segment dimensions of the churn driver report: (label, column).
SEGMENT_DIMENSIONS = [
    ("Contract Type", "Contract"),
    ("Payment Method", "PaymentMethod"),
    ("Internet Service", "InternetService"),
]

# Tenure cohorts: inclusive upper bound in months and label; the last is open.
TENURE_COHORTS = [
    (6, "1. 0-6 mo (new)"),
    (12, "2. 7-12 mo"),
    (24, "3. 13-24 mo"),
    (48, "4. 25-48 mo"),
]
LOYAL_COHORT = "5. 49+ mo (loyal)"

# Risk tiers over the churn probability, right-closed: (lower, upper, label).
RISK_TIERS = [
    (0.0, 0.3, "Low Risk"),
    (0.3, 0.6, "Medium Risk"),
    (0.6, 1.0, "High Risk"),
]
RISK_TIER_ORDER = [label for _, _, label in RISK_TIERS]
HIGH_RISK = "High Risk"

GROSS_MARGIN = 0.60
PROBABILITY_FLOOR = 0.02

# A decimal number: optional sign, digits, optional fraction, optional exponent, and nothing behind it (not even a line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_yes(c: str | Column) -> Column:
    """True only for the exact text ``Yes``; null, ``yes`` or ``Yes `` are false."""
    return col(c).eqNullSafe(F.lit("Yes"))


def yes_flag(c: str | Column) -> Column:
    return is_yes(c).cast("int")


def clean_number(c: str | Column) -> Column:
    """Text to double: trimmed decimal numbers parse, anything else becomes 0.

    Blank, ``NA``, ``NaN``, ``Infinity``, ``1,234.50`` and the like are 0;
    the result is never null.
    """
    text = F.trim(col(c))
    parsed = text.try_cast("double")
    ok = text.rlike(NUMBER_PATTERN) & parsed.isNotNull() & (F.abs(parsed) < F.lit(float("inf")))
    return F.when(ok, parsed).otherwise(F.lit(0.0))


def is_unparseable(c: str | Column) -> Column:
    """Non-null text that :func:`clean_number` cannot read as a number."""
    text = F.trim(col(c))
    return col(c).isNotNull() & ~F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def addon_count(columns: list[str] = ADDON_SERVICES) -> Column:
    total = yes_flag(columns[0])
    for c in columns[1:]:
        total = total + yes_flag(c)
    return total.cast("int")


def tenure_cohort(c: str | Column = "tenure") -> Column:
    """Cohort label; bounds are inclusive and a null tenure is loyal."""
    t = col(c)
    expr = None
    for upper, label in TENURE_COHORTS:
        expr = F.when(t <= upper, label) if expr is None else expr.when(t <= upper, label)
    return expr.otherwise(LOYAL_COHORT)


def risk_tier(p: str | Column, include_lowest: bool = False) -> Column:
    """Right-closed tiers over (0, 0.3], (0.3, 0.6], (0.6, 1]; anything else is null.

    With ``include_lowest`` a probability of exactly 0 falls in the lowest tier.
    """
    p = col(p)
    expr = None
    for i, (lower, upper, label) in enumerate(RISK_TIERS):
        above = (p >= lower) if (include_lowest and i == 0) else (p > lower)
        cond = above & (p <= upper) & ~F.isnan(p)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def tier_order(c: str | Column = "risk_tier") -> Column:
    expr = None
    for i, label in enumerate(RISK_TIER_ORDER):
        expr = F.when(col(c) == label, i) if expr is None else expr.when(col(c) == label, i)
    return expr.otherwise(len(RISK_TIER_ORDER))


def nan_to_null(c: str | Column) -> Column:
    return F.when(F.isnan(col(c)), F.lit(None).cast("double")).otherwise(col(c))


def predicted_cltv(monthly: str | Column, p: str | Column,
                   margin: float = GROSS_MARGIN, floor: float = PROBABILITY_FLOOR) -> Column:
    """Monthly margin over the floored churn probability; null if either input is."""
    p = col(p)
    floored = F.when(p < floor, F.lit(floor)).otherwise(p)
    return (col(monthly) * F.lit(margin)) / floored


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: the array-rounding rule for doubles."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact (no floating point)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def rate_pct(hits: str | Column, total: str | Column) -> Column:
    """``100 * hits / total`` rounded half away from zero to 2 places, exactly.

    Integer arithmetic avoids the double-rounding a floating percentage has
    near ties; ``total`` is a positive count.
    """
    h = col(hits).cast("long")
    n = col(total).cast("long")
    return int_div(h * F.lit(20000) + n, n * F.lit(2)).cast("double") / F.lit(100.0)


def cents(c: str | Column) -> Column:
    """Money as a whole number of cents."""
    return F.round(col(c) * F.lit(100.0)).cast("long")


def mean_cents_rounded(sum_cents: str | Column, n: str | Column) -> Column:
    """Mean of money given its sum in cents, rounded half away from zero to 2 places.

    Null when ``n`` is 0.
    """
    s = col(sum_cents).cast("long")
    n = col(n).cast("long")
    mag = int_div(F.abs(s) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(s < 0, -mag).otherwise(mag)
    return F.when(n > 0, signed.cast("double") / F.lit(100.0))


def money_sum(c: str | Column) -> Column:
    """Exact sum of 2-place money values as a double."""
    return F.sum(col(c).cast("decimal(18,2)")).cast("double")
