"""Model-ready features: cleaning, derived columns, binary codes and one-hot dummies.

Everything is one projection over the customer rows, except learning the
one-hot levels, which is one small aggregation whose result (a bounded list of
levels per column) is saved with the model so scoring encodes new rows the
same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import (
    ADDON_SERVICES,
    BINARY_COLUMNS,
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    addon_count,
    clean_number,
    yes_flag,
)

DERIVED_COLUMNS = ["num_addon_services", "is_new_customer", "charges_per_tenure_month", "has_internet"]
NEW_CUSTOMER_MONTHS = 6
MAX_LEVELS = 10_000


def clean_charges(customers: DataFrame, column: str = "TotalCharges") -> DataFrame:
    """Replace the text charge with a double; unparseable or blank text is 0."""
    return customers.withColumn(column, clean_number(column))


def derived_columns(total: str = "TotalCharges") -> list[F.Column]:
    """Add-on count, new-customer flag, spend per tenure month and internet flag.

    ``total`` must already be the cleaned double.
    """
    tenure = F.col("tenure")
    return [
        addon_count(ADDON_SERVICES).alias("num_addon_services"),
        F.coalesce((tenure <= NEW_CUSTOMER_MONTHS).cast("int"), F.lit(0)).alias("is_new_customer"),
        (F.col(total) / F.when(tenure == 0, F.lit(1)).otherwise(tenure)).alias("charges_per_tenure_month"),
        (~F.col("InternetService").eqNullSafe(F.lit("No"))).cast("int").alias("has_internet"),
    ]


def derived_features(customers: DataFrame) -> DataFrame:
    df = clean_charges(customers)
    return df.select(KEY, *derived_columns())


def binary_encoding(customers: DataFrame, columns: list[str] = BINARY_COLUMNS) -> DataFrame:
    return customers.select(KEY, *[yes_flag(c).alias(c) for c in columns])


@dataclass
class Levels:
    """Sorted category levels per column; the first of each is dropped."""

    columns: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def dummies(self) -> list[tuple[str, str, str]]:
        """(source column, level, dummy name) for every kept level.

        Ordered by source column name, then level, both by code point, so the
        dummy names come out in sorted order.
        """
        out = []
        for c in sorted(self.columns):
            for level in self.levels.get(c, [])[1:]:
                out.append((c, level, f"{c}_{level}"))
        return out

    def dummy_names(self) -> list[str]:
        return [name for _, _, name in self.dummies()]

    def to_rows(self) -> list[tuple[str, str, int, bool, str | None]]:
        rows = []
        for c in self.columns:
            for i, level in enumerate(self.levels.get(c, [])):
                rows.append((c, level, i, i == 0, None if i == 0 else f"{c}_{level}"))
        return rows

    def to_json(self) -> dict:
        return {"columns": self.columns, "levels": self.levels}

    @classmethod
    def from_json(cls, data: dict) -> "Levels":
        return cls(list(data["columns"]), {k: list(v) for k, v in data["levels"].items()})


def level_table(customers: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Distinct non-null values per column with their code-point rank.

    A stacked distinct keeps only (column, value) pairs, combined map-side,
    so its size is the number of levels, not of customers.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("level"))
        for c in columns
    ])).alias("_p")
    distinct = (customers.select(pairs).select("_p.*")
                .where(F.col("level").isNotNull()).distinct())
    w = Window.partitionBy("source_column").orderBy("level")
    pos = (F.row_number().over(w) - 1).cast("int")
    return distinct.select(
        "source_column", "level", pos.alias("position"), (pos == 0).alias("dropped"),
        F.when(pos > 0, F.concat(F.col("source_column"), F.lit("_"), F.col("level"))).alias("dummy_column"),
    )


def fit_levels(customers: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS,
               max_levels: int = MAX_LEVELS) -> Levels:
    """Learn the levels; only the bounded level list reaches the Spark driver."""
    agg = customers.agg(*[
        F.slice(F.sort_array(F.collect_set(F.col(c).cast("string"))), 1, max_levels + 1).alias(c)
        for c in columns
    ]).first()
    levels = {}
    for c in columns:
        values = list(agg[c] or [])
        if len(values) > max_levels:
            raise ValueError(f"column {c} has more than {max_levels} levels; not a category")
        levels[c] = values
    return Levels(list(columns), levels)


def case_sensitive_names(spark: SparkSession) -> None:
    """Dummy names may differ only by case (``InternetService_No``, ``InternetService_no``).

    Level values are kept exactly as delivered, so the session must resolve
    column names case-sensitively for such columns to coexist.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")


def dummy_columns(levels: Levels) -> list[F.Column]:
    """0/1 dummies; a null or unseen value gives zeros in every dummy of its column."""
    return [F.col(c).eqNullSafe(F.lit(level)).cast("int").alias(name) for c, level, name in levels.dummies()]


def one_hot_long(customers: DataFrame, levels: Levels) -> DataFrame:
    """One row per (customer, dummy) with its 0/1 value."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dummy_column"), F.col(c).eqNullSafe(F.lit(level)).cast("int").alias("value"))
        for c, level, name in levels.dummies()
    ])).alias("_d")
    return customers.select(KEY, cells).select(KEY, "_d.dummy_column", "_d.value")


def feature_table(customers: DataFrame, levels: Levels) -> DataFrame:
    """Key, numbers, label, binary codes, derived columns, then dummies.

    Derived columns read the raw category values, so deriving and encoding
    happen in the same projection.
    """
    case_sensitive_names(customers.sparkSession)
    df = clean_charges(customers)
    return df.select(
        KEY,
        F.col("SeniorCitizen").cast("int").alias("SeniorCitizen"),
        F.col("tenure").cast("int").alias("tenure"),
        F.col("MonthlyCharges").cast("double").alias("MonthlyCharges"),
        F.col("TotalCharges"),
        yes_flag(LABEL).alias(LABEL),
        *[yes_flag(c).alias(c) for c in BINARY_COLUMNS if c != LABEL],
        *derived_columns(),
        *dummy_columns(levels),
    )


def feature_names(features: DataFrame) -> list[str]:
    """Every column except key and label."""
    return [c for c in features.columns if c not in (KEY, LABEL)]


def dataset_profile(features: DataFrame) -> DataFrame:
    n_features = len(feature_names(features))
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.avg(F.col(LABEL).cast("double")).alias("churn_share"),
    )
