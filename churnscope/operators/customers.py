"""The customer base: one trusted row per customer.

The export may repeat a row exactly, and a key may carry two or more
conflicting records. Exact repeats count once; a key whose distinct rows still
differ is quarantined, so no report silently picks one of its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import EXPORT_COLUMNS, KEY


def _row_struct(columns: list[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in columns])


def customers(subscribers: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Rows of keys whose records all agree, one per key.

    One aggregation keyed by customerID keeps the smallest and the largest
    whole record; they are null-safe equal exactly when every record of the
    key is the same. Min and max combine map-side, so a key holding a third of
    all rows is reduced before the shuffle and never lands whole on one task.
    """
    others = [c for c in columns if c != KEY]
    agg = subscribers.groupBy(KEY).agg(
        F.min(_row_struct(others)).alias("_lo"),
        F.max(_row_struct(others)).alias("_hi"),
    )
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        KEY, *[F.col(f"_lo.{c}").alias(c) for c in others]
    )


def distinct_versions(subscribers: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Distinct records with how often each was delivered (``n_copies``)."""
    return subscribers.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))


def quarantined(subscribers: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Distinct records of keys with conflicting records, with ``n_versions``.

    Distinct rows are counted per key with an aggregation (partial counts
    before the shuffle); only conflicting keys are joined back.
    """
    versions = distinct_versions(subscribers, columns).drop("n_copies")
    per_key = versions.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_versions"))
    bad = per_key.where(F.col("n_versions") >= 2)
    return versions.join(bad, KEY, "inner").select(*columns, "n_versions")


def load_counts(subscribers: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """input_rows, repeated_rows, quarantined_rows, loaded_rows in one row."""
    versions = distinct_versions(subscribers, columns)
    per_key = versions.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("n_copies").alias("n_rows"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_versions")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("n_versions") >= 2, F.col("n_versions"))), F.lit(0))
        .cast("long").alias("quarantined_rows"),
        F.count(F.when(F.col("n_versions") == 1, 1)).cast("long").alias("loaded_rows"),
    )


def split_export(subscribers: DataFrame, columns: list[str] = EXPORT_COLUMNS):
    """Loaded rows, quarantined rows and load counts from one pass over the export.

    The raw rows are shuffled once, into distinct versions with their copy
    counts; everything else is derived from that (much smaller) table, which
    the caller may persist.
    """
    versions = distinct_versions(subscribers, columns)
    per_key = versions.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_versions"),
                                        F.sum("n_copies").alias("n_rows"))
    tagged = versions.join(per_key.select(KEY, "n_versions"), KEY)
    loaded = tagged.where(F.col("n_versions") == 1).select(*columns)
    held = tagged.where(F.col("n_versions") >= 2).select(*columns, F.col("n_versions").cast("long"))
    counts = per_key.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_versions")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("n_versions") >= 2, F.col("n_versions"))), F.lit(0))
        .cast("long").alias("quarantined_rows"),
        F.count(F.when(F.col("n_versions") == 1, 1)).cast("long").alias("loaded_rows"),
    )
    return versions, loaded, held, counts
