"""Subscriber-retention analytics on Spark.

Churn reports, a model-ready feature table, a class-balanced random forest
with leak-free SMOTE, and lifetime value, risk tiers and dashboard exports,
all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
