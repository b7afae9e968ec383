"""claimlens: a Spark-native engine for auditing medical claims and publishing
the tables behind those audits.

Every job is a function from DataFrames (or a SparkSession and paths) to a
DataFrame, built from Spark's DataFrame and SQL API so the same code runs on a
laptop or on a cluster.
"""

from claimlens.rules import AuditRule, Scenario, DEFAULT_RULE

__all__ = ["AuditRule", "Scenario", "DEFAULT_RULE"]
