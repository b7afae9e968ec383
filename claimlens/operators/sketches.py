"""Approximate aggregates with bounded error, computed with Spark's sketches.

Both are mergeable sketches that Spark aggregates partially on every task
and combines after the shuffle, so a provider or revenue code holding a third
of all lines costs the same memory as any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation.  At 1% the 5% bound is five
# standard deviations away, and small sets (linear counting) stay within a
# few members; the sketch costs about 16 KB per group and partial buffer.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: error at most n / 10,000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def distinct_members_per_provider(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct members per provider."""
    return (lines.where(F.col("ProviderID").isNotNull())
            .groupBy("ProviderID")
            .agg(F.approx_count_distinct("MemberID", rsd).cast("double").alias("members")))


def paid_quantiles_per_revenue_code(lines: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate 50th, 90th and 99th percentiles of paid
    amounts per revenue code (lines with an amount; repeats count)."""
    q = F.percentile_approx("LinePaid", [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("Revenue_Code").isNotNull() & F.col("LinePaid").isNotNull())
            .groupBy("Revenue_Code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("Revenue_Code", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))
