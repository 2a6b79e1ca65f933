"""Approximate dashboards: sketches that stay cheap at any size.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
mergeable quantile summary; both combine map-side, so each committee or
office moves one small sketch per map task, never its raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.keys import donor_key

DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_distinct_donors_per_committee(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact line counts and HyperLogLog++ estimates of distinct donor keys per committee."""
    return current.groupBy("committee_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(donor_key(), rsd).cast("bigint").alias("donors_estimate"))


def approx_gift_quantiles_by_office(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of positive gifts per office (approximate,
    rank error at most 1/accuracy of the office's gifts)."""
    positive = current.where(F.col("contribution_amount") > 0)
    q = F.percentile_approx(F.col("contribution_amount").cast("double"), QUANTILES, accuracy)
    out = positive.groupBy("candidate_office").agg(F.count(F.lit(1)).alias("gifts"), q.alias("_q"))
    return out.select("candidate_office", "gifts", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
