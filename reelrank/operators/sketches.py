"""Distinct-count sketches.

They are built per task and merged, so the shuffle carries one small summary per
task and key instead of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import functions as F

# HyperLogLog precision: 2^14 buckets, about 0.8% standard error; small sets are
# kept as exact coupon lists, so counts below a few hundred come out exact.
HLL_LG_K = 14


def distinct_sketch(col: str):
    """Aggregate: an HLL sketch of the distinct non-NULL values of ``col``."""
    return F.hll_sketch_agg(F.col(col), HLL_LG_K)


def merge_sketches(col: str):
    """Aggregate: the union of HLL sketches (a sketch of the union of the sets)."""
    return F.hll_union_agg(F.col(col))


def sketch_estimate(col: str):
    return F.hll_sketch_estimate(F.col(col))
