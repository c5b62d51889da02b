"""Mergeable HyperLogLog sketches for distinct visitor counts, a few kilobytes each."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from shoptrail.functions.hits import present, viewer_id

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_PRECISION = 14


def viewer_sketch() -> Column:
    """Aggregate: a sketch of all visitors, counting all anonymous hits as one visitor."""
    return hll_sketch_agg(viewer_id(), HLL_PRECISION)


def visitor_sketch() -> Column:
    """Aggregate: a sketch of identified visitors. Uses the surrogate id as sketches skip ``''``."""
    return hll_sketch_agg(when(present("full_visitor_id"), viewer_id()), HLL_PRECISION)


def union_distinct_estimate(sketch: Column | str) -> Column:
    """Aggregate: the approximate distinct count of the merged sketches; 0 if there are none."""
    return coalesce(hll_sketch_estimate(hll_union_agg(sketch)), lit(0))
