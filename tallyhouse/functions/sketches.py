"""HyperLogLog sketches for approximate distinct counts. Unlike counts, sketches can be merged across days."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a sketch."""
    return hll_sketch_agg(value, SKETCH_PRECISION)


def estimate_union(sketch: Column | str) -> Column:
    """Merge sketches and estimate their combined distinct count, returning 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch, True))
