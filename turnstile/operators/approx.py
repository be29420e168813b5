"""Approximate aggregates for dashboards at scale.

Both sketches are Spark built-ins that combine map-side: HyperLogLog++ for
distinct counts (with small groups recounted exactly, where a sketch's
absolute error would show) and the Greenwald-Khanna quantile summary behind
``percentile_approx``.  A group holding a large share of the rows (the
flagship ride, the walk-up guest) is summarised in every task before the
shuffle, so no task sees the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketch, as a power of two: about 1 % error, exact for small groups.
SKETCH_BITS = 14
# Rank accuracy of percentile_approx: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_per(df: DataFrame, by: str, col: str, out: str, count_out: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct non-NULL ``col`` and the exact row count per ``by``, from one scan.

    One sketch per group is merged from those of the tasks, so neither a hot
    group nor a hot value is gathered anywhere.
    """
    sketch = F.hll_sketch_agg(col, F.lit(bits))
    return df.groupBy(by).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out),
        F.count(F.lit(1)).cast("bigint").alias(count_out),
    )


def approx_percentiles_per(
    df: DataFrame,
    by: str,
    col: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    count_out: str,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Exact count and approximate quantiles (values of the group, not interpolated) per ``by``."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_out),
        F.percentile_approx(col, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(by, count_out, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
