"""Binning expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Queue-wait bins: (label, lowest minute, highest minute); None means open-ended.
WAIT_BINS: Sequence[tuple[str, int, int | None]] = (
    ("0-15", 0, 15),
    ("16-30", 16, 30),
    ("31-60", 31, 60),
    ("60+", 61, None),
)
# Label given to a missing wait: the text 'NULL', not a real NULL.
MISSING_WAIT_LABEL = "NULL"


def wait_bin_col(
    wait: Column,
    bins: Sequence[tuple[str, int, int | None]] = WAIT_BINS,
    missing_label: str = MISSING_WAIT_LABEL,
) -> Column:
    """Bin label of a wait; missing waits get ``missing_label``, others outside every bin a real NULL."""
    out = F.when(wait.isNull(), F.lit(missing_label))
    for label, lo, hi in bins:
        cond = wait >= lo if hi is None else wait.between(lo, hi)
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


# Spend tiers: (label, lowest total) from the top; anything below the last is the fallback.
VALUE_TIERS: Sequence[tuple[str, int]] = (("HIGH", 5000), ("MEDIUM", 2000))
VALUE_TIER_FALLBACK = "LOW"


def value_tier_col(
    total: Column,
    tiers: Sequence[tuple[str, int]] = VALUE_TIERS,
    fallback: str = VALUE_TIER_FALLBACK,
) -> Column:
    """HIGH at 5000 or more, MEDIUM from 2000, else LOW (NULL total gives NULL)."""
    out = None
    for label, lo in tiers:
        out = F.when(total >= lo, F.lit(label)) if out is None else out.when(total >= lo, F.lit(label))
    out = out.when(total.isNotNull(), F.lit(fallback))
    return out
