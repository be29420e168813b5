"""Text standardisation expressions.

Spark's ``trim`` removes only the ASCII space (0x20) at both ends, which is the
project's definition of "edge spaces": tabs and no-break spaces are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spelled-out state names folded into their two-letter codes.
STATE_ALIASES: Mapping[str, str] = {
    "CALIFORNIA": "CA",
    "NEW YORK": "NY",
    "FLORIDA": "FL",
}


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing ASCII spaces; NULL stays NULL."""
    return F.trim(c)


def upper_trim(c: Column) -> Column:
    """Strip edge spaces, then upper-case (Unicode rules)."""
    return F.upper(F.trim(c))


def blank_to_null_col(c: Column) -> Column:
    """'' or space-only text becomes NULL; every other value is untouched."""
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def normalize_code_col(c: Column) -> Column:
    """Trim, upper-case and delete hyphens: 'vip-day' -> 'VIPDAY', '-' -> ''."""
    return F.replace(F.upper(F.trim(c)), F.lit("-"), F.lit(""))


def canonical_state_col(c: Column, aliases: Mapping[str, str] = STATE_ALIASES) -> Column:
    """Trimmed upper-case state with spelled-out names mapped to codes."""
    s = upper_trim(c)
    out = None
    for name, code in aliases.items():
        out = (F.when(s == name, F.lit(code)) if out is None else out.when(s == name, F.lit(code)))
    return s if out is None else out.otherwise(s)


def yes_no_col(c: Column) -> Column:
    """'yes' for Y or YES, 'no' for N or NO (edge spaces and case ignored); NULL for anything else."""
    s = upper_trim(c)
    return F.when(s.isin("Y", "YES"), F.lit("yes")).when(s.isin("N", "NO"), F.lit("no"))
