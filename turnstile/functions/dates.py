"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as the calendar stores them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def date_key_col(d: Column) -> Column:
    """Integer day key YYYYMMDD; NULL for a NULL date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name_col(d: Column) -> Column:
    """English weekday name, 'Monday' .. 'Sunday'."""
    # weekday() is 0 for Monday; indexing a literal array avoids locale-dependent formatting.
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday(d) + 1))


def season_col(d: Column) -> Column:
    """Northern meteorological season: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    m = F.month(d)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def weekday_order_col(day_name: Column) -> Column:
    """Sort position of a weekday name: 1 for Monday .. 7 for Sunday, 8 for anything else."""
    out = None
    for i, w in enumerate(WEEKDAYS, start=1):
        out = F.when(day_name == w, F.lit(i)) if out is None else out.when(day_name == w, F.lit(i))
    return out.otherwise(F.lit(8))
