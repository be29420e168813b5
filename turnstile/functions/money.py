"""Money text to integer cents.

Raw money arrives as free text such as ``'$1,250'``, ``'USD 900'``,
``'900 usd'``, ``'12.50'``, ``' '`` or ``'n/a'``.  The project's rule reads
the *leading integer* of the stripped text; nothing is multiplied by 100:

1. NULL stays NULL.
2. Upper-case, then delete every ``USD``, then every ``$``, ``,`` and ASCII
   space (in that order).
3. An empty rest is NULL.
4. Otherwise the leading optional sign and digits are the value; text without
   leading digits is 0; a value outside BIGINT is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted after the currency word: dollar sign, comma, ASCII space.
_DELETED_CHARS = "$, "
_CURRENCY_WORD = "USD"
_LEADING_INTEGER = r"^[+-]?[0-9]+"


def money_text_rest(raw: Column) -> Column:
    """The text left after upper-casing and deleting currency marks."""
    upper = F.upper(raw)
    no_word = F.replace(upper, F.lit(_CURRENCY_WORD), F.lit(""))
    return F.translate(no_word, _DELETED_CHARS, "")


def clean_money_col(raw: Column, strict: bool = False) -> Column:
    """Integer cents parsed from money text by the leading-integer rule.

    With ``strict=True`` the whole rest must be an integer, otherwise NULL.
    """
    rest = money_text_rest(raw)
    if strict:
        whole = F.regexp_extract(rest, r"^[+-]?[0-9]+$", 0)
        return F.when(whole == "", F.lit(None).cast("bigint")).otherwise(whole.try_cast("bigint"))
    lead = F.regexp_extract(rest, _LEADING_INTEGER, 0)
    return (
        F.when(rest.isNull() | (rest == ""), F.lit(None).cast("bigint"))
        .when(lead == "", F.lit(0).cast("bigint"))
        .otherwise(lead.try_cast("bigint"))
    )


def money_has_leading_number(raw: Column) -> Column:
    """True when the stripped money text starts with a sign or a digit."""
    return money_text_rest(raw).rlike(r"^[-+0-9]")
