"""Text normalisation used by the search and product reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (the property list of the Unicode standard).
UNICODE_SPACE = (
    "\\u0009-\\u000D\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_keyword(value: Column | str) -> Column:
    """Search keyword in a canonical form.

    Unicode default lower case, white space trimmed at both ends and inner
    runs collapsed to one space.  Accents, scripts and width forms are kept.
    """
    space = "[" + UNICODE_SPACE + "]+"
    collapsed = F.regexp_replace(F.lower(_col(value)), space, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def leading_number(value: Column | str) -> Column:
    """First run of ASCII digits, with a following '.' or ',' plus digits as decimals.

    ``'US $12.99'``, ``'12,99'`` and ``'12.99-18.19'`` all give 12.99; null
    when there are no digits.
    """
    value = _col(value)
    whole_part = F.regexp_extract(value, r"([0-9]+)(?:[.,]([0-9]+))?", 1)
    frac_part = F.regexp_extract(value, r"([0-9]+)(?:[.,]([0-9]+))?", 2)
    text = F.when(frac_part == "", whole_part).otherwise(F.concat(whole_part, F.lit("."), frac_part))
    return F.when(whole_part != "", text.cast("double"))


def digits_only(value: Column | str) -> Column:
    """The value as a bigint when it is made only of ASCII digits, else null."""
    value = _col(value)
    return F.when(value.rlike(r"\A[0-9]+\z"), value.try_cast("bigint"))
