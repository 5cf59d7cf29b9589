"""Column helpers: every scalar rule of the loaders as a native Spark expression.

All helpers are safe under ANSI mode: they parse with ``try_*`` functions and
plain-number patterns, so dirty text becomes NULL (or 0 where a loader says so)
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode white space at either end (U+3000 included), as Python's str.strip removes.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Removes Unicode white space, ideographic space included, from both ends."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


def remove_spaces(c) -> Column:
    """Removes every ASCII space (U+0020) and nothing else."""
    return F.replace(_c(c), F.lit(" "), F.lit(""))


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    return _c(c).isNull() | (strip(c) == "")


def is_plain_number(c) -> Column:
    """True for a plain decimal number: optional sign, digits, optional point and exponent."""
    return _c(c).rlike(PLAIN_NUMBER)


def number_or_null(c) -> Column:
    """Text to double; anything but a plain number (markers, commas, NaN, inf) is NULL."""
    return F.when(is_plain_number(c), _c(c).try_cast("double"))


def number_or_zero(c, precision: int = 20, scale: int = 2) -> Column:
    """Statement amount: commas removed; markers, blanks and junk become 0."""
    t = strip(F.replace(_c(c), F.lit(","), F.lit("")))
    value = F.when(is_plain_number(t), t.try_cast(f"decimal({precision},{scale})"))
    return F.coalesce(value, F.lit(0).cast(f"decimal({precision},{scale})"))


def to_decimal(c, precision: int, scale: int) -> Column:
    """Plain-number text to a fixed-scale decimal, rounding half away from zero."""
    t = strip(c)
    return F.when(is_plain_number(t), t.try_cast(f"decimal({precision},{scale})"))


def finite(c, default=None) -> Column:
    """Replaces NaN and infinities with ``default`` (NULL unless given)."""
    x = _c(c)
    bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(default)).otherwise(x)


def safe_percent(numerator, denominator, on_zero=None) -> Column:
    """``numerator / denominator * 100`` in doubles; a zero or NULL divisor gives ``on_zero``."""
    n = _c(numerator).cast("double")
    d = _c(denominator).cast("double")
    value = F.when((d != 0) & d.isNotNull() & n.isNotNull(), n / d * 100)
    value = finite(value)
    return value if on_zero is None else F.coalesce(value, F.lit(on_zero).cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Rounds like NumPy: scale by 10**digits, round half to even, unscale, in doubles."""
    k = float(10**digits)
    return F.rint(_c(c) * k) / k


def null_if_marker(c, marker: str = "－") -> Column:
    """NULL when the stripped text equals the marker; otherwise the original text."""
    return F.when(~F.coalesce(strip(c) == marker, F.lit(False)), _c(c))


def change_sign(c) -> Column:
    """Price-change symbol: '+' is 'plus', '-' is 'minus', anything else is kept."""
    x = _c(c)
    return F.when(x == "+", "plus").when(x == "-", "minus").otherwise(x)


def integer_value(c) -> Column:
    """Stripped text read as an integer, NULL when it is not one."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("decimal(38,0)"))


def is_excluded(c, values) -> Column:
    """True when the text, read as an integer, is one of ``values``; NULL keys stay."""
    return F.coalesce(integer_value(c).isin([int(v) for v in values]), F.lit(False))


def split_code_name(c, sep: str = "　") -> tuple[Column, Column]:
    """Splits once at the first separator: (code, rest); NULL parts when absent."""
    x = _c(c)
    pos = F.instr(x, sep)
    code = F.when(pos > 0, F.substring(x, F.lit(1), pos - 1))
    rest = F.when(pos > 0, x.substr(pos + 1, F.length(x)))
    return code, rest


def roc_compact_date(c) -> Column:
    """ROC ``yyyMMdd`` (first three digits are the ROC year) to a date."""
    t = strip(c)
    ok = t.rlike(r"^[0-9]{7}$")
    text = F.concat((F.substring(t, 1, 3).cast("int") + 1911).cast("string"), F.substring(t, 4, 4))
    return F.when(ok, F.try_to_date(text, "yyyyMMdd"))


def compact_date(c) -> Column:
    """``yyyyMMdd`` to a date; blanks and impossible dates are NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def roc_text_date(c) -> Column:
    """ROC ``yyy年MM月dd日`` to a date; the year is shifted before the date is checked."""
    t = strip(c)
    pattern = r"^([0-9]{1,3})年([0-9]{1,2})月([0-9]{1,2})日$"
    ok = t.rlike(pattern)
    year = F.regexp_extract(t, pattern, 1).cast("int") + 1911
    text = F.concat_ws(
        "-",
        year.cast("string"),
        F.lpad(F.regexp_extract(t, pattern, 2), 2, "0"),
        F.lpad(F.regexp_extract(t, pattern, 3), 2, "0"),
    )
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def slash_date(c) -> Column:
    """``yyyy/M/d`` (one or two digit month and day) after stripping; else NULL."""
    t = strip(c)
    pattern = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    text = F.concat_ws(
        "-",
        F.regexp_extract(t, pattern, 1),
        F.lpad(F.regexp_extract(t, pattern, 2), 2, "0"),
        F.lpad(F.regexp_extract(t, pattern, 3), 2, "0"),
    )
    return F.when(t.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def roc_year(d) -> Column:
    """ROC year of a date (Gregorian year minus 1911)."""
    return F.year(_c(d)) - 1911


def year_start(d) -> Column:
    """1 January of the date's year."""
    return F.trunc(_c(d), "year")


def previous_quarter(d) -> tuple[Column, Column]:
    """(ROC year, quarter) of the last calendar quarter that ended before the date."""
    shifted = F.add_months(_c(d), -3)
    return (F.year(shifted) - 1911).cast("int"), F.quarter(shifted).cast("int")


def filing_season(d) -> Column:
    """Statement filing season of a date; January to March counts as season 2."""
    md = F.month(_c(d)) * 100 + F.dayofmonth(_c(d))
    return (
        F.when((md >= 401) & (md <= 515), 1)
        .when((md >= 516) & (md <= 814), 2)
        .when((md >= 815) & (md <= 1114), 3)
        .when(md >= 1115, 4)
        .otherwise(2)
    ).cast("int")


def quarter_ordinal(year, quarter) -> Column:
    """Consecutive number of a (year, quarter), so ranges step 4 to 1 across years."""
    return _c(year).cast("int") * 4 + _c(quarter).cast("int") - 1
