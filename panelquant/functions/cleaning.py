"""Scalar column functions: cleaning, parsing, rounding and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.  Python's
# float() and Spark's cast both accept more ("5d", "0x1p3", "1_0", "nan"),
# so text is checked against this pattern before it is cast.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces,
# newlines); Spark's trim() only removes ASCII spaces.  (?U) makes Java's \s
# match the Unicode White_Space property.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# The last year of which every day is a date in Spark.
LAST_YEAR = 5_881_579


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def clean_symbol(c: Column | str) -> Column:
    """A ticker as users type it: white space trimmed, upper-cased."""
    return F.upper(trim_unicode(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, surrounding white space removed, is a plain decimal."""
    return F.coalesce(trim_unicode(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column | str) -> Column:
    """Parse a plain decimal number; anything else (NULL, '', 'NaN', '1,234') is NULL."""
    t = trim_unicode(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def round2(c: Column | str) -> Column:
    """Round to two decimals, halves to even, as NumPy does."""
    return F.rint(_col(c) * 100) / 100


def reporting_currency(financial: Column | str, quote: Column | str) -> Column:
    """First non-NULL, non-empty currency code, else USD."""
    return F.coalesce(F.nullif(_col(financial), F.lit("")), F.nullif(_col(quote), F.lit("")), F.lit("USD"))


def period_label(c: Column | str) -> Column:
    """Estimate period as used in column names: '+1q' becomes 'p1q'."""
    return F.translate(_col(c), "+", "p")


def month_end(label: Column | str) -> Column:
    """'YYYY-MM' (integers joined by one dash) to the month's last day; NULL for any other text."""
    t = _col(label)
    ok = t.rlike(r"^[0-9]+-[0-9]+$")
    parts = F.split(t, "-")
    year = F.get(parts, 0).try_cast("int")
    month = F.get(parts, 1).try_cast("int")
    valid = ok & year.between(1, LAST_YEAR) & (month >= 1) & (month <= 12)
    return F.when(valid, F.last_day(F.make_date(year, month, F.lit(1))))


def fx_symbol(base: Column | str, quote: Column | str) -> Column:
    """Vendor symbol of an FX pair: base and quote codes followed by '=X' (EUR, USD -> 'EURUSD=X')."""
    return F.concat(_col(base), _col(quote), F.lit("=X"))


def fx_pair(symbol: Column | str) -> Column:
    """The (base, quote) codes of an FX symbol such as 'EURUSD=X'; NULL fields when it is not one."""
    s = _col(symbol)
    ok = s.rlike(r"^[A-Z]{3}[A-Z]{3}=X$")
    return F.struct(F.when(ok, F.substring(s, 1, 3)).alias("base"), F.when(ok, F.substring(s, 4, 3)).alias("quote"))


def url_ticker(url: Column | str) -> Column:
    """The last path segment of a page URL, upper-cased: the ticker a stored page belongs to."""
    return F.upper(F.nullif(F.regexp_extract(_col(url), r"/([^/?#]+)/?(?:[?#].*)?$", 1), F.lit("")))
