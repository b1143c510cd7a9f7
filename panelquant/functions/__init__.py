"""Column-level helpers shared by every job."""

from panelquant.functions.cleaning import (
    clean_symbol,
    fx_pair,
    fx_symbol,
    is_decimal_text,
    month_end,
    nan_to_null,
    parse_decimal,
    period_label,
    reporting_currency,
    round2,
    trim_unicode,
    url_ticker,
)

__all__ = [
    "clean_symbol", "fx_pair", "fx_symbol", "is_decimal_text", "month_end", "nan_to_null", "parse_decimal",
    "period_label", "reporting_currency", "round2", "trim_unicode", "url_ticker",
]
