"""Declared schemas of the landed tables and column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _F, _L = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "daily_bars": _schema(
        ("bar_id", _L), ("ticker", _S), ("date", _D), ("open", _F), ("high", _F), ("low", _F),
        ("close", _F), ("volume", _L), ("received_at", _TS),
    ),
    "sessions": _schema(("date", _D)),
    "adjustments": _schema(("ticker", _S), ("effective_date", _D), ("kind", _S), ("ratio", _F)),
    "statements": _schema(
        ("ticker", _S), ("period_end", _D), ("item", _S), ("value", _F), ("fetched_at", _TS),
    ),
    "quotes": _schema(
        ("ticker", _S), ("date", _D), ("fetched_at", _TS), ("trailing_eps", _F), ("forward_eps", _F),
        ("trailing_pe", _F), ("forward_pe", _F), ("trailing_peg_ratio", _F),
        ("financial_currency", _S), ("currency", _S),
    ),
    "analyst_estimates": _schema(
        ("ticker", _S), ("date", _D), ("period", _S), ("fetched_at", _TS),
        ("low", _F), ("high", _F), ("avg", _F),
    ),
    "fx_rates": _schema(("base", _S), ("quote", _S), ("date", _D), ("close", _F)),
    "ratio_pages": _schema(
        ("page_id", _L), ("ticker", _S), ("batch_id", _L), ("fetched_at", _TS), ("url", _S), ("html", _S),
    ),
    "forward_pe_log": _schema(("ticker", _S), ("date", _D), ("forward_pe", _F), ("batch_id", _L)),
    "watchlists": _schema(("name", _S), ("tickers", _S), ("updated_at", _TS)),
    "accounts": _schema(("account_id", _L), ("cash", _S), ("currency", _S)),
    "positions": _schema(("account_id", _L), ("ticker", _S), ("qty", _S), ("unrealized_plpc", _S)),
    "account_watchlists": _schema(("account_id", _L), ("name", _S), ("followed_at", _TS)),
    "table_files": _schema(("table_name", _S), ("version", _L), ("path", _S), ("bytes", _L)),
    "table_readers": _schema(("reader", _S), ("table_name", _S), ("version", _L), ("moved_at", _TS)),
}

# The four estimate periods the vendor reports, in snapshot order.
ESTIMATE_PERIODS = ["0q", "+1q", "0y", "+1y"]

# The 26 snapshot columns, in the order the snapshot table stores them.
SNAPSHOT_COLUMNS = [
    "ticker", "date",
    "trailing_eps", "forward_eps", "trailing_pe", "forward_pe", "pe_range_low_5y", "pe_range_high_5y",
    "analyst_eps_range_low_0q", "analyst_eps_range_high_0q", "analyst_eps_range_low_p1q",
    "analyst_eps_range_high_p1q", "analyst_eps_range_low_0y", "analyst_eps_range_high_0y",
    "analyst_eps_range_low_p1y", "analyst_eps_range_high_p1y",
    "forward_pe_perc_25", "forward_pe_perc_50", "forward_pe_perc_75",
    "estimated_forward_price_low", "estimated_forward_price_high", "peg_ratio",
    "analyst_eps_range_avg_0q", "analyst_eps_range_avg_p1q", "analyst_eps_range_avg_0y",
    "analyst_eps_range_avg_p1y",
]

# The eight columns the price report reads from the latest valuation.
VALUATION_COLUMNS = [
    "estimated_forward_price_low", "estimated_forward_price_high", "forward_pe", "forward_eps",
    "trailing_eps", "forward_pe_perc_25", "forward_pe_perc_50", "analyst_eps_range_avg_p1y",
]

ORDER_COLUMNS = [
    "session", "account_id", "ticker", "side", "qty", "limit_price", "type", "time_in_force",
    "extended_hours",
]

BAR_TABLE_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume", "bar_id", "received_at", "n_messages",
]

_BAR_TYPES = {f.name: f.dataType for f in INPUT_SCHEMAS["daily_bars"].fields}
BAR_TABLE_SCHEMA = T.StructType([T.StructField(c, _BAR_TYPES.get(c, T.LongType())) for c in BAR_TABLE_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([*BAR_TABLE_SCHEMA.fields, T.StructField("reason", T.StringType())])
HISTORY_SCHEMA = INPUT_SCHEMAS["forward_pe_log"]
SNAPSHOT_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
                                *(T.StructField(c, T.DoubleType()) for c in SNAPSHOT_COLUMNS[2:])])

_I = T.IntegerType()
# The history with the place of each row's source, which decides between rows of one batch.
CANDIDATE_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, *_schema(
    ("is_page", _I), ("fetched_at", _TS), ("page_id", _L), ("position", _I)).fields])
# The signal report with the score behind ``shorts``, so that a session can be ranked again without its bars.
SIGNALS_SCHEMA = _schema(
    ("session", _D), ("ticker", _S), ("rank", _I), ("dollar_volume_bn", _F), ("daily_return_pct", _F), ("rsi", _F), ("macd_signal", _F),
    ("macd_seeded_signal", _F), ("close", _F), ("bollinger", _schema(("lower", _F), ("middle", _F), ("upper", _F))),
    ("shorts", T.BooleanType()), ("z", _F))
LOADS_SCHEMA = _schema(("load", _I), ("table_name", _S), ("n_rows", _L), ("n_added", _L), ("n_changed", _L), ("n_removed", _L))
