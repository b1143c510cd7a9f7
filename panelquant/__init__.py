"""panelquant: equity market analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames that handles all
tickers, dates and accounts at once.  The layout:

* ``sources``    typed scans of the landed tables and the "current row" rules
* ``functions``  column-level helpers (NaN cleaning, decimal parsing, rounding)
* ``operators``  calendar, adjustments, indicators, rankings, fundamentals,
                 FX, valuation and order rules
* ``plans``      end-to-end jobs: signals, snapshots, reports and table writes
* ``streaming``  Structured Streaming versions of the upsert jobs
* ``jobs``       one ``(spark, root)`` entry point per named query
"""

__version__ = "0.1.0"
