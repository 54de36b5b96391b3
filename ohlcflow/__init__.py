"""ohlcflow: daily stock bars on Spark.

Turns quote-service JSON payloads and landing CSV files into a typed,
symbol-partitioned bar store, keeps that store current with full, daily,
replayed and streaming loads, and computes the analytics a desk runs over
it: watchlist profit-and-loss reports, intraday range and volatility,
moving averages, volume trends, correlations and data-quality audits.

Every operator is a plain function from DataFrames to a DataFrame built on
Spark's public DataFrame/SQL API, so Catalyst plans, prunes and pushes down
the work; the ``run_*`` functions in :mod:`ohlcflow.plans` bind operators to
tables in a data folder.
"""

__version__ = "0.1.0"
