"""quotelake: Spark-native analytics for crypto-asset quote data.

The package decodes landed quote-API responses, keeps them in a Parquet lake,
stages them as typed relations and computes per-asset returns, moving averages,
volatility and data-quality reports. Everything is expressed with DataFrame
operations and built-in Spark SQL functions so one code path serves a laptop
and a cluster.
"""

__version__ = "0.1.0"
