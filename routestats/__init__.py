"""Swap-routing analytics on Spark.

Reads swap records whose JSON payload describes how an order was routed across
decentralized exchanges (DEXes), flattens each route into legs, and maintains
hourly, daily and all-time usage tables with shares, run logs, data checks and
report-ready views. Every operator is a DataFrame transformation; the plans
package writes the stored tables and the streaming package keeps them fresh.
"""

__version__ = "0.1.0"
