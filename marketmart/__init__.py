"""marketmart: a Spark-native market and portfolio mart.

Raw exchange polls (price ticks, 24-hour statistics, account balances) are
landed as JSON responses, validated into raw tables, and modelled as a star
schema: a calendar and a ticker dimension, plus facts for 24-hour prices,
daily holdings and daily portfolio value.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the cluster scales it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
