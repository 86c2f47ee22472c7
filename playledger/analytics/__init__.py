"""Reports on revenue, subscriptions and player activity.

The functions take typed DataFrames, so they work on both source data and the published warehouse.
Any ``sessions`` argument must include ``duration_seconds`` and, if the report uses it, ``channel_group``.
"""
