"""Spark jobs for a daily market-price flow and the logs of the services that carry it.

The package reads raw price responses, quote messages, collector log records,
connection-registry patches and compute-engine event logs, and turns them into
typed daily bars, monitoring metrics and audit tables.  Every job is a chain of
DataFrame transformations, so Catalyst plans it and executors run it in parallel.
"""
