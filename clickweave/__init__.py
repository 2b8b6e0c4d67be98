"""clickweave: clickstream analytics for a video service, written as Spark DataFrame jobs.

The library validates and deduplicates raw JSON events, groups them into sessions and
viewing streaks, links ad impressions to clicks and conversions, builds a star schema with
engagement metrics and reconciliation checks, detects time-series anomalies, and maintains
streaming health views and alerts.

Every operator is a function over DataFrames that composes with ``DataFrame.transform``;
jobs in :mod:`clickweave.plans.jobs` read tables from a folder and chain the operators.
"""

__version__ = "0.1.0"
