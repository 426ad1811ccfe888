"""Subscription revenue analytics on Spark.

revlens turns app-store and web-billing payment events into one deduplicated
transaction ledger and computes funnels, lifetime value, churn, retention and
refund cohorts, return on ad spend and portfolio recurring revenue, all as
DataFrame jobs that Catalyst plans and Spark distributes.
"""

__all__ = ["config"]
