"""Churn and escalation risk for customer accounts: features, training, scoring and drift monitoring on Spark."""

__version__ = "0.1.0"
