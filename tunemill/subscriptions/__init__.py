"""Subscription analytics: trials, paid periods, churn and listening by plan."""
