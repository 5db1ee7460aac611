"""Subscription reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.sources.tables import InputTables
from tunemill.subscriptions.lifecycle import (
    daily_membership,
    paid_periods,
    trial_funnel,
)
from tunemill.subscriptions.plans import monthly_listening
from tunemill.warehouse.loadable import loadable_plays


def ordered_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion and cancellation funnel by trial month, enforcing event-time order."""
    return trial_funnel(InputTables(spark, data_dir).subscriptions)


def paid_subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's paid membership periods."""
    return paid_periods(InputTables(spark, data_dir).subscriptions)


def daily_paying_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying subscribers, starts, ends and churn for each calendar day."""
    return daily_membership(paid_periods(InputTables(spark, data_dir).subscriptions))


def listening_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly listening metrics by the plan active at play time."""
    tables = InputTables(spark, data_dir)
    return monthly_listening(loadable_plays(tables), tables.subscriptions)
