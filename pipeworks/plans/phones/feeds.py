"""Select the action and health feeds from a batch or streaming DataFrame of phone events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_action() -> Column:
    return F.col("feed") == "actions"


def actions(events: DataFrame, time_alias: str = "ts") -> DataFrame:
    return events.filter(is_action()).select(
        "phone_id", "action", F.col("ts").alias(time_alias)
    )


def select_health_reports(events: DataFrame, time_alias: str = "ts") -> DataFrame:
    return events.filter(F.col("feed") == "health").select(
        "phone_id", "health", F.col("ts").alias(time_alias)
    )
