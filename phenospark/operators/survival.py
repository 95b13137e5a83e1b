"""Kaplan-Meier estimates from follow-up times of whole days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(follow_up: DataFrame, event: str) -> DataFrame:
    """``days, at_risk, <event>, survival`` for every day on which an event happened.

    ``follow_up`` has one row for each subject: ``days`` and whether it ended in
    the event (``happened``) or was censored.  Subjects censored on a day are
    still at risk on it.  The subjects are first counted by day, so the ordered windows hold
    one row for each day of the longest follow-up.
    """
    by_day = follow_up.groupBy("days").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("happened").alias(event)
    )
    later = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = by_day.withColumn("at_risk", F.sum("leaving").over(later)).where(F.col(event) > 0)
    return at_risk.select("days", "at_risk", event, F.product(1 - F.col(event) / F.col("at_risk")).over(so_far).alias("survival"))
