"""Applying deliveries of keyed changes to a stored table.

A delivery holds the columns of the table, a ``change_id`` that orders the
changes and a ``change_type``: ``upsert`` adds or wholly replaces a row, where
NULL means NULL, and ``delete`` withdraws it.  For each key the valid change with the highest
``change_id`` decides alone, so the order and repetition of rows don't matter
and a second application changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid(required: Sequence[str]) -> Column:
    """Whether a change is a ``delete``, or an ``upsert`` with every ``required`` column set."""
    complete = F.lit(True)
    for column in required:
        complete = complete & F.col(column).isNotNull()
    kind = F.col("change_type")
    return F.coalesce((kind == "delete") | ((kind == "upsert") & complete), F.lit(False))


def deciding_changes(delivery: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """The one valid change that decides each ``key``."""
    change = F.struct("change_id", "change_type", *[c for c in delivery.columns if c not in ("change_id", "change_type", key)])
    last = delivery.where(is_valid(required)).groupBy(key).agg(F.max(change).alias("last"))
    return last.select(key, "last.*").select(*delivery.columns)


def one_row_each(rows: DataFrame, key: str) -> DataFrame:
    """Repeated rows of a ``key`` counted once, all columns kept."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max(F.struct(*others)).alias("row")).select(key, "row.*").select(*rows.columns)


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` (one row for each ``key``) with the deciding ``changes``.

    The table itself is not shuffled while the changed keys are few enough for the planner to broadcast.
    """
    kept = table.join(changes.select(key), key, "left_anti").select(*table.columns)
    return kept.unionByName(changes.where("change_type = 'upsert'").select(*table.columns))
