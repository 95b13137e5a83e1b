"""Attaching columns of a lookup table to only some rows of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def selective_lookup(
    rows: DataFrame,
    needed: Column,
    key: Column,
    table: DataFrame,
    table_key: str,
    columns: dict[str, str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``columns`` of ``table`` onto the rows where ``needed`` holds.

    Rows that need no lookup (or have a NULL key) keep all their data and get
    NULL for the looked-up columns.  Instead of a NULL join key, which would
    send all of them to a single partition of a shuffled join, they get a key
    that can never match (its first field is false) and is spread by a hash
    of ``spread_by``.  ``columns`` maps table columns to output names.
    """
    probe = F.when(
        needed & key.isNotNull(), F.struct(F.lit(True).alias("hit"), key.cast("bigint").alias("k"))
    ).otherwise(F.struct(F.lit(False).alias("hit"), F.hash(*spread_by).cast("bigint").alias("k")))
    side = table.select(
        F.struct(F.lit(True).alias("hit"), F.col(table_key).cast("bigint").alias("k")).alias("_lookup_key"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    return rows.withColumn("_lookup_probe", probe).join(
        side, F.col("_lookup_probe") == F.col("_lookup_key"), "left"
    ).drop("_lookup_probe", "_lookup_key")
