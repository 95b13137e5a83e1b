"""Taking in raw rows: each distinct row once, marked by whether its patient is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole rows are compared in memory, so this bounds what a task holds, however long the table is.
ROWS_PER_TASK = 500_000


def distinct_rows(rows: DataFrame, key: str = "person_id") -> DataFrame:
    """The distinct rows of a table, dealt to tasks by ``key`` before any are compared."""
    tasks = rows.count() // ROWS_PER_TASK + 1
    return rows.repartition(tasks, key).distinct()


def mark_known(rows: DataFrame, person: DataFrame) -> DataFrame:
    """All ``rows`` with ``_known``: whether ``person`` has their patient."""
    known = person.select("person_id").where(F.col("person_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, "person_id", "left").select(
        *[rows[c] for c in rows.columns], F.coalesce("_known", F.lit(False)).alias("_known")
    )
