"""Drawing matched controls at random within groups of any size.

Patients of a group are numbered in an order drawn by a seeded hash.  A group is never
gathered in one task: the hash first deals its patients to ``BUCKETS``
buckets, whose sizes give each bucket its first number, and only the patients
within a bucket are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets that one group is dealt to; a bucket is sorted in one task.
BUCKETS = 4096


def numbered_at_random(rows: DataFrame, groups: Sequence[str], key: str, seed: int, buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2 … within each group, in random order.

    The same seed and keys give the same numbers, however the rows are partitioned.
    """
    dealt = rows.withColumn("_order", F.xxhash64(F.lit(seed), F.col(key)))
    dealt = dealt.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*groups, "_bucket").orderBy("_order", key)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(starts, [*groups, "_bucket"])
    return ranked.withColumn("number", F.col("_start") + F.col("_rank")).drop("_order", "_bucket", "_start", "_rank")


def matched_controls(cases: DataFrame, eligible: DataFrame, groups: Sequence[str], per_case: int, seed: int) -> DataFrame:
    """``control_id, case_id``: up to ``per_case`` controls for each case, alike in ``groups``.

    Both inputs have ``person_id`` and the ``groups``; rows with a NULL in a
    group are not matched.  In a group of c cases and e eligible patients
    exactly min(per_case * c, e) are drawn, and the cases' numbers of controls
    differ by one at most: the control numbered i goes to the case numbered i modulo c.
    """
    numbered = numbered_at_random(cases, groups, "person_id", seed)
    size = cases.groupBy(*groups).agg(F.count(F.lit(1)).alias("cases"))
    drawn = numbered_at_random(eligible.join(size.select(*groups), list(groups), "left_semi"), groups, "person_id", seed + 1)
    drawn = drawn.join(size, list(groups)).where(F.col("number") < per_case * F.col("cases"))
    drawn = drawn.select(*groups, F.col("person_id").alias("control_id"), (F.col("number") % F.col("cases")).alias("number"))
    return drawn.join(numbered, [*groups, "number"]).select("control_id", F.col("person_id").alias("case_id"))
