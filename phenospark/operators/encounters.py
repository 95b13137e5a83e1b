"""Counting diagnosis encounters across overlapping evidence tiers.

A tier's evidence row is *suppressed* when the same patient has other
evidence, of any tier and whether counted or not, on the same date or in the
same visit, by the rules in ``OVERLAP_RULES``.  Surviving ``no_flag`` rows
count as distinct visits (a NULL visit counts as visit 1); surviving ``flag``
rows count as distinct dates.

Instead of one set difference per rule, every evidence row carries one bit
for its (tier, flag) pair.  Window aggregates ``bit_or`` over the patient's
rows on the same date and over the patient's rows in the same visit give each
row the set of pairs it shares a date or a visit with, and each rule becomes
two mask tests.  Window partitions compare NULL visit ids as equal, as set
difference does.  The same two windows also elect one representative row per
(patient, date) and per (patient, visit), which carries the tiers counted
there, so distinct dates and visits are counted by plain sums in the final
per-patient aggregate: no further distinct step or shuffle is needed.

Rows are made distinct before the windows, by an aggregate that combines
map-side.  A window group then holds one row for each tier, flag and date of a visit, or
visit of a date, however many diagnoses are filed under that visit or date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenospark.functions.flags import FLAG, NO_FLAG

PERSON = ("person_id",)
TIER_NAMES = ("broad", "acute", "gs")

# One bit per (tier, problem-list flag) pair.
BITS = {
    ("broad", NO_FLAG): 1,
    ("broad", FLAG): 2,
    ("acute", NO_FLAG): 4,
    ("acute", FLAG): 8,
    ("gs", NO_FLAG): 16,
    ("gs", FLAG): 32,
}
_B = BITS[("broad", NO_FLAG)] | BITS[("broad", FLAG)]
_A = BITS[("acute", NO_FLAG)] | BITS[("acute", FLAG)]

# For each (tier, flag): which pairs suppress the row when they share its date,
# whether a NULL date matches a NULL date in that test, and which pairs
# suppress it when they share its visit.  Flag rows are never tested by visit.
OVERLAP_RULES = {
    ("broad", NO_FLAG): (0, True, 0),
    ("broad", FLAG): (BITS[("broad", NO_FLAG)], True, 0),
    ("acute", NO_FLAG): (_B, False, _B),
    ("acute", FLAG): (_B | BITS[("acute", NO_FLAG)], True, 0),
    ("gs", NO_FLAG): (BITS[("broad", FLAG)] | BITS[("acute", FLAG)], False, _B | _A),
    ("gs", FLAG): (_B | _A | BITS[("gs", NO_FLAG)], True, 0),
}
# One bit per tier, for the tiers counted at a date or a visit.
TIER_BITS = {"broad": 1, "acute": 2, "gs": 4}

SURVIVAL_COLUMNS = (
    "person_id", "tier", "visit_occurrence_id", "condition_start_date", "problem_list_flag", "counted",
)
COUNT_COLUMNS = ("person_id", "non_problem_list_count", "problem_list_count")
COMBINED_COLUMNS = (
    "person_id", "biglist_npl", "biglist_pl", "an_npl", "an_pl", "gs_npl", "gs_pl", "total_visit_count",
)
PREFIX = {"broad": "biglist", "acute": "an", "gs": "gs"}


def _pair_case_sql(values: dict, otherwise: str) -> str:
    branches = " ".join(
        f"WHEN tier = '{tier}' AND problem_list_flag = '{flag}' THEN {value}"
        for (tier, flag), value in values.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def pair_bit() -> Column:
    """Bit of the row's (tier, flag) pair; 0 for rows that are not evidence."""
    return F.expr(_pair_case_sql(BITS, "0"))


def _tier_bit_sql() -> str:
    branches = " ".join(f"WHEN tier = '{tier}' THEN {bit}" for tier, bit in TIER_BITS.items())
    return f"CASE {branches} ELSE 0 END"


def _passes_sql(use_visit: bool) -> str:
    """The overlap rule of each row's pair as SQL; NULL where the visit test is not yet known."""
    tests = {}
    for pair, (date_bits, null_dates_match, visit_bits) in OVERLAP_RULES.items():
        mask = "date_mask" if null_dates_match else (
            "CASE WHEN condition_start_date IS NULL THEN 0 ELSE date_mask END"
        )
        ok = f"(({mask}) & {date_bits}) = 0"
        if visit_bits:
            ok = f"({ok} AND (visit_mask & {visit_bits}) = 0)" if use_visit else "NULL"
        tests[pair] = ok
    return _pair_case_sql(tests, "false")


def mark_survival(stream: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """Add ``counted`` and the per-date and per-visit count carriers to stream rows.

    ``stream`` has ``keys``, ``tier``, ``visit_occurrence_id``,
    ``condition_start_date``, ``problem_list_flag`` (NULL for rows that are
    not evidence) and ``pair_bit``.  Repeated rows count once.
    """
    stream = stream.distinct()
    by_date = Window.partitionBy(*keys, "condition_start_date")
    by_visit = Window.partitionBy(*keys, "visit_occurrence_id")
    order = [F.col("tier").asc_nulls_last(), F.col("problem_list_flag").asc_nulls_last(),
             F.col("visit_occurrence_id").asc_nulls_last()]
    tier_bit = _tier_bit_sql()
    date_carrier = F.expr(f"CASE WHEN problem_list_flag = '{FLAG}' AND passes_by_date THEN {tier_bit} ELSE 0 END")
    visit_carrier = F.expr(f"CASE WHEN problem_list_flag = '{NO_FLAG}' AND counted THEN {tier_bit} ELSE 0 END")
    with_date = (
        stream.withColumn("date_mask", F.bit_or("pair_bit").over(by_date))
        .withColumn("passes_by_date", F.expr(_passes_sql(use_visit=False)))
        .withColumns({
            "date_tiers": F.bit_or(date_carrier).over(by_date),
            "date_rep": F.row_number().over(by_date.orderBy(*order)) == 1,
        })
    )
    counted = F.expr(f"coalesce({_passes_sql(use_visit=True)}, false) AND problem_list_flag IS NOT NULL")
    return (
        with_date.withColumn("visit_mask", F.bit_or("pair_bit").over(by_visit))
        .withColumn("counted", counted)
        .withColumns({
            "visit_tiers": F.bit_or(visit_carrier).over(by_visit),
            "visit_rep": F.row_number().over(by_visit.orderBy(*order)) == 1,
        })
    )


def count_contributions() -> list[Column]:
    """Per-row columns whose per-patient sums and maxima give the six counts."""
    cols = []
    for tier, bit in TIER_BITS.items():
        at_date = f"date_rep AND condition_start_date IS NOT NULL AND (date_tiers & {bit}) != 0"
        at_visit = f"visit_rep AND (visit_tiers & {bit}) != 0"
        cols += [
            F.expr(f"CASE WHEN {at_date} THEN 1 ELSE 0 END AS c_{tier}_dates"),
            F.expr(f"CASE WHEN {at_visit} AND visit_occurrence_id IS NOT NULL THEN 1 ELSE 0 END AS c_{tier}_visits"),
            F.expr(f"{at_visit} AND visit_occurrence_id IS NULL AS c_{tier}_null_visit"),
            F.expr(f"coalesce({at_visit} AND visit_occurrence_id = 1, false) AS c_{tier}_visit_one"),
            F.expr(f"counted AND tier = '{tier}' AS c_{tier}_any"),
        ]
    return cols


def empty_contributions() -> list[Column]:
    """The same columns for rows that carry no diagnosis (all zero or false)."""
    cols = []
    for tier in TIER_BITS:
        cols += [F.expr(f"0 AS c_{tier}_dates"), F.expr(f"0 AS c_{tier}_visits"),
                 F.expr(f"false AS c_{tier}_null_visit"), F.expr(f"false AS c_{tier}_visit_one"),
                 F.expr(f"false AS c_{tier}_any")]
    return cols


def count_aggregates() -> list[Column]:
    aggs = []
    for tier in TIER_NAMES:
        aggs += [
            F.expr(f"CAST(sum(c_{tier}_dates) AS BIGINT) AS {tier}_dates"),
            F.expr(f"CAST(sum(c_{tier}_visits) AS BIGINT) AS {tier}_visits"),
            F.expr(f"max(c_{tier}_null_visit) AS {tier}_null_visit"),
            F.expr(f"max(c_{tier}_visit_one) AS {tier}_visit_one"),
            F.expr(f"max(c_{tier}_any) AS {tier}_any"),
        ]
    return aggs


def finish_counts(summary: DataFrame, gate: str) -> DataFrame:
    """Turn aggregated carriers into ``<prefix>_npl``, ``<prefix>_pl`` and ``has_<tier>``.

    A NULL visit counts as visit 1, so it adds one visit only when visit 1
    itself is not counted.  Glomerulosclerosis counts only where the SQL
    condition ``gate`` holds.
    """
    cols = {}
    for tier in TIER_NAMES:
        prefix = PREFIX[tier]
        has = f"coalesce({tier}_any, false)" + (f" AND ({gate})" if tier == "gs" else "")
        extra = f"CASE WHEN coalesce({tier}_null_visit, false) AND NOT coalesce({tier}_visit_one, false) THEN 1 ELSE 0 END"
        cols[f"has_{tier}"] = F.expr(has)
        cols[f"{prefix}_npl"] = F.expr(f"CAST(CASE WHEN {has} THEN coalesce({tier}_visits, 0) + {extra} ELSE 0 END AS BIGINT)")
        cols[f"{prefix}_pl"] = F.expr(f"CAST(CASE WHEN {has} THEN coalesce({tier}_dates, 0) ELSE 0 END AS BIGINT)")
    return summary.withColumns(cols)


def counts_of_tier(wide: DataFrame, tier: str, keys: Sequence[str] = PERSON) -> DataFrame:
    """The Counts table of one tier: ``keys, non_problem_list_count, problem_list_count``."""
    prefix = PREFIX[tier]
    return wide.where(F.col(f"has_{tier}")).select(
        *keys,
        F.col(f"{prefix}_npl").alias("non_problem_list_count"),
        F.col(f"{prefix}_pl").alias("problem_list_count"),
    )


def split_rows(merge_tier_rows: bool) -> Column:
    """Whether a patient's counts come out as two combined rows.

    Combining the tiers pairs acute counts with broad counts and
    glomerulosclerosis counts with acute counts, so a patient with broad and
    glomerulosclerosis counts but no acute counts has one row of each.
    """
    if merge_tier_rows:
        return F.lit(False)
    return F.col("has_broad") & F.col("has_gs") & ~F.col("has_acute")


def combined_counts(wide: DataFrame, keys: Sequence[str] = PERSON, merge_tier_rows: bool = False) -> DataFrame:
    """The six counts side by side with their total (NULL counts as 0).

    A tier the patient has no count row for gives NULL counts.  Unless
    ``merge_tier_rows`` is set, patients with broad and glomerulosclerosis but
    no acute counts get two rows, each with its own total.
    """

    def part(tier: str, present: Column) -> list[Column]:
        prefix = PREFIX[tier]
        return [
            F.when(present, F.col(f"{prefix}_npl")).alias(f"{prefix}_npl"),
            F.when(present, F.col(f"{prefix}_pl")).alias(f"{prefix}_pl"),
        ]

    whole = F.struct(
        *part("broad", F.col("has_broad")), *part("acute", F.col("has_acute")), *part("gs", F.col("has_gs"))
    )
    broad_only = F.struct(*part("broad", F.lit(True)), *part("acute", F.lit(False)), *part("gs", F.lit(False)))
    gs_only = F.struct(*part("broad", F.lit(False)), *part("acute", F.lit(False)), *part("gs", F.lit(True)))
    rows = F.when(split_rows(merge_tier_rows), F.array(broad_only, gs_only)).otherwise(F.array(whole))
    counts = ["biglist_npl", "biglist_pl", "an_npl", "an_pl", "gs_npl", "gs_pl"]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in counts[1:]), F.coalesce(F.col(counts[0]), F.lit(0)))
    present = F.col("has_broad") | F.col("has_acute") | F.col("has_gs")
    return (
        wide.where(present)
        .select(*keys, F.inline(rows))
        .withColumn("total_visit_count", total.cast("bigint"))
        .select(*keys, *[F.col(c).cast("bigint") for c in counts], "total_visit_count")
    )


def meets_count_threshold(threshold: int, merge_tier_rows: bool = False) -> Column:
    """Whether a patient has a combined row totalling at least ``threshold``.

    Evaluated on the wide counts: each split row is tested alone.
    """
    broad = F.col("biglist_npl") + F.col("biglist_pl")
    acute = F.col("an_npl") + F.col("an_pl")
    gs = F.col("gs_npl") + F.col("gs_pl")
    whole = broad + acute + gs
    return F.when(split_rows(merge_tier_rows), (broad >= threshold) | (gs >= threshold)).otherwise(
        whole >= threshold
    )


def max_combined_total(merge_tier_rows: bool = False) -> Column:
    """Largest ``total_visit_count`` among a patient's combined rows (NULL without rows)."""
    broad = F.col("biglist_npl") + F.col("biglist_pl")
    acute = F.col("an_npl") + F.col("an_pl")
    gs = F.col("gs_npl") + F.col("gs_pl")
    present = F.col("has_broad") | F.col("has_acute") | F.col("has_gs")
    value = F.when(split_rows(merge_tier_rows), F.greatest(broad, gs)).otherwise(broad + acute + gs)
    return F.when(present, value.cast("bigint"))
