"""When each patient first met the case definition.

A patient's status *as of* a date c is the definition applied to the
diagnoses and procedures recorded up to c.  Recomputing it for every date
would copy each row into every later date.  Instead each counted item gets
the interval of cutoffs over which it counts:

* a ``flag`` item (tier, date) counts from its date on, unless a row on the
  same date suppresses it, in which case it never counts;
* a ``no_flag`` row counts from its date until the first row of the same
  visit that suppresses it (a suppressor on the same date or earlier removes
  it at once); a ``no_flag`` item (tier, visit with NULL as 1) counts while
  any of its rows does;
* glomerulosclerosis items count only while the patient has exactly one
  broad-code date, that is from the first broad date up to the second.

Interval ends become +1/-1 changes on dates.  A running sum over each
patient's change dates gives every tier's count as of each date, and the
first date whose counts meet the threshold is the encounter onset.  The
running window holds one row per patient and calendar date on which
something changes, so its partitions are bounded by the calendar rather than
by a patient's number of rows.  Every step before it aggregates by item or
by date, so a patient with very many rows is spread over many tasks.

The biopsy route only ever switches on: once the first biopsy and any listed
diagnosis are recorded it holds, unless a transplant came first, in which
case it never holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenospark.functions.flags import NO_FLAG
from phenospark.operators.encounters import OVERLAP_RULES, PERSON, _pair_case_sql, meets_count_threshold

ONSET_COLUMNS = ("person_id", "index_date", "route")


def _date_ok_sql() -> str:
    """Whether no row on the same date suppresses the row (dates are never NULL here)."""
    return _pair_case_sql({pair: f"(date_mask & {bits}) = 0" for pair, (bits, _, _) in OVERLAP_RULES.items()}, "false")


def row_intervals(marked: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """Evidence rows with ``starts`` (NULL: never counts) and ``until`` (NULL: no end).

    ``marked`` are stream rows with their survival marks (``date_mask``).  The
    visit window repeats the partitioning of the survival marks, so it adds
    no shuffle.
    """
    by_visit = Window.partitionBy(*keys, "visit_occurrence_id")
    visit_bits = sorted({bits for _, _, bits in OVERLAP_RULES.values() if bits})
    first_suppressor = {
        bits: F.min(F.when((F.col("pair_bit").bitwiseAND(bits)) != 0, F.col("condition_start_date"))).over(by_visit)
        for bits in visit_bits
    }
    rows = marked.where(F.col("problem_list_flag").isNotNull() & F.col("condition_start_date").isNotNull())
    rows = rows.withColumns({f"_first_{bits}": col for bits, col in first_suppressor.items()})
    until = _pair_case_sql(
        {pair: f"_first_{bits}" for pair, (_, _, bits) in OVERLAP_RULES.items() if bits}, "CAST(NULL AS DATE)"
    )
    d = F.col("condition_start_date")
    return rows.withColumn("until", F.expr(until)).select(
        *keys, "tier", "problem_list_flag", "visit_occurrence_id", "until",
        F.when(F.expr(_date_ok_sql()) & (F.col("until").isNull() | (F.col("until") > d)), d).alias("starts"),
    )


def item_changes(intervals: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """``keys, tier, change_date, delta``: +1 where a counted item starts, -1 where it ends.

    A ``no_flag`` item joins the rows of visit NULL and visit 1, whose
    intervals are merged when they overlap.
    """
    no_flag = F.col("problem_list_flag") == NO_FLAG
    item = F.when(no_flag, F.coalesce(F.col("visit_occurrence_id"), F.lit(1))).otherwise(
        F.unix_date("starts").cast("bigint")
    )
    # Rows of one visit share their end; flag rows of one date share everything.
    part = F.when(no_flag, F.col("visit_occurrence_id").isNull()).otherwise(F.lit(False))
    parts = (
        intervals.where(F.col("starts").isNotNull())
        .groupBy(*keys, "tier", "problem_list_flag", item.alias("item"), part.alias("part"))
        .agg(F.min("starts").alias("s"), F.min("until").alias("e"))
    )
    never = F.lit("9999-12-31").cast("date")
    e_open = F.coalesce(F.col("e"), never)
    merged = parts.groupBy(*keys, "tier", "problem_list_flag", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("s").alias("s1"), F.min_by(e_open, F.col("s")).alias("e1"),
        F.max("s").alias("s2"), F.max_by(e_open, F.col("s")).alias("e2"),
        # Of parts that start together, e1 and e2 may be the same one's end.
        F.max(e_open).alias("last_end"),
    )
    change = "struct<change_date:date,delta:int>"

    def point(date: str, delta: int) -> Column:
        return F.struct(F.col(date).alias("change_date"), F.lit(delta).alias("delta"))

    joined = (F.col("n") == 1) | (F.col("e1") >= F.col("s2"))
    changes = F.when(
        joined, F.array(point("s1", 1), point("last_end", -1))
    ).otherwise(F.array(point("s1", 1), point("e1", -1), point("s2", 1), point("e2", -1))).cast(f"array<{change}>")
    return (
        merged.select(*keys, "tier", F.inline(changes))
        .where(F.col("change_date") < never)
    )


def encounter_status(marked: DataFrame, threshold: int, merge_tier_rows: bool = False,
                     keys: Sequence[str] = PERSON) -> DataFrame:
    """``keys, change_date, holds``: whether the encounter route holds from each date of change on."""
    changes = item_changes(row_intervals(marked, keys), keys)
    per_tier = {t: F.sum(F.when(F.col("tier") == t, F.col("delta")).otherwise(0)) for t in ("broad", "acute", "gs")}
    broad_dates = marked.where((F.col("tier") == "broad") & F.col("condition_start_date").isNotNull()).select(
        *keys, F.col("condition_start_date").alias("change_date"), F.lit(None).cast("string").alias("tier"),
        F.lit(0).alias("delta"), F.lit(1).alias("broad_date"),
    )
    steps = (
        changes.withColumn("broad_date", F.lit(0))
        .unionByName(broad_dates)
        .groupBy(*keys, "change_date")
        .agg(*[v.alias(f"d_{t}") for t, v in per_tier.items()], F.max("broad_date").alias("new_broad_date"))
    )
    so_far = Window.partitionBy(*keys).orderBy("change_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select(
        *keys, "change_date",
        *[F.sum(f"d_{t}").over(so_far).alias(t) for t in per_tier],
        F.sum("new_broad_date").over(so_far).alias("broad_dates"),
    )
    gs = F.when(F.col("broad_dates") == 1, F.col("gs")).otherwise(F.lit(0))
    counts = running.select(
        *keys, "change_date",
        F.col("broad").alias("biglist_npl"), F.lit(0).alias("biglist_pl"),
        F.col("acute").alias("an_npl"), F.lit(0).alias("an_pl"),
        gs.alias("gs_npl"), F.lit(0).alias("gs_pl"),
        (F.col("broad") > 0).alias("has_broad"), (F.col("acute") > 0).alias("has_acute"), (gs > 0).alias("has_gs"),
    )
    return counts.select(*keys, "change_date", meets_count_threshold(threshold, merge_tier_rows).alias("holds"))


def biopsy_onset() -> Column:
    """The date from which a patient's summary meets the biopsy route, NULL if it never does."""
    return F.when(F.col("by_biopsy"), F.greatest("biopsy_date", "first_dx_date"))


def membership(summary: DataFrame, status: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """``keys, change_date, holds``: whether either route holds from each date of change on.

    The biopsy route never stops holding, so it overrides all later encounter changes.
    """
    biopsies = summary.select(*keys, biopsy_onset().alias("bx")).where("bx is not null")
    either = F.col("holds") | F.coalesce(F.col("change_date") >= F.col("bx"), F.lit(False))
    changes = status.join(biopsies, list(keys), "left").select(*keys, "change_date", either.alias("holds"))
    return changes.unionByName(biopsies.select(*keys, F.col("bx").alias("change_date"), F.lit(True).alias("holds")))


def sizes_by_period(members: DataFrame, periods: DataFrame, period_of: Column) -> DataFrame:
    """List size at the end of each period, with the patients that entered and left since the one before.

    ``members`` are dates of change of patients' membership; ``period_of`` places
    a ``change_date`` in its period, NULL past the last one.  ``periods`` has one column, ``period``.
    """
    last = members.withColumn("period", period_of).where("period is not null")
    last = last.groupBy("person_id", "period").agg(F.max_by("holds", "change_date").alias("now"))
    before = F.lag("now", 1, False).over(Window.partitionBy("person_id").orderBy("period"))
    moves = last.withColumn("before", before).groupBy("period").agg(
        F.expr("count_if(now AND NOT before)").alias("entered"), F.expr("count_if(before AND NOT now)").alias("exited")
    )
    # One row for each period, so the running total is a single small task.
    so_far = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = periods.join(moves, "period", "left").fillna(0)
    return whole.select("period", F.sum(F.col("entered") - F.col("exited")).over(so_far).alias("cases"), "entered", "exited")


def onset(summary: DataFrame, status: DataFrame, cases: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """``person_id, index_date, route`` for each case: the earlier of the two routes' onsets.

    ``status`` tells when the encounter route held (``encounter_status``).
    """
    encounters = status.where("holds").groupBy(*keys).agg(F.min("change_date").alias("enc"))
    routes = summary.join(cases, list(keys), "left_semi").select(*keys, biopsy_onset().alias("bx"))
    routes = routes.join(encounters, list(keys), "left")
    route: Column = F.when(F.col("bx").isNull() | (F.col("enc") <= F.col("bx")), F.lit("encounters")).otherwise(
        F.lit("biopsy")
    )
    return routes.select(*keys, F.least("enc", "bx").alias("index_date"), route.alias("route"))
