"""Inclusion, exclusion and near-case selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.operators.evidence import nephrology_ids
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition


def not_in(
    rows: DataFrame,
    column: str,
    excluded: DataFrame,
    excluded_column: str | None = None,
    excluded_may_hold_null: bool = True,
) -> DataFrame:
    """Rows whose ``column`` is ``NOT IN`` the ``excluded_column`` values, with SQL's NULL semantics.

    ``x NOT IN (S)`` is true for every row when S is empty; otherwise it is
    false when S holds a NULL, and NULL (dropped) when x is NULL.  Spark plans a
    literal ``NOT IN`` subquery as a null-aware anti join that always
    broadcasts S; here S is joined with an ordinary anti join, which the planner
    may shuffle when S is large, and one scalar subquery (does S hold a NULL,
    is it empty) settles the NULL cases once for the whole query.  Callers that
    know S has no NULL (``excluded_may_hold_null=False``) skip the NULL count.
    """
    excluded_column = excluded_column or column
    values = excluded.select(F.col(excluded_column).alias("_excluded"))
    # 0: S holds a NULL, nothing passes; 1: S is non-empty, non-NULL x not in S pass; 2: S is empty, all pass.
    if excluded_may_hold_null:
        mode = values.select(
            F.when(F.count_if(F.col("_excluded").isNull()) > 0, F.lit(0))
            .when(F.count(F.lit(1)) == 0, F.lit(2))
            .otherwise(F.lit(1))
        ).scalar()
    else:
        # Counting the same non-NULL values the anti join reads keeps both plans
        # identical, so the subquery reuses the join side's shuffles.
        mode = values.where(F.col("_excluded").isNotNull()).select(
            F.when(F.count(F.lit(1)) == 0, F.lit(2)).otherwise(F.lit(1))
        ).scalar()
    kept = rows.join(values, rows[column] == F.col("_excluded"), "left_anti")
    needed = F.when(F.col(column).isNull(), F.lit(2)).otherwise(F.lit(1))
    return kept.where(needed <= mode)


def exclude_deceased(qualified: DataFrame, death: DataFrame) -> DataFrame:
    """Remove patients listed in the death table (NOT IN semantics; the death date is ignored)."""
    return not_in(qualified, "person_id", death, "person_id")


def nephrology_visits(
    visits: DataFrame, care_sites: DataFrame, providers: DataFrame, definition: CaseDefinition = GLOMERULAR
) -> DataFrame:
    """Visits whose care site or whose own provider has a nephrology specialty.

    The nephrology sites and providers are small id sets; visits are joined to
    them without shuffling the visit table when the planner broadcasts them.
    """
    sites = nephrology_ids(care_sites, "care_site_id", definition).withColumn("site_is_nephrology", F.lit(True))
    provs = nephrology_ids(providers, "provider_id", definition).withColumn("provider_is_nephrology", F.lit(True))
    return (
        visits.join(sites, "care_site_id", "left")
        .join(provs, "provider_id", "left")
        .where(F.col("site_is_nephrology") | F.col("provider_is_nephrology"))
        .drop("site_is_nephrology", "provider_is_nephrology")
    )


def near_cases(
    visits: DataFrame,
    care_sites: DataFrame,
    providers: DataFrame,
    cases: DataFrame,
    definition: CaseDefinition = GLOMERULAR,
    cases_may_hold_null: bool = True,
) -> DataFrame:
    """Non-cases with at least ``near_case_threshold`` distinct nephrology visits.

    No age, death or diagnosis test applies.  Cases are removed with NOT IN
    semantics: visits without a patient pass only when there are no cases.
    """
    neph = nephrology_visits(visits.select("visit_occurrence_id", "person_id", "care_site_id", "provider_id"),
                             care_sites, providers, definition).select("person_id", "visit_occurrence_id")
    count = F.count_distinct("visit_occurrence_id").cast("bigint").alias("total_count")
    enough = F.col("total_count") >= definition.near_case_threshold
    if cases_may_hold_null:
        return not_in(neph.groupBy("person_id").agg(count).where(enough), "person_id", cases)
    # Every case marks its own patient's group and that of the visits without a patient,
    # so one aggregate counts visits and removes cases.
    marked = cases.select(
        F.explode(F.array("person_id", F.lit(None).cast("bigint"))).alias("person_id"),
        F.lit(None).cast("bigint").alias("visit_occurrence_id"),
        F.lit(True).alias("is_case"),
    )
    grouped = neph.withColumn("is_case", F.lit(False)).unionByName(marked).groupBy("person_id")
    return grouped.agg(count, F.max("is_case").alias("is_case")).where(enough & ~F.col("is_case")).drop("is_case")


def patient_lookup(result: DataFrame, person_id: int) -> DataFrame:
    """The rows of a stored per-patient result for one patient (a spot check)."""
    return result.where(F.col("person_id") == F.lit(person_id).cast("bigint"))
