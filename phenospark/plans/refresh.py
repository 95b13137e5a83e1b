"""Keeping diagnoses and both patient lists current as corrections arrive.

All tables of a state are versions of one ``VersionedResults``, so a delivery
replaces the diagnosis table and the lists built on it in a single step.  A
stopped run leaves the previous version current, and a rerun starts afresh.

Only *touched* patients are computed anew: those who had or now have a kidney
diagnosis among the changed rows.  The case definition looks at one patient at
a time, so all others keep their status.  Diagnoses that the lists may depend on
are kept apart on the way, so that they are not searched for in the new table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.functions import in_codes
from phenospark.operators import changes, cohorts
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.store import VersionedResults
from phenospark.sources.tables import REQUIRED_COLUMNS, CohortInputs

DIAGNOSES, QUARANTINE = "condition_occurrence", "condition_delivery_quarantine"
CASES, NEAR_CASES = "case_cohort", "near_cases"
DIAGNOSIS_KEY = "condition_occurrence_id"
# Columns without which a delivered diagnosis can't be placed.
REQUIRED = ("person_id", "condition_concept_id", "condition_start_date")


def start_diagnoses(conditions: DataFrame, versions: VersionedResults) -> DataFrame:
    """Store the first version of the diagnosis table, copies counted once."""
    store = versions.begin()
    table = store.save(DIAGNOSES, changes.one_row_each(conditions, DIAGNOSIS_KEY))
    store.publish()
    return table


def _deliver(delivery: DataFrame, previous, store) -> tuple[DataFrame, DataFrame]:
    """Save the updated diagnoses and the invalid changes; returns the table and the deciding changes."""
    deciding = store.save("applied_changes", changes.deciding_changes(delivery, DIAGNOSIS_KEY, REQUIRED))
    table = store.save(DIAGNOSES, changes.apply_changes(previous.load(DIAGNOSES), deciding, DIAGNOSIS_KEY))
    store.save(QUARANTINE, delivery.where(~changes.is_valid(REQUIRED)).distinct())
    return table, deciding


def apply_delivery(delivery: DataFrame, versions: VersionedResults) -> DataFrame:
    """Apply a delivery to the current diagnosis table, as its next version."""
    previous, store = versions.current(), versions.begin()
    table, _ = _deliver(delivery, previous, store)
    store.publish()
    return table


def start_cohort(inputs: CohortInputs, versions: VersionedResults, definition: CaseDefinition = GLOMERULAR) -> None:
    """Store the first version of the diagnoses and of both patient lists."""
    store = versions.begin()
    diagnoses = store.save(DIAGNOSES, changes.one_row_each(inputs.condition_occurrence, DIAGNOSIS_KEY))
    plan = CasePlan(inputs.replace(condition_occurrence=diagnoses), definition)
    cases = store.save(CASES, plan.case_cohort)
    store.save(NEAR_CASES, _near_cases(inputs, inputs.visit_occurrence, cases, definition))
    store.publish()


def _near_cases(inputs: CohortInputs, visits: DataFrame, cases: DataFrame, definition: CaseDefinition) -> DataFrame:
    return cohorts.near_cases(visits, inputs.care_site, inputs.provider, cases, definition, cases_may_hold_null=False)


def kidney_rows(before: DataFrame, deciding: DataFrame, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """Kidney diagnoses before the changes, and those that the changes name.

    ``changed`` marks what is added, replaced or withdrawn, and ``current`` what holds after the changes.
    """
    kidney = in_codes("condition_concept_id", definition.any_dx)
    columns = [name for name, _ in REQUIRED_COLUMNS[DIAGNOSES]]
    replaced = deciding.select(DIAGNOSIS_KEY, F.lit(True).alias("replaced"))
    changed = F.coalesce("replaced", F.lit(False))
    old = before.where(kidney).join(replaced, DIAGNOSIS_KEY, "left").select(
        *columns, changed.alias("changed"), (~changed).alias("current")
    )
    new = deciding.where(kidney).select(*columns, F.lit(True).alias("changed"), (F.col("change_type") == "upsert").alias("current"))
    return old.unionByName(new)


def touched_patients(kidney: DataFrame) -> DataFrame:
    """``person_id`` of everyone whose kidney diagnoses (``kidney_rows``) the changes add, replace or withdraw."""
    return kidney.where("changed AND person_id IS NOT NULL").select("person_id").distinct()


def refresh_cohort(
    inputs: CohortInputs, delivery: DataFrame, versions: VersionedResults, definition: CaseDefinition = GLOMERULAR
) -> DataFrame:
    """Apply a delivery to the current version and bring both lists up to date.

    Returns ``person_id, status_before, status_after`` for every patient in a list before or after.
    """
    previous, store = versions.current(), versions.begin()
    _, deciding = _deliver(delivery, previous, store)
    kidney = store.save("kidney_diagnoses", kidney_rows(previous.load(DIAGNOSES), deciding, definition))
    touched = store.save("touched_patients", touched_patients(kidney))

    def of_touched(table: DataFrame) -> DataFrame:
        return table.join(touched, "person_id", "left_semi")

    diagnoses = of_touched(kidney.where("current"))
    plan = CasePlan(
        inputs.replace(condition_occurrence=diagnoses, procedure_occurrence=of_touched(inputs.procedure_occurrence)), definition
    )
    old_cases, old_near = previous.load(CASES), previous.load(NEAR_CASES)
    cases = store.save(CASES, old_cases.join(touched, "person_id", "left_anti").unionByName(plan.case_cohort))

    # Visits without a patient form a near case only while there are no cases, so they are looked at each time.
    known = touched.withColumn("touched", F.lit(True))
    visits = inputs.visit_occurrence.join(known, "person_id", "left").where("touched or person_id is null").drop("touched")
    same = old_near.where("person_id is not null").join(touched, "person_id", "left_anti")
    near = store.save(NEAR_CASES, same.unionByName(_near_cases(inputs, visits, cases, definition)))

    report = store.save("status_changes", status_changes((old_cases, old_near), (cases, near)))
    store.publish()
    return report


def status_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Each listed patient's status by the (case, near-case) lists before and after."""
    rows = None
    for when, lists in (("before", before), ("after", after)):
        for status, members in zip(("case", "near_case"), lists):
            part = members.select("person_id", *[F.lit(status if when == w else None).cast("string").alias(f"status_{w}") for w in ("before", "after")])
            rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("person_id").agg(
        *[F.coalesce(F.max(c), F.lit("none")).alias(c) for c in ("status_before", "status_after")]
    )
