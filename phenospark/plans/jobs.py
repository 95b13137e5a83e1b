"""Whole jobs: validate inputs, build every result, store each one.

``build_case_cohort`` is the entry point of the case definition and stores
every intermediate table; ``build_near_cases`` runs after it and reads the
stored cohort, never a recomputation that could differ.  Each step reads the
previous step's stored table, so a lost executor only repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.operators import cohorts, encounters
from phenospark.operators.intake import distinct_rows, mark_known
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.store import ResultMissingError, ResultStore, stored
from phenospark.sources.tables import CohortInputs

CASE_TABLES = (
    "kidney_stream", "patient_summary", "evidence_survival", "broad_evidence", "specialist_evidence",
    "single_date_patients", "comorbid_evidence", "broad_counts", "specialist_counts", "comorbid_counts",
    "combined_counts", "biopsy_timeline", "final_cohort",
)


def build_case_cohort(
    spark: SparkSession, inputs: CohortInputs, store: ResultStore, definition: CaseDefinition = GLOMERULAR
) -> DataFrame:
    """Validate the seven inputs, store every intermediate result and the final cohort.

    Returns the stored final cohort.  Refuses to run where a result is
    already published.
    """
    inputs.validate_all()
    store.begin()
    plan = CasePlan(inputs, definition)
    # One pass over the diagnoses: the marked stream is stored and every later
    # step reads it back instead of rescanning the diagnosis table.
    marked = store.save("kidney_stream", plan.marked)
    plan.__dict__["marked"] = marked
    summary = store.save("patient_summary", plan.summary)
    plan.__dict__["summary"] = summary
    survival = store.save("evidence_survival", plan.survival)
    plan.__dict__["survival"] = survival
    for tier, name in (("broad", "broad_evidence"), ("acute", "specialist_evidence"), ("gs", "comorbid_evidence")):
        store.save(name, plan.tier_evidence(tier))
    store.save("single_date_patients", plan.single_date_gate)
    for tier, name in (("broad", "broad_counts"), ("acute", "specialist_counts"), ("gs", "comorbid_counts")):
        store.save(name, encounters.counts_of_tier(summary, tier))
    store.save("combined_counts", plan.combined_counts)
    store.save("biopsy_timeline", plan.biopsy_timeline)
    final = store.save("final_cohort", plan.case_cohort)
    store.publish()
    return final


def build_near_cases(
    spark: SparkSession,
    inputs: CohortInputs,
    cases: ResultStore,
    store: ResultStore,
    definition: CaseDefinition = GLOMERULAR,
) -> DataFrame:
    """Select and store the near cases, excluding the stored case cohort.

    Fails clearly when the case job has not published its cohort, and refuses
    to replace a published near-case table.
    """
    try:
        cohort = cases.load("final_cohort")
    except ResultMissingError as exc:
        raise ResultMissingError("run the case cohort job first: no stored case cohort was found") from exc
    store.begin()
    near = cohorts.near_cases(inputs.visit_occurrence, inputs.care_site, inputs.provider, cohort, definition)
    out = store.save("near_cases", near)
    store.publish()
    return out


def ingest_rows(
    raw: DataFrame, person: DataFrame, store: ResultStore, clean_name: str, quarantine_name: str
) -> DataFrame:
    """Store one row per distinct input row of a known patient; distinct rows of unknown patients go to quarantine.

    Both outputs keep the input's columns and values unchanged.
    """
    store.begin()
    marked = stored(mark_known(distinct_rows(raw), person), "marked-rows")
    clean = store.save(clean_name, marked.where("_known").drop("_known"))
    store.save(quarantine_name, marked.where("NOT _known").drop("_known"))
    store.publish()
    return clean
