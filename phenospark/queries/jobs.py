"""Named queries that run whole jobs and return their stored results.

Each call stores its tables in a fresh run folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns the stored table
read back, so what is returned is exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phenospark.operators import cohorts
from phenospark.plans import refresh
from phenospark.plans.jobs import build_case_cohort, build_near_cases, ingest_rows
from phenospark.sources.codelist import validate_codeset
from phenospark.sources.store import ResultStore, VersionedResults, run_root
from phenospark.sources.tables import load_inputs, read_table

# Patient looked up by the near-case spot check.
LOOKUP_PERSON_ID = 1


def case_cohort_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole case job, store its results under ``root`` and return the stored final cohort."""
    return build_case_cohort(spark, load_inputs(spark, data_dir), ResultStore(spark, root or run_root(spark, "case_cohort")))


def near_case_build(
    spark: SparkSession, data_dir: str, cases: str | None = None, root: str | None = None
) -> DataFrame:
    """Select and store the near cases, and return the stored table.

    ``cases`` is where an earlier case job stored its results; the job reads
    that cohort and fails if there is none.  Without it the case job runs first.
    """
    if cases is None:
        cases = run_root(spark, "case_cohort")
        case_cohort_build(spark, data_dir, cases)
    near = ResultStore(spark, root or run_root(spark, "near_cases"))
    return build_near_cases(spark, load_inputs(spark, data_dir), ResultStore(spark, cases), near)


def patient_lookup(
    spark: SparkSession, data_dir: str, person_id: int = LOOKUP_PERSON_ID, near_cases: str | None = None
) -> DataFrame:
    """Spot check of one patient's row in the near-case table stored at ``near_cases``.

    The lookup is a filter on the stored table; only without one are the jobs run first.
    """
    if near_cases is None:
        near_cases = run_root(spark, "near_cases")
        near_case_build(spark, data_dir, root=near_cases)
    return cohorts.patient_lookup(ResultStore(spark, near_cases).load("near_cases"), person_id)


def condition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct diagnosis rows of known patients (others quarantined); return the clean table."""
    store = ResultStore(spark, run_root(spark, "condition_ingest"))
    return ingest_rows(read_table(spark, data_dir, "condition_occurrence"), read_table(spark, data_dir, "person"),
                       store, "condition_occurrence", "condition_occurrence_quarantine")


def procedure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct procedure rows of known patients (others quarantined); return the clean table."""
    store = ResultStore(spark, run_root(spark, "procedure_ingest"))
    return ingest_rows(read_table(spark, data_dir, "procedure_occurrence"), read_table(spark, data_dir, "person"),
                       store, "procedure_occurrence", "procedure_occurrence_quarantine")


def condition_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the diagnoses, apply a delivery of changes to them and return the new version."""
    versions = VersionedResults(spark, run_root(spark, "diagnoses"))
    refresh.start_diagnoses(read_table(spark, data_dir, "condition_occurrence"), versions)
    return refresh.apply_delivery(read_table(spark, data_dir, "condition_delivery"), versions)


def cohort_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both patient lists, apply a delivery of diagnosis changes and return whose status it changed."""
    versions = VersionedResults(spark, run_root(spark, "cohort"))
    inputs = load_inputs(spark, data_dir)
    refresh.start_cohort(inputs, versions)
    return refresh.refresh_cohort(inputs, read_table(spark, data_dir, "condition_delivery"), versions)


def codeset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the diagnosis code list and store it unchanged; fail and store nothing if invalid."""
    codeset = read_table(spark, data_dir, "condition_codeset")
    validate_codeset(codeset)
    store = ResultStore(spark, run_root(spark, "codeset_ingest"))
    store.begin()
    out = store.save("condition_codeset", codeset)
    store.publish()
    return out
