"""Named queries of the case and near-case definitions.

Each function takes a Spark session and the directory holding the input
tables (one ``<table>.parquet`` per table) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phenospark.operators import encounters, evidence
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.tables import load_inputs


def plan(spark: SparkSession, data_dir: str, definition=GLOMERULAR, scenarios=None) -> CasePlan:
    return CasePlan(load_inputs(spark, data_dir), definition, scenarios)


def broad_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad-code diagnosis evidence under the age limit, tagged by problem-list flag."""
    i = load_inputs(spark, data_dir)
    return evidence.broad_evidence(i.condition_occurrence, i.person)


def specialist_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acute-nephritis evidence under the age limit seen by a nephrology clinic or clinician."""
    i = load_inputs(spark, data_dir)
    return evidence.specialist_evidence(
        i.condition_occurrence, i.visit_occurrence, i.care_site, i.provider, i.person
    )


def single_date_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose broad-code diagnoses all fall on one date (the glomerulosclerosis gate)."""
    return evidence.single_date_patients(load_inputs(spark, data_dir).condition_occurrence)


def comorbid_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glomerulosclerosis evidence under the age limit for patients passing the gate."""
    i = load_inputs(spark, data_dir)
    return evidence.comorbid_evidence(i.condition_occurrence, i.person)


def broad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad-code encounters per patient."""
    return plan(spark, data_dir).counts("broad")


def specialist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acute-nephritis encounters per patient not explained by broad-code evidence."""
    return plan(spark, data_dir).counts("acute")


def comorbid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glomerulosclerosis encounters per patient not explained by the higher tiers."""
    return plan(spark, data_dir).counts("gs")


def combined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six encounter counts side by side and their total, with the split rows."""
    return plan(spark, data_dir).combined_counts


def first_biopsy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest kidney biopsy under the age limit of each patient with a listed diagnosis."""
    return plan(spark, data_dir).first_biopsy


def first_transplant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest kidney transplant under the age limit of each patient."""
    return plan(spark, data_dir).first_transplant


def biopsy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First biopsy of each biopsied patient with their first transplant, if any."""
    return plan(spark, data_dir).biopsy_timeline


def case_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final case list."""
    return plan(spark, data_dir).case_cohort


def near_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cases with three or more nephrology visits, for chart review."""
    return plan(spark, data_dir).near_cases()


def evidence_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three tiers of evidence in one table, tagged by tier."""
    return plan(spark, data_dir).evidence_timeline


def evidence_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evidence row marked counted or suppressed by the tier overlap rules."""
    return plan(spark, data_dir).survival.select(*encounters.SURVIVAL_COLUMNS)


def case_cohort_merged_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case list with one combined count row per patient."""
    return plan(spark, data_dir, GLOMERULAR.with_options(merge_tier_rows=True)).case_cohort


def case_cohort_uniform_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case list with one problem-list rule for every tier."""
    return plan(spark, data_dir, GLOMERULAR.with_options(uniform_flags=True)).case_cohort
