"""Named queries of studies on the case list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phenospark.plans import epidemiology, studies, validation
from phenospark.plans.case_plan import CasePlan
from phenospark.queries.codes import subtypes
from phenospark.queries.review import read_reviews
from phenospark.sources.store import ResultStore, run_root, stored
from phenospark.sources.tables import load_inputs, read_table

# Definitions compared with chart review.
AGE_LIMITS_YEARS = (18, 21, 25, 30)
MIN_ENCOUNTERS = (1, 2, 3, 4)


def _plan(spark: SparkSession, data_dir: str) -> CasePlan:
    return CasePlan(load_inputs(spark, data_dir))


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four controls for each case, matched on sex and birth year."""
    return studies.case_controls(_plan(spark, data_dir))


def transplant_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of the time from first meeting the definition to a transplant."""
    return studies.transplant_free_survival(_plan(spark, data_dir))


def case_comorbidity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more common each other diagnosis is among cases."""
    return studies.comorbidities(_plan(spark, data_dir))


def study_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identified events of all cases, stored apart from the link to their patients."""
    export, links = (ResultStore(spark, run_root(spark, name)) for name in ("study-export", "study-links"))
    return studies.export_study(_plan(spark, data_dir), export, links)


def chart_review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charts to review by clinic, with their record numbers."""
    return studies.review_worklist(_plan(spark, data_dir), ResultStore(spark, run_root(spark, "worklist")))


def validated_cohort_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store both patient lists with their review status, the confirmed patients, and those still to review."""
    store = ResultStore(spark, root or run_root(spark, "validated-cohort"))
    return validation.build_validated_cohort(_plan(spark, data_dir), read_reviews(spark, data_dir), store)


def definition_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement with chart review for each age limit, encounter threshold and biopsy rule."""
    reviews = read_reviews(spark, data_dir)
    return validation.definition_accuracy(load_inputs(spark, data_dir), reviews, AGE_LIMITS_YEARS, MIN_ENCOUNTERS)


def case_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases per 100,000 patient-years by calendar year, age group and sex."""
    return epidemiology.incidence(_plan(spark, data_dir))


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, race, ethnicity, subtype, route and age of cases, near cases and all other patients."""
    plan = _plan(spark, data_dir)
    cases = stored(plan.index_dates, "index-dates")
    kinds = subtypes(plan.inputs.condition_occurrence, cases.select("person_id"), read_table(spark, data_dir, "condition_codeset"))
    return epidemiology.characteristics(plan, cases, kinds)
