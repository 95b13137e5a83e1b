"""Study results built on the case list.

Each takes a ``CasePlan``.  Results that use the case list more than once store
it first, so that the definition is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.functions import in_codes
from phenospark.operators import evidence, matching, survival
from phenospark.phenotypes.glomerular import DAYS_PER_YEAR
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.store import ResultStore, stored

CONTROLS_PER_CASE = 4
# Kind, table, date, concept, and source text (NULL where the table has none) of each clinical event.
EVENT_TABLES = (
    ("visit", "visit_occurrence", "visit_start_date", "visit_concept_id", "visit_source_value"),
    ("condition", "condition_occurrence", "condition_start_date", "condition_concept_id", "condition_source_value"),
    ("procedure", "procedure_occurrence", "procedure_date", "procedure_concept_id", "procedure_source_value"),
    ("death", "death", "death_date", "cause_concept_id", None),
)


def clinical_events(plan: CasePlan) -> DataFrame:
    """Visits, diagnoses, procedures and deaths of all patients in one table."""
    events = None
    for kind, table, date, concept, text in EVENT_TABLES:
        rows = getattr(plan.inputs, table)
        part = rows.select(
            "person_id",
            F.lit(kind).alias("kind"),
            F.col(date).alias("event_date"),
            F.col(concept).cast("bigint").alias("concept_id"),
            (F.col("visit_occurrence_id") if text else F.lit(None)).cast("bigint").alias("visit_occurrence_id"),
            (F.col(text) if text else F.lit(None)).cast("string").alias("source_value"),
        )
        events = part if events is None else events.unionByName(part)
    return events


def patient_lists(plan: CasePlan) -> DataFrame:
    """``person_id, stratum``: every ``case`` and ``near_case``."""
    cases = stored(plan.case_cohort, "case-list")
    near = plan.near_cases(cases)
    return cases.withColumn("stratum", F.lit("case")).unionByName(near.select("person_id", F.lit("near_case").alias("stratum")))


def case_controls(plan: CasePlan, per_case: int = CONTROLS_PER_CASE, seed: int = 1) -> DataFrame:
    """Controls for each case, matched on sex and birth year.

    Eligible are patients with a known birth, a visit, no listed kidney
    diagnosis and no death record.
    """
    i = plan.inputs
    groups = ["gender_concept_id", "birth_year"]
    people = i.person.where("birth_datetime is not null").select("person_id", "gender_concept_id", F.year("birth_datetime").alias("birth_year"))
    cases = stored(people.join(plan.case_cohort, "person_id", "left_semi"), "cases-to-match")
    eligible = people.join(i.visit_occurrence.select("person_id"), "person_id", "left_semi")
    for excluded in (evidence.kidney_diagnoses(i.condition_occurrence, plan.definition), cases, i.death):
        eligible = eligible.join(excluded.select("person_id"), "person_id", "left_anti")
    return matching.matched_controls(cases, stored(eligible, "eligible-controls"), groups, per_case, seed)


def transplant_free_survival(plan: CasePlan) -> DataFrame:
    """Share of cases without a transplant by days since they first met the definition.

    Transplants count at any age.  Follow-up without one ends at the last visit.  Patients
    transplanted by their index date are left out.
    """
    i = plan.inputs
    cases = stored(plan.index_dates.select("person_id", "index_date"), "index-dates")
    transplants = i.procedure_occurrence.where(in_codes("procedure_concept_id", plan.definition.transplant))
    transplants = transplants.groupBy("person_id").agg(F.min("procedure_date").alias("transplant_date"))
    last_visits = i.visit_occurrence.join(cases, "person_id", "left_semi").groupBy("person_id").agg(
        F.max("visit_start_date").alias("last_visit")
    )
    followed = cases.join(transplants, "person_id", "left").join(last_visits, "person_id", "left")
    happened = F.col("transplant_date").isNotNull()
    censored = F.greatest(F.datediff("last_visit", "index_date"), F.lit(0))
    days = F.when(happened, F.datediff("transplant_date", "index_date")).otherwise(censored).cast("bigint")
    followed = followed.select(days.alias("days"), happened.alias("happened"))
    return survival.kaplan_meier(followed.where("not happened or days > 0"), "transplants")


def comorbidities(plan: CasePlan) -> DataFrame:
    """Patients with each diagnosis code outside the definition, among cases and all others.

    ``odds_ratio`` compares cases and others, with half a patient added to
    each of the four groups.  A patient counts once for a code however often it was recorded.
    """
    i, d = plan.inputs, plan.definition
    cases = plan.case_cohort.withColumn("is_case", F.lit(True))
    people = stored(i.person.select("person_id").join(cases, "person_id", "left").fillna(False, "is_case"), "population")
    recorded = i.condition_occurrence.where(~in_codes("condition_concept_id", d.any_dx))
    recorded = recorded.select("person_id", F.col("condition_concept_id").alias("concept_id")).distinct()
    per_code = recorded.join(people, "person_id").groupBy("concept_id").agg(
        F.count_if("is_case").alias("case_patients"), F.expr("count_if(NOT is_case)").alias("other_patients")
    )
    everyone = people.agg(F.count_if("is_case").alias("cases"), F.count(F.lit(1)).alias("all")).first()
    a, b = F.col("case_patients"), F.col("other_patients")
    c, others_without = F.lit(everyone["cases"]) - a, F.lit(everyone["all"] - everyone["cases"]) - b
    odds = ((a + 0.5) * (others_without + 0.5)) / ((b + 0.5) * (c + 0.5))
    return per_code.withColumn("odds_ratio", odds)


def export_study(plan: CasePlan, export: ResultStore, links: ResultStore) -> DataFrame:
    """Store the cases' events without ids, dates or text, and return them.

    Each case gets a random ``study_id``.  Its link to ``person_id`` is stored
    under ``links`` alone, so the export can be handed on by itself.
    """
    for store in (links, export):
        store.begin()
    people = plan.inputs.person.select("person_id", "gender_concept_id", F.to_date("birth_datetime").alias("birth_date"))
    cases = plan.index_dates.join(people, "person_id").select(
        F.uuid().alias("study_id"),
        "person_id",
        "index_date",
        "gender_concept_id",
        F.floor(F.datediff("index_date", "birth_date") / DAYS_PER_YEAR).cast("int").alias("index_age_years"),
    )
    linked = links.save("study_ids", cases)
    events = clinical_events(plan).join(linked, "person_id").select(
        "study_id", "gender_concept_id", "index_age_years", "kind", "concept_id",
        F.datediff("event_date", "index_date").cast("bigint").alias("days_from_index"),
    )
    records = export.save("study_events", events.distinct())
    # The link goes first: an export is never without the table that can trace it.
    links.publish()
    export.publish()
    return records


def review_worklist(plan: CasePlan, store: ResultStore) -> DataFrame:
    """Store the charts to review, one folder for each clinic, and return them.

    Every case and near case is listed with its clinic and record number.  A
    clinic's folder holds its whole rows and can be handed over alone; patients
    without a clinic are in the folder ``clinic=none``.
    """
    store.begin()
    people = plan.inputs.person.select("person_id", "care_site_id", F.col("person_source_value").alias("record_number"))
    charts = patient_lists(plan).join(people, "person_id", "left").select("person_id", "stratum", "care_site_id", "record_number")
    charts = charts.withColumn("clinic", F.coalesce(F.col("care_site_id").cast("string"), F.lit("none")))
    # Few files for each clinic, and more than one for a clinic too large for a single task.
    worklist = store.save("chart_review_worklist", charts.hint("rebalance", "clinic"), "clinic")
    store.publish()
    return worklist.drop("clinic")
