"""Diagnosis evidence: which coded diagnoses count, in which tier, with which flag.

Evidence rows have the columns ``person_id, visit_occurrence_id,
condition_start_date, problem_list_flag`` (plus ``tier`` in the combined
timeline).  The three tiers are

* ``broad``: broad glomerular disease codes, under the age limit;
* ``acute``: acute nephritis codes under the age limit, kept only when the
  visit's care site or the diagnosis' own provider is a nephrology one; the
  visit id is taken from the visit table, so an id naming no visit becomes NULL;
* ``gs``: glomerulosclerosis under the age limit, only for patients whose broad
  codes (at any age, of any type) fall on exactly one date.

All operators are lazy and filter by code before any shuffle, so the large
diagnosis table is scanned with the code list pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.functions import age_days, birth_date, in_codes, problem_list_flags, tier_of
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition

EVIDENCE_COLUMNS = ("person_id", "visit_occurrence_id", "condition_start_date", "problem_list_flag")
PERSON = ("person_id",)


def kidney_diagnoses(conditions: DataFrame, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """Diagnosis rows with a code of the definition, narrowed to the columns the rules read."""
    return conditions.where(in_codes("condition_concept_id", definition.any_dx)).select(
        "person_id",
        "visit_occurrence_id",
        "provider_id",
        "condition_concept_id",
        "condition_type_concept_id",
        "condition_start_date",
        tier_of("condition_concept_id", definition).alias("tier"),
    )


def births(person: DataFrame) -> DataFrame:
    """``person_id, birth_date`` for patients with a known birth timestamp."""
    return person.select("person_id", birth_date("birth_datetime").alias("birth_date")).where(
        F.col("birth_date").isNotNull()
    )


def with_age(events: DataFrame, person: DataFrame, date_col: str) -> DataFrame:
    """Attach ``age_days`` at ``date_col``; events of unknown patients or births drop out."""
    return events.join(births(person), "person_id").withColumn(
        "age_days", age_days(date_col, "birth_date")
    )


def under_age(events: DataFrame, person: DataFrame, date_col: str, definition: CaseDefinition) -> DataFrame:
    """Events at most ``definition.max_age_days`` after birth (earlier ones, even before birth, pass)."""
    return with_age(events, person, date_col).where(F.col("age_days") <= definition.max_age_days)


def nephrology_ids(table: DataFrame, id_col: str, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """Distinct ids of care sites or providers with a nephrology specialty.

    The result is a small slice of a dimension table; the join planner
    broadcasts it when its estimated size is under the broadcast threshold and
    shuffles otherwise.
    """
    return table.where(
        in_codes("specialty_concept_id", definition.nephrology) & F.col(id_col).isNotNull()
    ).select(F.col(id_col))


def single_date_gate(
    diagnoses: DataFrame, keys: Sequence[str] = PERSON, definition: CaseDefinition = GLOMERULAR
) -> DataFrame:
    """Patients whose broad-code diagnoses fall on exactly one distinct date.

    No age, type, person or visit test applies.  ``diagnoses`` may be raw
    condition rows or ``kidney_diagnoses`` output.  "Exactly one distinct date"
    is "earliest date equals latest date", two algebraic aggregates that
    combine map-side, so even a patient with very many rows costs one small
    shuffle.
    """
    first, last = F.min("condition_start_date"), F.max("condition_start_date")
    return (
        diagnoses.where(in_codes("condition_concept_id", definition.broad))
        .groupBy(*keys)
        .agg(first.alias("first_date"), last.alias("last_date"))
        .where(F.col("first_date") == F.col("last_date"))
        .select(*keys, F.lit(1).cast("bigint").alias("cnt"))
    )


def _flagged(rows: DataFrame, keys: Sequence[str], visit_col: str, definition: CaseDefinition) -> DataFrame:
    """Explode each row into the problem-list flags its type gives (none for NULL types)."""
    flags = problem_list_flags("tier", "condition_type_concept_id", definition)
    return rows.select(
        *keys,
        "tier",
        F.col(visit_col).alias("visit_occurrence_id"),
        "condition_start_date",
        F.explode(flags).alias("problem_list_flag"),
    )


def acute_in_nephrology(
    acute_rows: DataFrame,
    visits: DataFrame,
    care_sites: DataFrame,
    providers: DataFrame,
    definition: CaseDefinition = GLOMERULAR,
) -> DataFrame:
    """Acute-tier rows seen in a nephrology setting, with the visit id taken from the visit table.

    The setting is nephrology when the visit's care site or the diagnosis row's
    own provider has a nephrology specialty.  Rows without a visit id skip the
    visit lookup entirely, so they cannot pile into one join partition.
    """
    sites = nephrology_ids(care_sites, "care_site_id", definition).withColumn("site_is_nephrology", F.lit(True))
    provs = nephrology_ids(providers, "provider_id", definition).withColumn("provider_is_nephrology", F.lit(True))
    visit_sites = visits.select(
        F.col("visit_occurrence_id").alias("matched_visit_id"), F.col("care_site_id").alias("visit_care_site_id")
    )
    with_id = acute_rows.where(F.col("visit_occurrence_id").isNotNull()).join(
        visit_sites, F.col("visit_occurrence_id") == F.col("matched_visit_id"), "left"
    )
    without_id = acute_rows.where(F.col("visit_occurrence_id").isNull()).withColumns(
        {"matched_visit_id": F.lit(None).cast("bigint"), "visit_care_site_id": F.lit(None).cast("bigint")}
    )
    located = with_id.unionByName(without_id)
    return (
        located.join(sites, F.col("visit_care_site_id") == sites["care_site_id"], "left")
        .join(provs, "provider_id", "left")
        .where(F.col("site_is_nephrology") | F.col("provider_is_nephrology"))
        .drop("care_site_id", "visit_occurrence_id")
        .withColumnRenamed("matched_visit_id", "visit_occurrence_id")
    )


def broad_evidence(conditions: DataFrame, person: DataFrame, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """Broad-code evidence under the age limit, one row per distinct evidence tuple."""
    dx = kidney_diagnoses(conditions, definition).where(F.col("tier") == "broad")
    young = under_age(dx, person, "condition_start_date", definition)
    return _flagged(young, PERSON, "visit_occurrence_id", definition).select(*EVIDENCE_COLUMNS).distinct()


def specialist_evidence(
    conditions: DataFrame,
    visits: DataFrame,
    care_sites: DataFrame,
    providers: DataFrame,
    person: DataFrame,
    definition: CaseDefinition = GLOMERULAR,
) -> DataFrame:
    """Acute-nephritis evidence in a nephrology setting under the age limit."""
    dx = kidney_diagnoses(conditions, definition).where(F.col("tier") == "acute")
    young = under_age(dx, person, "condition_start_date", definition)
    located = acute_in_nephrology(young, visits, care_sites, providers, definition)
    return _flagged(located, PERSON, "visit_occurrence_id", definition).select(*EVIDENCE_COLUMNS).distinct()


def single_date_patients(conditions: DataFrame, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """``person_id, cnt``: patients with exactly one distinct broad-code date (``cnt`` is 1)."""
    return single_date_gate(conditions, PERSON, definition).select(
        "person_id", F.col("cnt").cast("bigint").alias("cnt")
    )


def comorbid_evidence(
    conditions: DataFrame,
    person: DataFrame,
    gate: DataFrame | None = None,
    definition: CaseDefinition = GLOMERULAR,
) -> DataFrame:
    """Glomerulosclerosis evidence under the age limit for patients passing the single-date gate."""
    if gate is None:
        gate = single_date_gate(conditions, PERSON, definition)
    dx = kidney_diagnoses(conditions, definition).where(F.col("tier") == "gs")
    young = under_age(dx, person, "condition_start_date", definition).join(
        gate.select("person_id"), "person_id", "left_semi"
    )
    return _flagged(young, PERSON, "visit_occurrence_id", definition).select(*EVIDENCE_COLUMNS).distinct()
