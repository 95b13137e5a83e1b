"""The single pass over kidney diagnoses that feeds every count of the case definition.

``kidney_stream`` reads the diagnosis table once: every row with a code of the
definition, of any age and any type, becomes one or more stream rows.  A row
that is evidence carries its tier, evidence visit id, date, problem-list flag
and the bit of its (tier, flag) pair; a row that is not evidence stays in the
stream as an inert row (no flag, bit 0), because the same rows also feed the
single-date gate (broad codes at any age) and the diagnosis requirement of the
biopsy route (any code at any age).

Glomerulosclerosis rows enter the stream without the single-date gate.  No
rule of the broad or acute tiers looks at glomerulosclerosis evidence, so the
gate can be applied per patient after counting, which avoids a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenospark.functions import problem_list_flags
from phenospark.operators.encounters import pair_bit
from phenospark.operators.evidence import births, kidney_diagnoses, nephrology_ids
from phenospark.operators.lookup import selective_lookup
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition

STREAM_COLUMNS = ("tier", "visit_occurrence_id", "condition_start_date", "problem_list_flag", "pair_bit")


def aged(events: DataFrame, person: DataFrame, date_col: str) -> DataFrame:
    """Attach ``age_days`` at ``date_col``, NULL for unknown patients or births (rows are kept)."""
    return events.join(births(person), "person_id", "left").withColumn(
        "age_days", F.datediff(F.col(date_col), F.col("birth_date")).cast("bigint")
    )


def kidney_stream(
    scoped: DataFrame,
    young: Column,
    visits: DataFrame,
    care_sites: DataFrame,
    providers: DataFrame,
    keys: Sequence[str],
    definition: CaseDefinition = GLOMERULAR,
) -> DataFrame:
    """Stream rows from ``scoped`` kidney diagnoses (already aged and placed in their variants).

    ``young`` is the age test of a row in its variant.  Acute rows that pass it
    look up their visit (for the evidence visit id and the visit's care site)
    and the specialty of their own provider.
    """
    acute_young = (F.col("tier") == "acute") & young
    sites = nephrology_ids(care_sites, "care_site_id", definition).withColumn("site_nephro", F.lit(True))
    provs = nephrology_ids(providers, "provider_id", definition).withColumn("provider_nephro", F.lit(True))
    spread = ["person_id", "condition_start_date", "condition_concept_id"]
    located = selective_lookup(
        scoped.withColumn("young", young), acute_young, F.col("visit_occurrence_id"), visits,
        "visit_occurrence_id", {"visit_occurrence_id": "matched_visit_id", "care_site_id": "visit_care_site_id"},
        spread,
    )
    located = selective_lookup(
        located, F.col("tier") == "acute", F.col("visit_care_site_id"), sites, "care_site_id",
        {"site_nephro": "site_nephro"}, spread,
    )
    located = selective_lookup(
        located, F.col("tier") == "acute", F.col("provider_id"), provs, "provider_id",
        {"provider_nephro": "provider_nephro"}, spread,
    )
    nephro_setting = F.coalesce(F.col("site_nephro"), F.lit(False)) | F.coalesce(F.col("provider_nephro"), F.lit(False))
    is_evidence = F.col("young") & ((F.col("tier") != "acute") | nephro_setting)
    flags = F.when(
        is_evidence, problem_list_flags("tier", "condition_type_concept_id", definition)
    ).otherwise(F.array().cast("array<string>"))
    visit = F.when(F.col("tier") == "acute", F.col("matched_visit_id")).otherwise(F.col("visit_occurrence_id"))
    return located.select(
        *keys,
        "tier",
        visit.alias("visit_occurrence_id"),
        "condition_start_date",
        F.explode_outer(flags).alias("problem_list_flag"),
    ).withColumn("pair_bit", pair_bit())


def kidney_rows(conditions: DataFrame, person: DataFrame, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """Kidney diagnoses with ``age_days`` (NULL when the patient or birth is unknown)."""
    return aged(kidney_diagnoses(conditions, definition), person, "condition_start_date")
