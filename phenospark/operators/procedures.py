"""Kidney biopsies and transplants in time.

A biopsy is a procedure with a biopsy code, or with the ambiguous code whose
free text mentions "renal" (case-insensitive substring, so "Adrenal" counts and
NULL text does not).  Only procedures under the age limit count.  The first
biopsy is kept for patients with any diagnosis of the definition, at any age,
in any order relative to the biopsy.

Biopsies and transplants are found in one pass over the procedure table: one
filtered scan, one join to the patient's birth, and one grouped aggregate
with a conditional ``min`` per kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.functions import in_codes, mentions
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition

PERSON = ("person_id",)


def kidney_procedures(procedures: DataFrame, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """Biopsy and transplant rows with ``is_biopsy`` and ``is_transplant`` marks."""
    code = "procedure_concept_id"
    is_biopsy = in_codes(code, definition.biopsy) | (
        (F.col(code) == definition.biopsy_if_text)
        & F.coalesce(mentions("procedure_source_value", definition.biopsy_text), F.lit(False))
    )
    return (
        procedures.where(in_codes(code, definition.procedures))
        .select(
            "person_id",
            "procedure_date",
            is_biopsy.alias("is_biopsy"),
            in_codes(code, definition.transplant).alias("is_transplant"),
        )
        .where(F.col("is_biopsy") | F.col("is_transplant"))
    )


def first_procedures(young_procedures: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """``keys, biopsy_date, transplant_date``: earliest of each kind per patient (NULL if none)."""
    return young_procedures.groupBy(*keys).agg(
        F.min(F.when(F.col("is_biopsy"), F.col("procedure_date"))).alias("biopsy_date"),
        F.min(F.when(F.col("is_transplant"), F.col("procedure_date"))).alias("transplant_date"),
    )


def diagnosed_patients(diagnoses: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """Distinct ``keys`` of patients with a diagnosis row (deduplicated map-side)."""
    return diagnoses.select(*keys).distinct()


def biopsy_timeline_from(firsts: DataFrame, diagnosed: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """Each diagnosed patient's first biopsy with their first transplant, if any."""
    return (
        firsts.where(F.col("biopsy_date").isNotNull())
        .join(diagnosed, list(keys), "left_semi")
        .select(*keys, "biopsy_date", "transplant_date")
    )
