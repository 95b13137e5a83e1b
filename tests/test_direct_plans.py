"""Simple results read only the tables they need and agree with the whole case plan."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from phenospark.functions.flags import NO_FLAG
from phenospark.operators.onset import item_changes
from phenospark.queries import cohort, reports

DIAGNOSES = {"condition_occurrence", "person"}
PROCEDURES = {"procedure_occurrence", "person"}


def _biopsied(plan):
    return plan.summary.where(F.col("biopsy_date").isNotNull()).select("person_id", "biopsy_date", "transplant_date")


def _transplanted(plan):
    return plan.summary.where(F.col("transplant_date").isNotNull())


CASES = {
    "broad_evidence": (cohort.broad_evidence, DIAGNOSES, lambda p: p.tier_evidence("broad")),
    "specialist_evidence": (
        cohort.specialist_evidence, DIAGNOSES | {"visit_occurrence", "care_site", "provider"},
        lambda p: p.tier_evidence("acute"),
    ),
    "single_date_patients": (cohort.single_date_patients, {"condition_occurrence"}, lambda p: p.single_date_gate),
    "comorbid_evidence": (cohort.comorbid_evidence, DIAGNOSES, lambda p: p.tier_evidence("gs")),
    "first_biopsy": (
        cohort.first_biopsy, DIAGNOSES | PROCEDURES, lambda p: _biopsied(p).select("person_id", "biopsy_date")
    ),
    "first_transplant": (
        cohort.first_transplant, PROCEDURES, lambda p: _transplanted(p).select("person_id", "transplant_date")
    ),
    "biopsy_timeline": (cohort.biopsy_timeline, DIAGNOSES | PROCEDURES, _biopsied),
    "transplant_without_biopsy": (
        reports.transplant_without_biopsy, DIAGNOSES | PROCEDURES,
        lambda p: _transplanted(p).where("has_dx AND biopsy_date IS NULL").select("person_id", "transplant_date"),
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_direct_plan(spark, name, folder):
    query, tables, from_plan = CASES[name]
    found, expected = query(spark, data_dir(folder)), from_plan(cohort.plan(spark, data_dir(folder)))
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert {re.search(r"(\w+)\.parquet", f).group(1) for f in found.inputFiles()} == tables


@pytest.mark.parametrize("turned", [False, True])
def test_parts_of_an_item_that_start_together_last_until_the_later_end(spark, turned):
    start, early, late = dt.date(2010, 1, 1), dt.date(2010, 6, 1), dt.date(2012, 6, 1)
    rows = [(1, "acute", NO_FLAG, None, early, start), (1, "acute", NO_FLAG, 1, late, start)]
    schema = "person_id long, tier string, problem_list_flag string, visit_occurrence_id long, until date, starts date"
    changes = item_changes(spark.createDataFrame(rows[::-1] if turned else rows, schema).coalesce(1))
    assert {(r["change_date"], r["delta"]) for r in changes.collect()} == {(start, 1), (late, -1)}
