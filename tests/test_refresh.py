"""Deliveries of diagnosis changes, and the patient lists kept current by them."""

import os
from functools import reduce

import pytest

from cohort_builder import ACUTE_CODE, BROAD_CODE, D1, D2, D3, World
from conftest import data_dir
from helpers import spark_rows
from phenospark.operators import changes
from phenospark.plans import refresh
from phenospark.plans.case_plan import CasePlan
from phenospark.queries import jobs
from phenospark.sources.store import ResultExistsError, ResultMissingError, VersionedResults
from phenospark.sources.tables import load_inputs, read_table

COLUMNS = "condition_occurrence_id long, person_id long, condition_concept_id long, condition_start_date date, condition_source_value string"
DELIVERY = "change_id long, change_type string, " + COLUMNS


def by_brute_force(stored, delivery):
    """The diagnosis table after the delivery, and the invalid changes; rows are dictionaries."""
    table = {r["condition_occurrence_id"]: r for r in stored}
    decided, invalid = {}, set()
    for r in delivery:
        complete = all(r[c] is not None for c in refresh.REQUIRED)
        if r["change_type"] == "delete" or (r["change_type"] == "upsert" and complete):
            key = r["condition_occurrence_id"]
            if key not in decided or decided[key]["change_id"] < r["change_id"]:
                decided[key] = r
        else:
            invalid.add(r["change_id"])
    for key, r in decided.items():
        table.pop(key, None)
        if r["change_type"] == "upsert":
            table[key] = {c: v for c, v in r.items() if c not in ("change_id", "change_type")}
    return table, invalid


@pytest.fixture
def small(spark):
    """A stored table and a delivery, made up: each rule once."""
    stored = spark.createDataFrame(
        [(1, 10, 100, D1, " old "), (1, 10, 100, D1, " old "), (2, 10, 100, D1, "kept"), (3, 11, 100, D2, "goes"), (4, 11, 101, D2, None)], COLUMNS
    )
    delivery = spark.createDataFrame(
        [
            (5, "upsert", 1, 12, 102, D3, None), (5, "upsert", 1, 12, 102, D3, None), (4, "delete", 1, None, None, None, None),
            (6, "upsert", 3, 1, 1, D1, "x"), (7, "delete", 3, None, None, None, None), (8, "delete", 99, None, None, None, None),
            (9, "Upsert", 2, 1, 1, D1, "x"), (10, "upsert", 2, None, 1, D1, "x"), (10, "upsert", 2, None, 1, D1, "x"), (11, "upsert", 5, 20, 103, D1, " é "),
            (12, "", 4, 1, 1, D1, "x"),
        ],
        DELIVERY,
    )
    return stored, delivery


def test_each_rule(spark, small, scratch_dir):
    stored, delivery = small
    versions = VersionedResults(spark, scratch_dir)
    refresh.start_diagnoses(stored, versions)
    table = refresh.apply_delivery(delivery.repartition(4), versions)
    want = [(1, 12, 102, D3, None), (2, 10, 100, D1, "kept"), (4, 11, 101, D2, None), (5, 20, 103, D1, " é ")]
    assert sorted(map(tuple, table.collect())) == want
    assert sorted(r.change_id for r in versions.current().load(refresh.QUARANTINE).collect()) == [9, 10, 12]
    again = refresh.apply_delivery(delivery, versions)
    assert sorted(map(tuple, again.collect())) == want and versions.latest() == 3
    assert versions.version(1).load(refresh.DIAGNOSES).count() == 4


def test_a_stopped_run_leaves_the_old_table(spark, small, scratch_dir):
    stored, delivery = small
    versions = VersionedResults(spark, scratch_dir)
    with pytest.raises(ResultMissingError):
        refresh.apply_delivery(delivery, versions)
    refresh.start_diagnoses(stored, versions)
    half_way = versions.begin()
    half_way.save(refresh.DIAGNOSES, stored.limit(1))
    assert versions.latest() == 1 and versions.current().load(refresh.DIAGNOSES).count() == 4
    refresh.apply_delivery(delivery, versions)
    assert versions.current().load(refresh.DIAGNOSES).count() == 4 and versions.latest() == 2
    # The run that was overtaken can't switch the table back.
    with pytest.raises(ResultExistsError):
        half_way.publish()
    assert sorted(r[0] for r in versions.current().load(refresh.DIAGNOSES).collect()) == [1, 2, 4, 5]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_delivery(spark, name):
    d = data_dir(name)
    rows = [[r.asDict() for r in read_table(spark, d, t).collect()] for t in ("condition_occurrence", "condition_delivery")]
    want, _ = by_brute_force(*rows)
    got = jobs.condition_delivery_ingest(spark, d)
    assert got.columns == read_table(spark, d, "condition_occurrence").columns
    found = {r.condition_occurrence_id: r.asDict() for r in got.collect()}
    assert len(found) == got.count() and found == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refresh_equals_a_full_rebuild(spark, name, scratch_dir):
    """Both lists of touched and untouched patients are those of the definition over all rows."""
    inputs = load_inputs(spark, data_dir(name))
    versions = VersionedResults(spark, scratch_dir)
    refresh.start_cohort(inputs, versions)
    report = refresh.refresh_cohort(inputs, read_table(spark, data_dir(name), "condition_delivery"), versions)
    status = {}
    for when, number in (("status_before", 1), ("status_after", 2)):
        plan = CasePlan(inputs.replace(condition_occurrence=versions.version(number).load(refresh.DIAGNOSES)))
        cases, near = spark_rows(plan.case_cohort), spark_rows(plan.near_cases())
        assert spark_rows(versions.version(number).load(refresh.CASES)) == cases
        assert spark_rows(versions.version(number).load(refresh.NEAR_CASES)) == near
        for value, rows in (("case", cases), ("near_case", near)):
            for person_id, *_ in rows:
                status.setdefault(person_id, {"status_before": "none", "status_after": "none"})[when] = value
    assert {r.person_id: {"status_before": r.status_before, "status_after": r.status_after} for r in report.collect()} == status
    assert any(s["status_before"] != s["status_after"] for s in status.values())


def test_visits_without_patient_follow_the_case_list(spark, scratch_dir):
    """Once the last case is withdrawn, visits without a patient form a near case, as in a full rebuild."""
    w = World()
    w.patient(1, visits=[(101, 2, 5), (102, 2, 5)])
    for v in (201, 202, 203):
        w.visits.append((v, None, 2, 5, D1))
    w.dx(1, 101, D1)
    w.dx(1, 102, D2)
    versions = VersionedResults(spark, scratch_dir)
    inputs = w.inputs(spark)
    refresh.start_cohort(inputs, versions)
    columns = inputs.condition_occurrence.columns
    none = reduce(lambda df, c: df.selectExpr("*", f"CAST(NULL AS {'date' if c.endswith('date') else 'bigint'}) AS {c}"),
                  [c for c in columns if c != refresh.DIAGNOSIS_KEY],
                  spark.createDataFrame([(1, "delete", 2)], f"change_id long, change_type string, {refresh.DIAGNOSIS_KEY} long"))
    report = refresh.refresh_cohort(inputs, none, versions)
    assert sorted(map(tuple, report.collect()), key=str) == [(1, "case", "none"), (None, "none", "near_case")]


def test_lists_follow_changes_without_a_search_of_the_new_table(spark, scratch_dir, monkeypatch):
    """Diagnoses that move to another patient or code, have no id or come twice: as in a full rebuild."""
    w = World()
    for patient in range(1, 7):
        w.patient(patient, visits=[(100 + patient, 2, 5), (200 + patient, 2, 5), (300 + patient, 2, 5)])
        w.dx(patient, 100 + patient, D1)
        w.dx(patient, None if patient == 6 else 200 + patient, D2)
    w.conditions.append(w.conditions[0])
    w.conditions += [(None, 5, 305, 5, BROAD_CODE, 0, D3), (50, None, 101, 5, BROAD_CODE, 0, D3)]
    inputs, versions = w.inputs(spark), VersionedResults(spark, scratch_dir)
    refresh.start_cohort(inputs, versions)
    rows = [
        (1, "upsert", 1, 1, 101, 5, 7, 0, D1), (2, "upsert", 3, 1, 102, 5, BROAD_CODE, 0, D1), (2, "upsert", 3, 1, 102, 5, BROAD_CODE, 0, D1),
        (3, "delete", 5, None, None, None, None, None, None), (4, "delete", 90, 4, None, None, BROAD_CODE, None, None),
        (5, "upsert", None, 5, 105, 5, BROAD_CODE, 0, D2), (6, "upsert", 50, 6, 106, 5, ACUTE_CODE, None, D3), (7, "upsert", 7, None, 1, 5, 7, 0, D1),
    ]
    columns = ", ".join(f"{c} {t}" for c, t in inputs.condition_occurrence.dtypes)
    plans = []
    monkeypatch.setattr(refresh, "CasePlan", lambda *given: plans.append(CasePlan(*given)) or plans[0])
    refresh.refresh_cohort(inputs, spark.createDataFrame(rows, f"change_id long, change_type string, {columns}"), versions)
    new = versions.current()
    whole = CasePlan(inputs.replace(condition_occurrence=new.load(refresh.DIAGNOSES)))
    assert spark_rows(new.load(refresh.CASES)) == spark_rows(whole.case_cohort) == [(1,), (4,), (5,), (6,)]
    assert spark_rows(new.load(refresh.NEAR_CASES)) == spark_rows(whole.near_cases())
    assert [r.person_id for r in new.load("touched_patients").orderBy("person_id").collect()] == [1, 2, 3, 4, 5, 6]
    read = {os.path.basename(os.path.dirname(f)) for f in plans[0].inputs.condition_occurrence.inputFiles()}
    assert refresh.DIAGNOSES not in read


def test_hot_visit_makes_no_large_window_group(spark):
    """A visit that holds very many diagnoses is a few distinct rows once it reaches the windows."""
    w = World()
    w.patient(1, visits=[(101, 2, 5)])
    for i in range(300):
        w.dx(1, 101, (D1, D2, D3)[i % 3], code=(BROAD_CODE, ACUTE_CODE)[i % 2])
    plan = CasePlan(w.inputs(spark))
    assert plan.kidney_stream.count() == 300 and plan.marked.count() == 6
    assert [r.total_visit_count for r in plan.combined_counts.collect()] == [1]


def test_tables_without_changes_stay(spark, small):
    stored, delivery = small
    once = changes.one_row_each(stored, "condition_occurrence_id")
    none = changes.deciding_changes(delivery.limit(0), "condition_occurrence_id", refresh.REQUIRED)
    assert spark_rows(changes.apply_changes(once, none, "condition_occurrence_id")) == spark_rows(once)
