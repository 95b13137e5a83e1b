"""Raw rows of made-up patients: each distinct row once, known patients apart from unknown ones."""

from phenospark.operators import intake
from phenospark.plans.jobs import ingest_rows
from phenospark.sources.store import ResultStore


def test_tasks_compare_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(intake, "ROWS_PER_TASK", 20)
    rows = [(i, i % 50, None if i % 3 else "note") for i in range(100)]
    raw = spark.createDataFrame(rows * 2 + [(100, None, None)] * 2, "row_id long, person_id long, text string")
    person = spark.createDataFrame([(i,) for i in range(40)] * 2 + [(None,)], "person_id long")
    assert intake.distinct_rows(raw).rdd.getNumPartitions() == 11

    store = ResultStore(spark, scratch_dir)
    clean = ingest_rows(raw, person, store, "clean", "quarantine")
    assert clean.columns == raw.columns
    assert sorted(tuple(r) for r in clean.collect()) == [r for r in rows if r[1] < 40]
    unknown = {tuple(r) for r in store.load("quarantine").collect()}
    assert unknown == {r for r in rows if r[1] >= 40} | {(100, None, None)} and store.load("quarantine").count() == 21
