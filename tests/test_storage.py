"""Code list loading, validation, and write-once result storage."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from phenospark.plans.jobs import build_case_cohort, build_near_cases
from phenospark.queries import jobs
from phenospark.sources.codelist import CODESET_SCHEMA, CodesetError, load_codeset, validate_codeset
from phenospark.sources.store import ResultExistsError, ResultMissingError, ResultStore
from phenospark.sources.tables import InputSchemaError, load_inputs, read_table, validate_inputs


HEADER = "snomed_concept,omop_concept_id,concept_name,nephrotic_syndrome,nephritis"
# Made-up names that a careless reader changes.
NAMES = ["Plain", "Name, with comma", 'A "quoted" one', "Someone's", " blanks  ", "", "line\nbreak", "line\r\nbreak", "É", "NULL", '"', "-"]


def _codeset_file(folder, text):
    path = os.path.join(folder, "codes.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_codeset_names_come_back_exactly(spark, scratch_dir, end):
    quoted = [f'{i},{i + 100},"{n.replace(chr(34), chr(34) * 2)}",0,1' for i, n in enumerate(NAMES)]
    path = _codeset_file(scratch_dir, end.join([HEADER, *quoted, "50,150,,1,0", "51,151,Bare name,1,0"]))
    table = load_codeset(spark, path, ResultStore(spark, os.path.join(scratch_dir, "stored")))
    want = [(i, i + 100, n, 0, 1) for i, n in enumerate(NAMES)] + [(50, 150, "", 1, 0), (51, 151, "Bare name", 1, 0)]
    assert sorted(map(tuple, table.collect())) == want
    assert table.schema == spark.createDataFrame([], CODESET_SCHEMA).schema


@pytest.mark.parametrize("text", [
    "snomed_concept,omop_concept_id,name,nephrotic_syndrome,nephritis\n1,2,x,0,1",
    "omop_concept_id,snomed_concept,concept_name,nephrotic_syndrome,nephritis\n1,2,x,0,1",
    HEADER + ",more\n1,2,x,0,1,5",
    HEADER + "\n1,2,x,0",
    HEADER + "\n1,2,x,0,1,5",
    HEADER + "\n1,two,x,0,1",
    HEADER + "\n1,2.5,x,0,1",
    HEADER + "\n1,2,x,,1",
    "1,2,x,0,1",
])
def test_malformed_codeset_stores_nothing(spark, scratch_dir, text):
    store = ResultStore(spark, os.path.join(scratch_dir, "stored"))
    with pytest.raises(Exception):
        load_codeset(spark, _codeset_file(scratch_dir, text), store)
    with pytest.raises(ResultMissingError):
        store.load("condition_codeset")


def test_codeset_rules(spark):
    codeset = read_table(spark, data_dir("sf0.001"), "condition_codeset")
    validate_codeset(codeset)
    with pytest.raises(CodesetError):
        validate_codeset(codeset.unionByName(codeset.limit(1)).withColumn("nephritis", F.lit(1)))


def test_lookup_reads_the_stored_result(spark, scratch_dir, monkeypatch):
    """With published results, neither the near-case job nor the lookup runs the case job."""
    d, cases, near = data_dir("sf0.01"), os.path.join(scratch_dir, "cases"), os.path.join(scratch_dir, "near")
    jobs.case_cohort_build(spark, d, cases)
    monkeypatch.setattr(jobs, "build_case_cohort", None)
    stored = {r.person_id: r.total_count for r in jobs.near_case_build(spark, d, cases, near).collect()}
    monkeypatch.setattr(jobs, "build_near_cases", None)
    person_id, count = min(stored.items())
    assert [tuple(r) for r in jobs.patient_lookup(spark, d, person_id, near).collect()] == [(person_id, count)]
    assert jobs.patient_lookup(spark, d, -5, near).collect() == []


def test_case_job_stores_and_refuses_overwrite(spark, scratch_dir):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    store = ResultStore(spark, os.path.join(scratch_dir, "cases"))
    final = build_case_cohort(spark, inputs, store)
    assert final.count() == store.load("final_cohort").count()
    assert store.load("combined_counts").count() > 0
    with pytest.raises(ResultExistsError):
        build_case_cohort(spark, inputs, ResultStore(spark, os.path.join(scratch_dir, "cases")))
    near_store = ResultStore(spark, os.path.join(scratch_dir, "near"))
    near = build_near_cases(spark, inputs, store, near_store)
    assert near.join(final, "person_id").count() == 0


def test_near_case_job_needs_stored_cohort(spark, scratch_dir):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    with pytest.raises(ResultMissingError):
        build_near_cases(spark, inputs, ResultStore(spark, os.path.join(scratch_dir, "none")),
                         ResultStore(spark, os.path.join(scratch_dir, "near")))


def test_unpublished_attempt_is_invisible(spark, scratch_dir):
    store = ResultStore(spark, os.path.join(scratch_dir, "partial"))
    store.begin()
    store.save("t", spark.range(3))
    with pytest.raises(ResultMissingError):
        store.load("t")


def test_missing_specialty_fails_clearly(spark):
    tables = {"care_site": spark.createDataFrame([(1,)], "care_site_id bigint")}
    with pytest.raises(InputSchemaError, match="specialty_concept_id"):
        validate_inputs(tables, names=("care_site",))


def test_job_completes_after_a_stop_while_publishing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stopped")
    os.makedirs(os.path.join(root, "published", "left-over", "_temporary"))
    store = ResultStore(spark, root)
    store.begin()
    store.save("t", spark.range(3))
    store.publish()
    assert store.load("t").count() == 3


def test_changed_columns_are_seen_in_the_same_session(spark, scratch_dir):
    path = os.path.join(scratch_dir, "care_site.parquet")
    spark.sql("select 1L care_site_id, 2L specialty_concept_id").write.parquet(path)
    assert "specialty_concept_id" in read_table(spark, scratch_dir, "care_site").columns
    spark.sql("select 1L care_site_id").write.mode("overwrite").parquet(path)
    assert read_table(spark, scratch_dir, "care_site").columns == ["care_site_id"]
