"""Maintained results equal the batch results, whatever the arrival order, across restarts."""

import os

import pyarrow.parquet as pq

from conftest import data_dir
from helpers import spark_rows
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.tables import load_inputs
from phenospark.streaming import cohort_streams as cs
from phenospark.streaming.incremental import BatchLog, bucket_of


def _split(table_file, out_dir, parts):
    """Write the table's rows as several files, later dates first, so old rows arrive late."""
    t = pq.read_table(table_file)
    date_col = [c for c in t.column_names if c.endswith("_date")][0]
    t = t.sort_by([(date_col, "descending")])
    os.makedirs(out_dir)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def _stream(spark, folder, like):
    schema = spark.read.parquet(like).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_case_cohort_stream_matches_batch_after_restart(spark, scratch_dir):
    d = data_dir("sf0.001")
    cond_dir, proc_dir = os.path.join(scratch_dir, "cond"), os.path.join(scratch_dir, "proc")
    _split(os.path.join(d, "condition_occurrence.parquet"), cond_dir, 3)
    _split(os.path.join(d, "procedure_occurrence.parquet"), proc_dir, 2)
    inputs = load_inputs(spark, d)
    log = BatchLog(spark, os.path.join(scratch_dir, "state"))
    for _ in range(2):  # the second run resumes from the checkpoint and must change nothing
        q = cs.maintain_case_cohort(
            _stream(spark, cond_dir, os.path.join(d, "condition_occurrence.parquet")),
            _stream(spark, proc_dir, os.path.join(d, "procedure_occurrence.parquet")),
            inputs, log,
        )
        q.awaitTermination()
        assert spark_rows(cs.current_case_cohort(log)) == spark_rows(CasePlan(inputs).case_cohort)


def test_condition_ingest_writes_each_row_once(spark, scratch_dir):
    d = data_dir("sf0.001")
    folder = os.path.join(scratch_dir, "cond")
    _split(os.path.join(d, "condition_occurrence.parquet"), folder, 2)
    # The same rows arrive again later, as a third file.
    t = pq.read_table(os.path.join(d, "condition_occurrence.parquet"))
    pq.write_table(t, os.path.join(folder, "part-999.parquet"))
    log = BatchLog(spark, os.path.join(scratch_dir, "state"))
    stream = _stream(spark, folder, os.path.join(d, "condition_occurrence.parquet"))
    cs.maintain_condition_ingest(stream, inputs_person(spark, d), log).awaitTermination()
    clean = cs.stored_rows(log, "clean", stream.columns)
    quarantine = cs.stored_rows(log, "quarantine", stream.columns)
    distinct = spark.read.parquet(os.path.join(d, "condition_occurrence.parquet")).distinct()
    assert clean.count() + quarantine.count() == distinct.count()
    assert clean.count() == clean.distinct().count()


def _ingest(spark, rows, folder, log):
    schema = "condition_occurrence_id long, person_id long, condition_source_value string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    person = spark.createDataFrame([(1,), (2,), (2,), (None,)], "person_id long")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    cs.maintain_condition_ingest(stream, person, log).awaitTermination()
    return [sorted(map(tuple, cs.stored_rows(log, name, stream.columns).collect()), key=str) for name in ("clean", "quarantine")]


def test_condition_ingest_goes_on_while_all_patients_are_known(spark, scratch_dir):
    """A batch without unknown patients leaves an empty quarantine; later ones add to either output."""
    folder, log = os.path.join(scratch_dir, "cond"), BatchLog(spark, os.path.join(scratch_dir, "state"))
    known, unknown = [(1, 1, "a"), (2, 2, None), (None, 1, None)], [(3, 9, "b"), (4, None, None)]
    assert _ingest(spark, known + known[:2], folder, log) == [sorted(known, key=str), []]
    more = [(1, 1, "A")]
    assert _ingest(spark, unknown * 2 + known[:2] + more, folder, log) == [sorted(known + more, key=str), unknown]
    assert _ingest(spark, unknown + known[:2], folder, log) == [sorted(known + more, key=str), unknown]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_condition_ingest_knows_rows_of_a_log_with_a_table_for_each_output(spark, scratch_dir):
    log = BatchLog(spark, os.path.join(scratch_dir, "state"))
    attempt = log.begin()
    for name, row in (("clean", (1, 1, "a")), ("quarantine", (3, 9, "b"))):
        rows = spark.createDataFrame([row], "condition_occurrence_id long, person_id long, condition_source_value string")
        log.write(name, -1, attempt, rows.withColumn("bucket", bucket_of("condition_occurrence_id")), ["bucket"])
    log.commit(-1, attempt)
    found = _ingest(spark, [(1, 1, "a"), (2, 2, "c"), (3, 9, "b")], os.path.join(scratch_dir, "cond"), log)
    assert found == [[(1, 1, "a"), (2, 2, "c")], [(3, 9, "b")]]


def test_nephrology_alerts_match_batch(spark, scratch_dir):
    d = data_dir("sf0.001")
    folder = os.path.join(scratch_dir, "visits")
    _split(os.path.join(d, "visit_occurrence.parquet"), folder, 3)
    inputs = load_inputs(spark, d)
    log = BatchLog(spark, os.path.join(scratch_dir, "state"))
    cs.maintain_nephrology_alerts(
        _stream(spark, folder, os.path.join(d, "visit_occurrence.parquet")), inputs, log
    ).awaitTermination()
    from phenospark.operators import cohorts
    neph = cohorts.nephrology_visits(inputs.visit_occurrence, inputs.care_site, inputs.provider)
    assert spark_rows(cs.current_nephrology_alerts(log)) == spark_rows(cs.third_visit(neph.where("person_id IS NOT NULL")))


def inputs_person(spark, d):
    return spark.read.parquet(os.path.join(d, "person.parquet"))


def test_batch_commits_after_a_stop_while_committing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "state")
    os.makedirs(os.path.join(root, "_commits", "left-over", "_temporary"))
    log = BatchLog(spark, root)
    assert not log.committed(0)
    attempt = log.begin()
    log.write("t", 0, attempt, spark.range(2))
    log.commit(0, attempt)
    assert log.committed(0) and log.read("t").count() == 2
