"""Named queries that maintain results over streams of the input tables.

Each call streams the table files under ``data_dir`` through the maintained
sink until all available rows are processed (``availableNow``), then returns
the maintained table.  State and stream checkpoints live in a fresh run
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phenospark.plans.jobs import build_case_cohort
from phenospark.sources.store import ResultStore, run_root
from phenospark.sources.tables import load_inputs, read_table
from phenospark.streaming import cohort_streams as cs
from phenospark.streaming.incremental import BatchLog


def _log(spark: SparkSession, name: str) -> BatchLog:
    return BatchLog(spark, run_root(spark, name))


def case_cohort_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case list maintained while diagnoses and procedures stream in."""
    log = _log(spark, "case_cohort_streaming")
    query = cs.maintain_case_cohort(
        cs.table_stream(spark, data_dir, "condition_occurrence"),
        cs.table_stream(spark, data_dir, "procedure_occurrence"),
        load_inputs(spark, data_dir),
        log,
    )
    query.awaitTermination()
    return cs.current_case_cohort(log)


def broad_counts_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient broad-code encounter counts maintained while diagnoses stream in."""
    log = _log(spark, "broad_counts_streaming")
    query = cs.maintain_broad_counts(
        cs.table_stream(spark, data_dir, "condition_occurrence"), load_inputs(spark, data_dir), log
    )
    query.awaitTermination()
    return cs.current_broad_counts(log)


def near_cases_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near cases maintained while visits stream in, against the stored case cohort."""
    root = run_root(spark, "near_cases_streaming")
    inputs = load_inputs(spark, data_dir)
    store = ResultStore(spark, f"{root}/case_cohort")
    build_case_cohort(spark, inputs, store)
    log = BatchLog(spark, f"{root}/near_cases")
    query = cs.maintain_near_cases(
        cs.table_stream(spark, data_dir, "visit_occurrence"), inputs, store.load("final_cohort"), log
    )
    query.awaitTermination()
    return cs.current_near_cases(log)


def nephrology_visit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's third nephrology visit, kept current while visits stream in."""
    log = _log(spark, "nephrology_visit_alerts")
    query = cs.maintain_nephrology_alerts(
        cs.table_stream(spark, data_dir, "visit_occurrence"), load_inputs(spark, data_dir), log
    )
    query.awaitTermination()
    return cs.current_nephrology_alerts(log)


def condition_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct diagnosis rows of known patients, ingested from a stream."""
    log = _log(spark, "condition_stream_ingest")
    stream = cs.table_stream(spark, data_dir, "condition_occurrence")
    query = cs.maintain_condition_ingest(stream, read_table(spark, data_dir, "person"), log)
    query.awaitTermination()
    return cs.stored_rows(log, "clean", stream.columns)
