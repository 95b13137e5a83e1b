"""Keeping the cohort results current while rows arrive continuously.

Each maintained result is a ``foreachBatch`` sink over a Structured
Streaming source.  A micro-batch stores its new rows (bucketed by patient),
finds the patients it touched, recomputes their result from everything that
has arrived for them with the same batch operators as the batch jobs, and
appends their changes to a change log (see ``incremental``).  Rows may
arrive in any order and at any delay; repeated rows change nothing because
the recomputation is defined on distinct rows.  A restart resumes from the
stream checkpoint, and replayed batches are recognised by their commit
markers, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phenospark.functions import in_codes
from phenospark.operators import cohorts, encounters
from phenospark.operators.intake import distinct_rows, mark_known
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.tables import CohortInputs, table_path
from phenospark.streaming.incremental import BatchLog, bucket_of, latest

CONDITION_COLUMNS = (
    "person_id", "visit_occurrence_id", "provider_id", "condition_concept_id", "condition_type_concept_id",
    "condition_start_date",
)
PROCEDURE_COLUMNS = ("person_id", "procedure_concept_id", "procedure_date", "procedure_source_value")
VISIT_COLUMNS = ("visit_occurrence_id", "person_id", "care_site_id", "provider_id", "visit_start_date")


def table_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the Parquet files of table ``name`` under ``location``."""
    path = table_path(location, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", location)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the file source happy when the table is a single file.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(stream: DataFrame, root: str, handler: Callable[[DataFrame, int], None], once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _touched(rows: DataFrame) -> DataFrame:
    return rows.select("bucket", "person_id").where(F.col("person_id").isNotNull()).distinct()


def _so_far(log: BatchLog, name: str, batch_rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Every stored row of the touched patients, plus this batch's rows."""
    stored = log.read(name)
    rows = batch_rows
    if stored is not None:
        rows = stored.drop("batch_id", "attempt").unionByName(batch_rows)
    return rows.join(touched, ["bucket", "person_id"], "left_semi")


def _changes(touched: DataFrame, current: DataFrame, columns) -> DataFrame:
    marked = current.select("person_id", *columns).withColumn("present", F.lit(True))
    return touched.select("person_id").join(marked, "person_id", "left").withColumn(
        "present", F.coalesce(F.col("present"), F.lit(False))
    )


# -- case cohort ------------------------------------------------------------------
def maintain_case_cohort(
    conditions: DataFrame,
    procedures: DataFrame,
    static: CohortInputs,
    log: BatchLog,
    definition: CaseDefinition = GLOMERULAR,
    once: bool = True,
) -> StreamingQuery:
    """Keep the case list current as diagnosis and procedure streams arrive.

    ``static`` supplies person, visits, care sites, providers and deaths.
    """
    none = {c: F.lit(None) for c in CONDITION_COLUMNS + PROCEDURE_COLUMNS}
    dx = conditions.where(in_codes("condition_concept_id", definition.any_dx)).select(
        F.lit("condition").alias("kind"),
        *[F.col(c) if c in CONDITION_COLUMNS else none[c].cast(_proc_type(c)).alias(c)
          for c in _event_columns()],
    )
    px = procedures.where(in_codes("procedure_concept_id", definition.procedures)).select(
        F.lit("procedure").alias("kind"),
        *[F.col(c) if c in PROCEDURE_COLUMNS else none[c].cast(_cond_type(c)).alias(c)
          for c in _event_columns()],
    )
    events = dx.unionByName(px)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin()
        rows = batch.withColumn("bucket", bucket_of())
        log.write("arrivals", batch_id, attempt, rows, ["bucket"])
        touched = _touched(rows)
        so_far = _so_far(log, "arrivals", rows, touched)
        inputs = static.replace(
            condition_occurrence=so_far.where(F.col("kind") == "condition").select(*CONDITION_COLUMNS),
            procedure_occurrence=so_far.where(F.col("kind") == "procedure").select(*PROCEDURE_COLUMNS),
        )
        cases = CasePlan(inputs, definition).case_cohort
        log.write("changes", batch_id, attempt, _changes(touched, cases, []))
        log.commit(batch_id, attempt)

    return _run(events, log.root, on_batch, once)


def _event_columns() -> tuple[str, ...]:
    return CONDITION_COLUMNS + tuple(c for c in PROCEDURE_COLUMNS if c != "person_id")


def _proc_type(column: str) -> str:
    return {"procedure_concept_id": "bigint", "procedure_date": "date", "procedure_source_value": "string"}[column]


def _cond_type(column: str) -> str:
    return "date" if column == "condition_start_date" else "bigint"


def current_case_cohort(log: BatchLog) -> DataFrame:
    return latest(log.read("changes"), ["person_id"], [])


# -- broad counts -------------------------------------------------------------------
def maintain_broad_counts(
    conditions: DataFrame, static: CohortInputs, log: BatchLog, definition: CaseDefinition = GLOMERULAR,
    once: bool = True,
) -> StreamingQuery:
    """Keep per-patient broad-code encounter counts current as diagnoses arrive."""
    broad = conditions.where(in_codes("condition_concept_id", definition.broad)).select(*CONDITION_COLUMNS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin()
        rows = batch.withColumn("bucket", bucket_of())
        log.write("arrivals", batch_id, attempt, rows, ["bucket"])
        touched = _touched(rows)
        so_far = _so_far(log, "arrivals", rows, touched).select(*CONDITION_COLUMNS)
        plan = CasePlan(static.replace(condition_occurrence=so_far), definition)
        counts = encounters.counts_of_tier(plan.summary, "broad")
        cols = ["non_problem_list_count", "problem_list_count"]
        log.write("changes", batch_id, attempt, _changes(touched, counts, cols))
        log.commit(batch_id, attempt)

    return _run(broad, log.root, on_batch, once)


def current_broad_counts(log: BatchLog) -> DataFrame:
    return latest(log.read("changes"), ["person_id"], ["non_problem_list_count", "problem_list_count"])


# -- near cases and nephrology visit alerts ------------------------------------------
def _nephrology_arrivals(visits: DataFrame, static: CohortInputs, definition: CaseDefinition) -> DataFrame:
    return cohorts.nephrology_visits(visits.select(*VISIT_COLUMNS), static.care_site, static.provider, definition)


def maintain_near_cases(
    visits: DataFrame, static: CohortInputs, cases: DataFrame, log: BatchLog,
    definition: CaseDefinition = GLOMERULAR, once: bool = True,
) -> StreamingQuery:
    """Keep the near-case list current as visits arrive; ``cases`` is the stored case cohort."""
    neph = _nephrology_arrivals(visits, static, definition)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin()
        rows = batch.withColumn("bucket", bucket_of())
        log.write("arrivals", batch_id, attempt, rows, ["bucket"])
        touched = _touched(rows)
        so_far = _so_far(log, "arrivals", rows, touched)
        remaining = cohorts.not_in(so_far, "person_id", cases)
        near = (
            remaining.groupBy("person_id")
            .agg(F.count_distinct("visit_occurrence_id").cast("bigint").alias("total_count"))
            .where(F.col("total_count") >= definition.near_case_threshold)
        )
        log.write("changes", batch_id, attempt, _changes(touched, near, ["total_count"]))
        log.commit(batch_id, attempt)

    return _run(neph, log.root, on_batch, once)


def current_near_cases(log: BatchLog) -> DataFrame:
    return latest(log.read("changes"), ["person_id"], ["total_count"])


def third_visit(visits: DataFrame) -> DataFrame:
    """Each patient's third distinct visit in order of start date, then visit id.

    Found by three rounds of per-patient ``min`` over (date, id), each after
    removing the visits already found, so a patient with very many visits is
    combined map-side instead of sorted in one task.
    """
    v = visits.select("person_id", F.struct("visit_start_date", "visit_occurrence_id").alias("k")).distinct()
    found = v.groupBy("person_id").agg(F.min("k").alias("last"))
    for _ in range(2):
        found = v.join(found, "person_id").where(F.col("k") > F.col("last")).groupBy("person_id").agg(
            F.min("k").alias("last")
        )
    return found.select(
        "person_id",
        F.col("last.visit_occurrence_id").alias("alert_visit_id"),
        F.col("last.visit_start_date").alias("alert_date"),
    )


def maintain_nephrology_alerts(
    visits: DataFrame, static: CohortInputs, log: BatchLog, definition: CaseDefinition = GLOMERULAR,
    once: bool = True,
) -> StreamingQuery:
    """Alert when a patient reaches three nephrology visits, and correct the alert when an earlier visit arrives.

    The change log holds exactly the alerts and corrections: a patient's row is
    appended only when their third visit changes.
    """
    neph = _nephrology_arrivals(visits, static, definition)
    cols = ["alert_visit_id", "alert_date"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin()
        rows = batch.where(F.col("person_id").isNotNull()).withColumn("bucket", bucket_of())
        log.write("arrivals", batch_id, attempt, rows, ["bucket"])
        touched = _touched(rows)
        alerts = third_visit(_so_far(log, "arrivals", rows, touched))
        fresh = _changes(touched, alerts, cols)
        previous = log.read("changes")
        if previous is not None:
            before = latest(previous, ["person_id"], cols).join(touched, "person_id", "left_semi")
            fresh = fresh.join(
                before.select("person_id", *[F.col(c).alias(f"old_{c}") for c in cols]), "person_id", "left"
            ).where(
                ~(F.col("alert_visit_id").eqNullSafe(F.col("old_alert_visit_id"))
                  & F.col("alert_date").eqNullSafe(F.col("old_alert_date")))
            ).drop(*[f"old_{c}" for c in cols])
        log.write("changes", batch_id, attempt, fresh.where(F.col("present") | F.lit(previous is not None)))
        log.commit(batch_id, attempt)

    return _run(neph, log.root, on_batch, once)


def current_nephrology_alerts(log: BatchLog) -> DataFrame:
    return latest(log.read("changes"), ["person_id"], ["alert_visit_id", "alert_date"])


# -- diagnosis ingest -----------------------------------------------------------------
# One write fills both outputs, each in a folder of its own.  A batch's ids are spread over
# all buckets, so folders for these would save no reading and make many small files.
INGESTED, OUTPUTS = "diagnoses", ("clean", "quarantine")


def maintain_condition_ingest(
    conditions: DataFrame, person: DataFrame, log: BatchLog, once: bool = True
) -> StreamingQuery:
    """Store each distinct diagnosis row once, quarantining rows of unknown patients."""
    columns = conditions.columns

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin()
        rows = distinct_rows(batch)
        new, earlier = rows, _ingested(log, columns)
        if earlier is not None:
            arrived = rows.select("condition_occurrence_id").distinct()
            new = rows.subtract(earlier.join(arrived, "condition_occurrence_id", "left_semi").select(*columns))
        output = F.when(F.col("_known"), OUTPUTS[0]).otherwise(OUTPUTS[1])
        # With a file open for each output, tasks need not sort their rows first.  Each stream has a session of its own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(OUTPUTS))
        log.write(INGESTED, batch_id, attempt, mark_known(new, person).withColumn("output", output).drop("_known"), ["output"])
        log.commit(batch_id, attempt)

    return _run(conditions, log.root, on_batch, once)


def _ingested(log: BatchLog, columns) -> DataFrame | None:
    """All stored diagnosis rows and their ``output``; logs of earlier releases have a table for each output."""
    found = None
    for name in (INGESTED, *OUTPUTS):
        rows = log.read(name)
        if rows is not None:
            part = rows.select(*columns, (F.col("output") if name == INGESTED else F.lit(name)).alias("output"))
            found = part if found is None else found.unionByName(part)
    return found


def stored_rows(log: BatchLog, name: str, columns) -> DataFrame:
    """The rows of one of the ``OUTPUTS``."""
    return _ingested(log, columns).where(F.col("output") == name).select(*columns)
