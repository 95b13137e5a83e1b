"""Reports built on the case and near-case results.

They describe the cohort for chart review and for judging the definition:
which route each case took, what happened at the boundaries (age, death,
missing births), how the definition behaves over time and under its options.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phenospark.operators import cohorts, evidence, onset
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.plans import studies
from phenospark.plans.case_plan import CasePlan, age_limits, as_of_date
from phenospark.sources.tables import load_inputs

# Cutoff of the as-of case list.
AS_OF_CUTOFF = "2019-12-31"
# Years covered by the cohort growth report.
GROWTH_FIRST_YEAR, GROWTH_LAST_YEAR = 2009, 2024
# Age limits in years compared by the age-limit sweep.
SWEEP_AGE_LIMITS = (18, 21, 25, 30)


def _plan(spark: SparkSession, data_dir: str, definition=GLOMERULAR, scenarios=None) -> CasePlan:
    return CasePlan(load_inputs(spark, data_dir), definition, scenarios)


def _values(spark: SparkSession, column: str, values, type_name: str) -> DataFrame:
    """A one-column frame of report parameters (years, limits)."""
    return spark.createDataFrame([(v,) for v in values], f"{column} {type_name}")


def case_cohort_as_of(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The case list computed from diagnoses and procedures recorded up to ``cutoff``."""
    plan = _plan(spark, data_dir, scenarios=as_of_date(cutoff))
    return plan.case_cohort.select("person_id")


def cohort_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases at the end of each year, with patients entering and leaving the list."""
    years = _values(spark, "period", range(GROWTH_FIRST_YEAR, GROWTH_LAST_YEAR + 1), "int")
    year = F.greatest(F.year("change_date"), F.lit(GROWTH_FIRST_YEAR))
    within = F.when(year <= GROWTH_LAST_YEAR, year)
    growth = onset.sizes_by_period(_plan(spark, data_dir).membership, years, within)
    return growth.withColumnRenamed("period", "as_of_year")


def cohort_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases at the end of each month, with patients entering and leaving the list."""
    ends = [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(GROWTH_FIRST_YEAR * 12 + 1, GROWTH_LAST_YEAR * 12 + 13)]
    month = F.greatest(F.last_day("change_date"), F.lit(ends[0]))
    within = F.when(month <= F.lit(ends[-1]), month)
    growth = onset.sizes_by_period(_plan(spark, data_dir).membership, _values(spark, "period", ends, "date"), within)
    return growth.withColumnRenamed("period", "month_end")


def age_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cases under each age limit, computed in one pass."""
    plan = _plan(spark, data_dir, scenarios=age_limits(SWEEP_AGE_LIMITS))
    counts = plan.case_cohort.groupBy("age_limit_years").agg(F.count(F.lit(1)).alias("cases"))
    limits = _values(spark, "age_limit_years", SWEEP_AGE_LIMITS, "int")
    return limits.join(counts, "age_limit_years", "left").select(
        "age_limit_years", F.coalesce(F.col("cases"), F.lit(0)).cast("bigint").alias("cases")
    )


def cohort_option_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose status differs between the default list and its two variants.

    The default and merged-rows lists share one plan (they differ only in how
    the per-patient counts are combined); the uniform-flags list needs its own
    pass because it changes which rows are evidence.
    """
    inputs = load_inputs(spark, data_dir)
    base = CasePlan(inputs)
    merged_rule = F.col("by_biopsy") | F.expr(
        "biglist_npl + biglist_pl + an_npl + an_pl + gs_npl + gs_pl >= %d" % GLOMERULAR.case_threshold
    )
    merged = cohorts.exclude_deceased(base.summary.where(merged_rule).select("person_id"), inputs.death)
    uniform = CasePlan(inputs, GLOMERULAR.with_options(uniform_flags=True)).case_cohort
    # One tagged union and one per-patient aggregate mark membership in all
    # three lists with a single shuffle, instead of a join per list.
    lists = {"in_default": base.case_cohort, "in_merged": merged, "in_uniform": uniform}
    tagged = None
    for name, members in lists.items():
        rows = members.select("person_id", *[F.lit(other == name).alias(other) for other in lists])
        tagged = rows if tagged is None else tagged.unionByName(rows)
    return tagged.groupBy("person_id").agg(*[F.max(name).alias(name) for name in lists])


def case_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each case, the inclusion routes it met and its largest combined total."""
    plan = _plan(spark, data_dir)
    return plan.summary.join(plan.case_cohort, "person_id", "left_semi").select(
        "person_id", "by_encounters", "by_biopsy", "max_total"
    )


def deceased_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients meeting the inclusion rule who are removed by the death table."""
    plan = _plan(spark, data_dir)
    deaths = plan.inputs.death.groupBy("person_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("death_rows"), F.max("death_date").alias("latest_death_date")
    )
    return plan.qualified.join(deaths, "person_id")


def biopsy_transplant_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first biopsy to first transplant for biopsied, transplanted patients."""
    return (
        _plan(spark, data_dir)
        .biopsy_timeline.where(F.col("transplant_date").isNotNull())
        .withColumn("days_to_transplant", F.datediff("transplant_date", "biopsy_date").cast("bigint"))
    )


def transplant_without_biopsy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transplanted patients with a kidney diagnosis but no qualifying biopsy."""
    plan = _plan(spark, data_dir)
    transplanted = plan.first_procedures.where(F.col("transplant_date").isNotNull() & F.col("biopsy_date").isNull())
    diagnosed = evidence.kidney_diagnoses(plan.inputs.condition_occurrence, plan.definition)
    return transplanted.join(diagnosed, "person_id", "left_semi").select("person_id", "transplant_date")


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients left at each step from any kidney diagnosis to the final case list."""
    plan = _plan(spark, data_dir)
    s = plan.summary
    died = plan.qualified.join(plan.inputs.death.select("person_id"), "person_id", "left_semi")
    evidence_patients = plan.marked.where(F.col("problem_list_flag").isNotNull()).join(
        s.select("person_id", "single_date"), "person_id"
    ).where((F.col("tier") != "gs") | F.col("single_date")).select("person_id").distinct()
    steps = [
        ("any_dx", s.where(F.col("has_dx"))),
        ("evidence", evidence_patients),
        ("two_encounters", s.where(F.col("by_encounters"))),
        ("biopsy_route", s.where(F.col("by_biopsy"))),
        ("qualified", s.where(F.col("qualified"))),
        ("died", died),
        ("cases", plan.case_cohort),
    ]
    parts = [df.select(F.lit(name).alias("step"), "person_id") for name, df in steps]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("step").agg(F.count_distinct("person_id").cast("bigint").alias("patients"))
    names = _values(spark, "step", [n for n, _ in steps], "string")
    return names.join(counts, "step", "left").select(
        "step", F.coalesce(F.col("patients"), F.lit(0)).cast("bigint").alias("patients")
    )


def cohort_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The laws the case and near-case results must keep, with their violation counts."""
    inputs = load_inputs(spark, data_dir)
    plan = CasePlan(inputs)
    cases, near, combined = plan.case_cohort, plan.near_cases(), plan.combined_counts
    merged = CasePlan(inputs, GLOMERULAR.with_options(merge_tier_rows=True)).case_cohort

    def n(df: DataFrame) -> DataFrame:
        return df.select(F.count(F.lit(1)).cast("bigint").alias("violations"))

    checks = [
        ("case_not_near_case", n(cases.join(near, "person_id", "left_semi"))),
        ("case_not_dead", n(cases.join(inputs.death.select("person_id"), "person_id", "left_semi"))),
        ("broad_pl_zero", n(combined.where(F.col("biglist_pl") > 0))),
        ("gs_pl_zero", n(combined.where(F.col("gs_pl") > 0))),
        ("merged_contains_default", n(cases.join(merged, "person_id", "left_anti"))),
        ("near_case_min_three", n(near.where(F.col("total_count") < GLOMERULAR.near_case_threshold))),
        ("cases_unique", n(cases.groupBy("person_id").count().where(F.col("count") > 1))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("violations") == 0)


def nephrology_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nephrology visits per patient with their date range (no case exclusion)."""
    inputs = load_inputs(spark, data_dir)
    return _nephrology_visit_counts(inputs)


def _nephrology_visit_counts(inputs) -> DataFrame:
    visits = inputs.visit_occurrence.select(
        "visit_occurrence_id", "person_id", "care_site_id", "provider_id", "visit_start_date"
    )
    neph = cohorts.nephrology_visits(visits, inputs.care_site, inputs.provider)
    return (
        neph.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count_distinct("visit_occurrence_id").cast("bigint").alias("nephrology_visits"),
            F.min("visit_start_date").alias("first_visit_date"),
            F.max("visit_start_date").alias("last_visit_date"),
        )
    )


def nephrology_visit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many non-case patients have each number of nephrology visits."""
    inputs = load_inputs(spark, data_dir)
    cases = CasePlan(inputs).case_cohort
    per_patient = cohorts.not_in(
        _nephrology_visit_counts(inputs), "person_id", cases, excluded_may_hold_null=False
    )
    return per_patient.groupBy("nephrology_visits").agg(F.count(F.lit(1)).cast("bigint").alias("patients"))


def near_case_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kidney diagnosis dates of each near case, overall and per tier."""
    inputs = load_inputs(spark, data_dir)
    near = CasePlan(inputs).near_cases()
    dx = evidence.kidney_diagnoses(inputs.condition_occurrence).join(near.select("person_id"), "person_id", "left_semi")
    dates = dx.groupBy("person_id").agg(
        F.count_distinct("condition_start_date").alias("any_dx_dates"),
        *[
            F.count_distinct(F.when(F.col("tier") == tier, F.col("condition_start_date"))).alias(f"{name}_dates")
            for tier, name in (("broad", "broad"), ("acute", "acute"), ("gs", "gs"))
        ],
    )
    cols = ["any_dx_dates", "broad_dates", "acute_dates", "gs_dates"]
    return near.join(dates, "person_id", "left").select(
        "person_id", "total_count", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def _lists(inputs) -> tuple[DataFrame, DataFrame]:
    plan = CasePlan(inputs)
    return plan.case_cohort, plan.near_cases()


def cases_by_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and near cases with a visit at each clinic."""
    inputs = load_inputs(spark, data_dir)
    cases, near = _lists(inputs)
    members = cases.select("person_id", F.lit("case").alias("grp")).unionByName(
        near.select("person_id", F.lit("near_case").alias("grp"))
    )
    seen = inputs.visit_occurrence.select("care_site_id", "person_id").join(members, "person_id")
    per_site = seen.groupBy("care_site_id").agg(
        F.count_distinct(F.when(F.col("grp") == "case", F.col("person_id"))).alias("case_patients"),
        F.count_distinct(F.when(F.col("grp") == "near_case", F.col("person_id"))).alias("near_case_patients"),
    )
    sites = inputs.care_site.select(
        "care_site_id",
        F.coalesce(F.col("specialty_concept_id").isin(list(GLOMERULAR.nephrology)), F.lit(False)).alias("is_nephrology"),
    )
    return sites.join(per_site, "care_site_id", "left").select(
        "care_site_id", "is_nephrology",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("case_patients", "near_case_patients")],
    )


def provider_case_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, patients, cases and near cases per nephrology clinician."""
    inputs = load_inputs(spark, data_dir)
    cases, near = _lists(inputs)
    provs = evidence.nephrology_ids(inputs.provider, "provider_id")
    visits = inputs.visit_occurrence.select("provider_id", "visit_occurrence_id", "person_id").join(
        provs, "provider_id", "left_semi"
    )
    # Both lists are folded into one membership row per patient, so the visits take one join.
    members = (
        cases.select("person_id", F.lit(True).alias("is_case"), F.lit(False).alias("is_near"))
        .unionByName(near.select("person_id", F.lit(False).alias("is_case"), F.lit(True).alias("is_near")))
        .groupBy("person_id")
        .agg(F.max("is_case").alias("is_case"), F.max("is_near").alias("is_near"))
    )
    visits = visits.join(members, "person_id", "left").fillna(False, subset=["is_case", "is_near"])
    load = visits.groupBy("provider_id").agg(
        F.count_distinct("visit_occurrence_id").alias("visits"),
        F.count_distinct("person_id").alias("patients"),
        F.count_distinct(F.when(F.col("is_case"), F.col("person_id"))).alias("case_patients"),
        F.count_distinct(F.when(F.col("is_near"), F.col("person_id"))).alias("near_case_patients"),
    )
    cols = ("visits", "patients", "case_patients", "near_case_patients")
    return provs.distinct().join(load, "provider_id", "left").select(
        "provider_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def cases_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and near cases per birth year (NULL for near cases without a birth)."""
    inputs = load_inputs(spark, data_dir)
    cases, near = _lists(inputs)
    members = cases.select("person_id", F.lit(1).alias("c"), F.lit(0).alias("n")).unionByName(
        near.select("person_id", F.lit(0).alias("c"), F.lit(1).alias("n"))
    )
    born = evidence.births(inputs.person).select("person_id", F.year("birth_date").alias("birth_year"))
    return (
        members.join(born, "person_id", "left")
        .groupBy("birth_year")
        .agg(F.sum("c").cast("bigint").alias("cases"), F.sum("n").cast("bigint").alias("near_cases"))
    )


def case_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per case for chart review."""
    inputs = load_inputs(spark, data_dir)
    plan = CasePlan(inputs)
    neph = _nephrology_visit_counts(inputs).select("person_id", "nephrology_visits")
    born = inputs.person.select("person_id", F.to_date("birth_datetime").alias("birth_date"))
    return (
        plan.summary.join(plan.case_cohort, "person_id", "left_semi")
        .join(born, "person_id", "left")
        .join(neph, "person_id", "left")
        .select(
            "person_id", "birth_date", "first_dx_date", "last_dx_date", "dx_dates",
            F.coalesce(F.col("nephrology_visits"), F.lit(0)).cast("bigint").alias("nephrology_visits"),
            "biopsy_date",
            F.when(F.col("biopsy_date").isNotNull(), F.col("transplant_date")).alias("transplant_date"),
        )
    )


def patient_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit, diagnosis, procedure and death record of each case and near case."""
    plan = _plan(spark, data_dir)
    members = studies.patient_lists(plan).withColumnRenamed("stratum", "cohort")
    events = studies.clinical_events(plan).join(members, "person_id")
    return events.select("person_id", "cohort", "kind", "event_date", "concept_id", "visit_occurrence_id", "source_value").distinct()


def case_index_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first date on which each case met the definition, and by which route.

    The index date is the earliest cutoff c at which the case list computed
    from the diagnoses and procedures recorded up to c includes the patient
    (see ``operators.onset``).  The encounter route's date is found from the
    intervals over which each counted item counts; the biopsy route's is the
    later of the first qualifying biopsy and the first listed diagnosis.  A
    case meeting both takes the earlier date; a tie is reported as
    'encounters'.  Columns: ``person_id, index_date, route`` ('encounters' or
    'biopsy').
    """
    return _plan(spark, data_dir).index_dates
