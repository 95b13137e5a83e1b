"""Laws the results keep, and plan shapes that matter at scale."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import spark_rows
from phenospark.operators import encounters
from phenospark.plans.case_plan import CasePlan, Scenarios, age_limits, as_of_date
from phenospark.queries import approx, codes, reports
from phenospark.sources.tables import load_inputs


def test_repeated_and_reordered_inputs_change_nothing(spark):
    d = data_dir("sf0.001")
    inputs = load_inputs(spark, d)
    base = spark_rows(CasePlan(inputs).case_cohort)
    doubled = inputs.replace(
        condition_occurrence=inputs.condition_occurrence.unionByName(inputs.condition_occurrence).repartition(3),
        procedure_occurrence=inputs.procedure_occurrence.unionByName(inputs.procedure_occurrence).orderBy(F.rand(1)),
        visit_occurrence=inputs.visit_occurrence.repartition(5),
    )
    assert spark_rows(CasePlan(doubled).case_cohort) == base


def test_case_and_near_case_laws(spark):
    plan = CasePlan(load_inputs(spark, data_dir("sf0.01")))
    cases, near, combined = plan.case_cohort, plan.near_cases(), plan.combined_counts
    assert cases.join(near, "person_id").count() == 0
    assert cases.join(plan.inputs.death, "person_id").count() == 0
    assert combined.where((F.col("biglist_pl") > 0) | (F.col("gs_pl") > 0)).count() == 0
    assert cases.count() == cases.distinct().count()


def test_survival_reproduces_counts(spark):
    plan = CasePlan(load_inputs(spark, data_dir("sf0.01")))
    survived = plan.survival.where(F.col("counted"))
    from_rows = survived.groupBy("person_id", "tier").agg(
        F.count_distinct(F.when(F.col("problem_list_flag") == "no_flag",
                                F.coalesce(F.col("visit_occurrence_id"), F.lit(1)))).alias("npl"),
        F.count_distinct(F.when(F.col("problem_list_flag") == "flag", F.col("condition_start_date"))).alias("pl"),
    )
    for tier in ("broad", "acute", "gs"):
        want = spark_rows(encounters.counts_of_tier(plan.summary, tier))
        got = spark_rows(from_rows.where(F.col("tier") == tier).select("person_id", "npl", "pl"))
        assert got == want


def test_scenarios_equal_separate_runs(spark):
    """The one-pass age sweep and year-end lists equal the plain definition run per variant."""
    inputs = load_inputs(spark, data_dir("sf0.01"))
    sweep = {r.age_limit_years: r.cases for r in reports.age_limit_sweep(spark, data_dir("sf0.01")).collect()}
    assert sweep[30] == CasePlan(inputs).case_cohort.count()
    at_the_end = CasePlan(inputs, scenarios=as_of_date("2024-12-31")).case_cohort
    assert at_the_end.count() == CasePlan(inputs).case_cohort.count()
    limits = CasePlan(inputs, scenarios=age_limits([30])).case_cohort.select("person_id")
    assert spark_rows(limits) == spark_rows(CasePlan(inputs).case_cohort)


def _index_date_disagreements(spark, d):
    """Cases not on the as-of list at their index date, or already on it the day before."""
    idx = reports.case_index_date(spark, d).collect()
    days = sorted({r.index_date for r in idx} | {r.index_date - dt.timedelta(days=1) for r in idx})
    as_of = Scenarios("as_of_date", tuple(x.isoformat() for x in days), cutoff_of=lambda v: v)
    listed = {(r.as_of_date, r.person_id) for r in CasePlan(load_inputs(spark, d), scenarios=as_of).case_cohort.collect()}
    missing = [r for r in idx if (r.index_date.isoformat(), r.person_id) not in listed]
    early = [r for r in idx if ((r.index_date - dt.timedelta(days=1)).isoformat(), r.person_id) in listed]
    return idx, missing, early


def test_index_date_is_first_as_of_date_listed(spark):
    """Brute force: the index date is exactly the first cutoff whose case list holds the patient."""
    for d in (data_dir("sf0.01"), data_dir("odd")):
        idx, missing, early = _index_date_disagreements(spark, d)
        assert idx and missing == [] and early == []
        assert spark_rows(reports.case_index_date(spark, d).select("person_id")) == spark_rows(
            CasePlan(load_inputs(spark, d)).case_cohort
        )


def _lists_as_of(spark, d, cutoffs):
    """The case list of each cutoff, by the plain definition over the rows up to it."""
    as_of = Scenarios("as_of_date", tuple(c.isoformat() for c in cutoffs), cutoff_of=lambda v: v)
    lists = {c.isoformat(): set() for c in cutoffs}
    for r in CasePlan(load_inputs(spark, d), scenarios=as_of).case_cohort.collect():
        lists[r.as_of_date].add(r.person_id)
    return list(lists.values())


def _sizes(lists):
    return [(len(now), len(now - before), len(before - now)) for before, now in zip([set(), *lists], lists)]


def test_growth_equals_the_lists_of_each_cutoff(spark):
    """Brute force: every year's list, and those of some months in a row, computed from the rows up to its end."""
    for d in (data_dir("sf0.01"), data_dir("odd")):
        years = reports.cohort_growth_by_year(spark, d).orderBy("as_of_year").collect()
        ends = [dt.date(y, 12, 31) for y in range(2009, 2025)]
        assert [r.as_of_year for r in years] == [e.year for e in ends]
        assert [(r.cases, r.entered, r.exited) for r in years] == _sizes(_lists_as_of(spark, d, ends))

        months = reports.cohort_growth_by_month(spark, d).orderBy("month_end").collect()
        ends = [r.month_end for r in months]
        assert len(ends) == 192 and ends[0] == dt.date(2009, 1, 31) and ends[-1] == dt.date(2024, 12, 31)
        for part in (slice(0, 10), slice(100, 112)):
            want = _sizes(_lists_as_of(spark, d, ends[part]))
            got = [(r.cases, r.entered, r.exited) for r in months[part]]
            assert got[part.start > 0 :] == want[part.start > 0 :]
        assert {r.month_end.year: r.cases for r in months if r.month_end.month == 12} == {r.as_of_year: r.cases for r in years}


def test_approximate_counts_within_bounds(spark):
    d = data_dir("sf0.01")
    est = {r.concept_id: r.approx_patients for r in approx.approx_patients_per_code(spark, d).collect()}
    exact = {r.concept_id: r.patients for r in codes.diagnosis_code_frequency(spark, d).collect() if r.row_count}
    assert set(est) == set(exact)
    for code, n in exact.items():
        assert abs(est[code] - n) <= (0 if n < 100 else 0.05 * n)


def test_plan_has_no_python_udf_or_cartesian_product(spark):
    plan = CasePlan(load_inputs(spark, data_dir("sf0.01")))
    text = plan.case_cohort._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    scan = plan.kidney_stream._jdf.queryExecution().executedPlan().toString()
    assert "condition_concept_id" in scan and "In(" in scan or "InSet" in scan
