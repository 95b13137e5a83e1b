"""Hand-made patients pinning each rule of the case and near-case definitions."""

import datetime as dt

import pytest

from cohort_builder import (
    ACUTE_CODE, BIOPSY_CODE, BROAD_CODE, D1, D2, D3, GS_CODE, TRANSPLANT_CODE, TYPE_ALT, TYPE_PL, World,
)
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.plans.case_plan import CasePlan
from phenospark.queries import reports
from phenospark.sources.tables import CLINICAL_TABLES


def _run(spark, world, definition=GLOMERULAR):
    plan = CasePlan(world.inputs(spark), definition)
    cases = {r.person_id for r in plan.case_cohort.collect()}
    totals = {}
    for r in plan.combined_counts.collect():
        totals.setdefault(r.person_id, []).append(r.total_visit_count)
    return cases, {k: sorted(v) for k, v in totals.items()}


# (name, builder, expected totals of patient 1, expected case)
def b1(w):
    w.dx(1, 101, D1)


def b2(w):
    w.dx(1, 101, D1); w.dx(1, 102, D2)


def b3(w):
    w.dx(1, 101, D1); w.dx(1, 101, D2)


def b4(w):
    w.dx(1, 101, D1); w.dx(1, 102, D1)


def b5(w):
    w.dx(1, None, D1); w.dx(1, None, D2)


def b6(w):
    w.dx(1, None, D1); w.dx(1, 102, D2)


def b7(w):
    w.dx(1, None, D1); w.dx(1, 1, D2)


def b8(w):
    w.dx(1, 101, D1, type_id=TYPE_PL); w.dx(1, 102, D2, type_id=TYPE_PL)


def b9(w):
    w.dx(1, 101, D1, type_id=TYPE_ALT); w.dx(1, 101, D2, type_id=TYPE_ALT)


def b10(w):
    w.dx(1, 101, D1); w.dx(1, 102, D2, type_id=None)


def b11(w):
    w.dx(1, 101, D1); w.dx(1, 102, dt.date(2020, 1, 1))  # day 10957 after 1990-01-01


def b12(w):
    w.dx(1, 101, D1); w.dx(1, 102, dt.date(2020, 1, 2))  # day 10958


def b14(w):
    w.dx(1, 101, D1, code=ACUTE_CODE, provider=7); w.dx(1, 102, D2, code=ACUTE_CODE, provider=7)


def b15(w):
    w.dx(1, 103, D1, code=ACUTE_CODE); w.dx(1, 104, D2, code=ACUTE_CODE)


def b16(w):
    w.dx(1, 105, D1, code=ACUTE_CODE); w.dx(1, 106, D2, code=ACUTE_CODE)


def b17(w):
    w.dx(1, 101, D1, code=ACUTE_CODE, provider=7, type_id=TYPE_PL)
    w.dx(1, 101, D2, code=ACUTE_CODE, provider=7, type_id=TYPE_PL)


def b19(w):
    w.dx(1, 101, D1); w.dx(1, 102, D1, code=ACUTE_CODE, provider=7)


def b20(w):
    w.dx(1, 101, D1); w.dx(1, 101, D2, code=ACUTE_CODE, provider=7)


def b21(w):
    w.dx(1, 101, D1); w.dx(1, 102, D1, code=ACUTE_CODE, provider=7); w.dx(1, 102, D2, code=ACUTE_CODE, provider=7)


def b22(w):
    w.dx(1, None, D1); w.dx(1, None, D2, code=ACUTE_CODE, provider=7)


def b23(w):
    w.dx(1, 901, D1, code=ACUTE_CODE, provider=7); w.dx(1, 902, D2, code=ACUTE_CODE, provider=7)


def b24(w):
    w.dx(1, 101, D1, code=GS_CODE); w.dx(1, 102, D2, code=GS_CODE)


def b25(w):
    w.dx(1, 101, D1); w.dx(1, 102, D2, code=GS_CODE)


def b26(w):
    w.dx(1, 101, D1); w.dx(1, 102, D2, code=GS_CODE); w.dx(1, 103, D3, code=GS_CODE)


def b27(w):
    w.dx(1, 101, D1); w.dx(1, 102, D2, code=ACUTE_CODE, provider=7); w.dx(1, 103, D3, code=GS_CODE)


def b28(w):
    w.dx(1, 101, D1); w.dx(1, 101, D2); w.dx(1, 102, D3, code=GS_CODE); w.dx(1, 103, D3, code=GS_CODE)


def b29(w):
    w.dx(1, 101, D1, type_id=TYPE_PL); w.dx(1, 102, D2, code=GS_CODE); w.dx(1, 103, D3, code=GS_CODE)


def b30(w):
    w.dx(1, 101, D1); w.dx(1, 102, D1, code=GS_CODE); w.dx(1, 103, D3, code=GS_CODE)


def b31(w):
    w.dx(1, 101, D1, type_id=TYPE_ALT); w.dx(1, 102, D1, code=GS_CODE); w.dx(1, 103, D3, code=GS_CODE)


def b32(w):
    w.dx(1, 101, D2, code=GS_CODE); w.proc(1, BIOPSY_CODE, D1)


def b33(w):
    w.proc(1, BIOPSY_CODE, D1)


def b34(w):
    w.dx(1, 101, D1); w.proc(1, BIOPSY_CODE, D1); w.proc(1, TRANSPLANT_CODE, D2); w.proc(1, BIOPSY_CODE, D3)


def b35(w):
    w.dx(1, 101, D1); w.proc(1, BIOPSY_CODE, D2); w.proc(1, TRANSPLANT_CODE, D2)


def b36(w):
    w.dx(1, 101, D1); w.proc(1, TRANSPLANT_CODE, D2); w.proc(1, BIOPSY_CODE, D3)


def b37(w):
    w.dx(1, 101, D1); w.proc(1, 2211783, D2, "Adrenal mass")


def b38(w):
    w.dx(1, 101, D1); w.proc(1, 2211783, D2, "liver"); w.proc(1, 2211783, D2, None)


def b39(w):
    b2(w); w.death.append(1)


CASES = [
    ("threshold", b1, [1], False),
    ("two visits", b2, [2], True),
    ("one visit two days", b3, [1], False),
    ("two visits one day", b4, [2], True),
    ("null visits count once", b5, [1], False),
    ("null and real visit", b6, [2], True),
    ("null collides with visit 1", b7, [1], False),
    ("problem-list type gives no broad evidence", b8, None, False),
    ("alternate type gives both flags", b9, [1], False),
    ("null type gives nothing", b10, [1], False),
    ("day 10957 passes", b11, [2], True),
    ("day 10958 fails", b12, [1], False),
    ("acute by provider", b14, [2], True),
    ("acute by care site", b15, [2], True),
    ("visit provider does not count", b16, None, False),
    ("acute problem-list dates", b17, [2], True),
    ("acute same date as broad", b19, [1], False),
    ("acute same visit as broad", b20, [1], False),
    ("acute visit passes on one date", b21, [2], True),
    ("null visit suppresses null visit", b22, [1], False),
    ("unknown visit becomes null", b23, [1], False),
    ("gs alone is nothing", b24, None, False),
    ("split rows are tested alone", b25, [1, 1], False),
    ("split gs row reaches two", b26, [1, 2], True),
    ("acute joins the rows", b27, [3], True),
    ("two broad dates close the gate", b28, [1], False),
    ("problem-list broad row opens the gate", b29, [2], True),
    ("no-flag gs not suppressed by no-flag broad date", b30, [1, 2], True),
    ("flag broad date suppresses gs", b31, [1, 1], False),
    ("biopsy with gs diagnosis", b32, None, True),
    ("biopsy without diagnosis", b33, None, False),
    ("first biopsy before transplant", b34, [1], True),
    ("same-day transplant fails", b35, [1], False),
    ("transplant first fails", b36, [1], False),
    ("adrenal text counts", b37, [1], True),
    ("liver or no text does not count", b38, [1], False),
    ("deceased", b39, [2], False),
]


@pytest.mark.parametrize("name,build,totals,is_case", CASES, ids=[c[0] for c in CASES])
def test_case_rules(spark, name, build, totals, is_case):
    w = World()
    w.patient(1, visits=[(1, 1, 5), (101, 1, 5), (102, 1, 5), (103, 2, 5), (104, 2, 5), (105, 1, 7), (106, 1, 7)])
    build(w)
    cases, got_totals = _run(spark, w)
    assert (1 in cases) == is_case
    assert got_totals.get(1) == totals


def test_missing_birth_or_person_gives_no_evidence(spark):
    w = World()
    w.patient(1, birth=None)
    w.dx(1, 101, D1); w.dx(1, 102, D2)
    w.dx(2, 101, D1); w.dx(2, 102, D2)
    cases, totals = _run(spark, w)
    assert cases == set() and totals == {}


def test_null_in_death_empties_cohort(spark):
    w = World()
    w.patient(1)
    b2(w)
    w.death.append(None)
    cases, totals = _run(spark, w)
    assert cases == set() and totals == {1: [2]}


def test_near_cases(spark):
    w = World()
    # 3 nephrology visits: by site, by provider, by both.
    w.patient(1, visits=[(201, 2, 5), (202, 1, 7), (203, 2, 7)])
    # 2 nephrology visits and 5 others.
    w.patient(2, visits=[(211, 2, 5), (212, 2, 5)] + [(220 + i, 1, 5) for i in range(5)])
    # A case with 3 nephrology visits is not a near case.
    w.patient(3, visits=[(231, 2, 5), (232, 2, 5), (233, 2, 5), (101, 1, 5), (102, 1, 5)])
    w.dx(3, 101, D1); w.dx(3, 102, D2)
    # A deceased qualifier can be a near case.
    w.patient(4, visits=[(241, 2, 5), (242, 2, 5), (243, 2, 5), (103, 1, 5), (104, 1, 5)])
    w.dx(4, 103, D1); w.dx(4, 104, D2); w.death.append(4)
    # No person row, three nephrology visits.
    w.patient(5, visits=[(251, 2, 5), (252, 2, 5), (253, 2, 5)], person_row=False)
    # A repeated visit row does not raise a count.
    w.patient(6, visits=[(261, 2, 5), (262, 2, 5)])
    w.visits.append((262, 6, 2, 5, D1))
    plan = CasePlan(w.inputs(spark))
    near = {r.person_id: r.total_count for r in plan.near_cases().collect()}
    assert near == {1: 3, 4: 3, 5: 3}


def test_uniform_flags_option(spark):
    w = World()
    w.patient(1, visits=[(101, 1, 5), (102, 1, 5)])
    b8(w)  # two problem-list broad rows: no evidence by default, two flagged dates when uniform
    plan = CasePlan(w.inputs(spark), GLOMERULAR.with_options(uniform_flags=True))
    assert {r.person_id for r in plan.case_cohort.collect()} == {1}


def test_merged_rows_option(spark):
    w = World()
    w.patient(1, visits=[(101, 1, 5), (102, 1, 5)])
    b25(w)
    plan = CasePlan(w.inputs(spark), GLOMERULAR.with_options(merge_tier_rows=True))
    assert {r.person_id for r in plan.case_cohort.collect()} == {1}
    assert [r.total_visit_count for r in plan.combined_counts.collect()] == [2]


def test_visits_without_patient_pass_only_without_cases(spark):
    w = World()
    for vid in (301, 302, 303):
        w.visits.append((vid, None, 2, 5, D1))
    plan = CasePlan(w.inputs(spark))
    assert [(r.person_id, r.total_count) for r in plan.near_cases().collect()] == [(None, 3)]
    w.patient(1, visits=[(101, 1, 5), (102, 1, 5)])
    b2(w)
    plan = CasePlan(w.inputs(spark))
    assert plan.near_cases().collect() == []


def test_growth_counts_a_patient_who_leaves_and_returns(spark, scratch_dir):
    """A case drops out when a second broad date closes the glomerulosclerosis gate, and returns later."""
    w = World()
    w.patient(1)
    w.dx(1, 101, dt.date(2010, 3, 1))
    w.dx(1, 102, dt.date(2010, 6, 1), code=GS_CODE)
    w.dx(1, 103, dt.date(2010, 9, 1), code=GS_CODE)
    w.dx(1, 101, dt.date(2012, 3, 1))  # same visit, second broad date: gs stops counting
    w.dx(1, 104, dt.date(2014, 3, 1))  # a second broad visit: a case again
    w.patient(2)
    w.dx(2, 201, dt.date(2015, 2, 1))
    w.dx(2, 202, dt.date(2015, 5, 1))
    inputs = w.inputs(spark)
    for name in CLINICAL_TABLES:
        inputs.table(name).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = {r.as_of_year: (r.cases, r.entered, r.exited)
            for r in reports.cohort_growth_by_year(spark, scratch_dir).collect()}
    expected = {2009: (0, 0, 0), 2010: (1, 1, 0), 2011: (1, 0, 0), 2012: (0, 0, 1), 2013: (0, 0, 0),
                2014: (1, 1, 0), 2015: (2, 1, 0)}
    expected.update({y: (2, 0, 0) for y in range(2016, 2025)})
    assert rows == expected
