"""Study results against their rules and brute force over the given tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from phenospark.functions import in_codes
from phenospark.operators import matching, survival
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.plans import studies
from phenospark.plans.case_plan import CasePlan
from phenospark.queries import studies as queries
from phenospark.sources.store import ResultStore
from phenospark.sources.tables import load_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, request):
    """The tables' folder, its inputs, and the ids of its cases."""
    d = data_dir(request.param)
    inputs = load_inputs(spark, d)
    return d, inputs, {r.person_id for r in CasePlan(inputs).case_cohort.collect()}


def _ids(df):
    return {r.person_id for r in df.select("person_id").distinct().collect()}


def test_matched_controls(spark, data):
    d, inputs, cases = data
    people = {r.person_id: (r.gender_concept_id, r.birth_datetime.year) for r in inputs.person.collect() if r.birth_datetime}
    listed = inputs.condition_occurrence.where(in_codes("condition_concept_id", GLOMERULAR.any_dx))
    eligible = (set(people) & _ids(inputs.visit_occurrence)) - _ids(listed) - _ids(inputs.death) - cases
    drawn = queries.matched_controls(spark, d).collect()
    of_case = Counter(r.case_id for r in drawn)
    assert len({r.control_id for r in drawn}) == len(drawn) > 0
    assert {r.control_id for r in drawn} <= eligible and set(of_case) <= cases
    assert all(people[r.control_id] == people[r.case_id] for r in drawn)
    groups = defaultdict(list)
    for c in cases:
        groups[people[c]].append(of_case[c])
    sizes = Counter(people[e] for e in eligible)
    for group, counts in groups.items():
        assert sum(counts) == min(4 * len(counts), sizes[group]) and max(counts) - min(counts) <= 1


def test_draw_depends_on_the_seed_alone(spark):
    """Groups spread over many buckets are numbered without gaps, and partitioning changes nothing."""
    rows = spark.range(3000).selectExpr("id AS person_id", "id % 2 AS sex")
    first = {r.person_id: (r.sex, r.number) for r in matching.numbered_at_random(rows, ["sex"], "person_id", 7, buckets=16).collect()}
    again = matching.numbered_at_random(rows.repartition(5), ["sex"], "person_id", 7, buckets=16)
    other = matching.numbered_at_random(rows, ["sex"], "person_id", 8, buckets=16)
    assert sorted(first.values()) == [(s, n) for s in (0, 1) for n in range(1500)]
    assert {r.person_id: (r.sex, r.number) for r in again.collect()} == first
    assert {r.person_id: (r.sex, r.number) for r in other.collect()} != first


def test_every_control_is_as_likely(spark):
    """Over many seeds each of six eligible patients is drawn for the one case about equally often."""
    case = spark.createDataFrame([(0, 1)], "person_id long, sex int")
    pool = spark.createDataFrame([(i, 1) for i in range(1, 7)], "person_id long, sex int")
    drawn = Counter(r.control_id for seed in range(20) for r in matching.matched_controls(case, pool, ["sex"], 3, 2 * seed).collect())
    assert sum(drawn.values()) == 60 and set(drawn) == set(range(1, 7)) and max(drawn.values()) <= 17


def test_kaplan_meier_by_hand(spark):
    """Ten subjects worked out on paper; one censored on a day of an event is at risk on it."""
    follow_up = [(0, False), (5, True), (5, True), (5, False), (8, False), (10, True), (12, False), (12, False), (20, True), (20, True)]
    rows = survival.kaplan_meier(spark.createDataFrame(follow_up, "days long, happened boolean"), "transplants").collect()
    got = sorted((r.days, r.at_risk, r.transplants, round(r.survival, 10)) for r in rows)
    assert got == [(5, 9, 2, round(7 / 9, 10)), (10, 5, 1, round(7 / 9 * 4 / 5, 10)), (20, 2, 2, 0.0)]


def test_transplant_free_survival(spark, data):
    d, inputs, _ = data
    index = {r.person_id: r.index_date for r in CasePlan(inputs).index_dates.collect()}
    transplant, last = {}, {}
    for r in inputs.procedure_occurrence.where(in_codes("procedure_concept_id", GLOMERULAR.transplant)).collect():
        transplant[r.person_id] = min(r.procedure_date, transplant.get(r.person_id, r.procedure_date))
    for r in inputs.visit_occurrence.collect():
        last[r.person_id] = max(r.visit_start_date, last.get(r.person_id, r.visit_start_date))
    times = []
    for p, start in index.items():
        if p not in transplant:
            times.append((max(0, (last.get(p, start) - start).days), False))
        elif transplant[p] > start:
            times.append(((transplant[p] - start).days, True))
    want, share = [], 1.0
    for day in sorted({t for t, happened in times if happened}):
        at_risk, events = sum(t >= day for t, _ in times), times.count((day, True))
        share *= 1 - events / at_risk
        want.append((day, at_risk, events, pytest.approx(share)))
    assert sorted(map(tuple, queries.transplant_free_survival(spark, d).collect())) == want


def test_comorbidities(spark, data):
    d, inputs, cases = data
    people = _ids(inputs.person)
    having = defaultdict(set)
    for r in inputs.condition_occurrence.select("person_id", "condition_concept_id").distinct().collect():
        if r.person_id in people and r.condition_concept_id not in GLOMERULAR.any_dx:
            having[r.condition_concept_id].add(r.person_id)
    want = {}
    for code, ids in having.items():
        a, b = len(ids & cases), len(ids - cases)
        other = (len(cases) - a + 0.5, len(people - cases) - b + 0.5)
        want[code] = (a, b, pytest.approx((a + 0.5) * other[1] / ((b + 0.5) * other[0])))
    got = queries.case_comorbidity_scan(spark, d).collect()
    assert len(got) == len(want) and {r.concept_id: (r.case_patients, r.other_patients, r.odds_ratio) for r in got} == want


def test_study_export(spark, data, scratch_dir):
    """The export holds the cases' events and nothing that is in the link table but the study id."""
    _, inputs, cases = data
    plan = CasePlan(inputs)
    export, links = (ResultStore(spark, os.path.join(scratch_dir, x)) for x in ("export", "links"))
    rows = studies.export_study(plan, export, links).collect()
    link = {r.person_id: r for r in links.load("study_ids").collect()}
    assert set(link) == cases and len({r.study_id for r in link.values()}) == len({r.study_id for r in rows}) == len(cases)
    born = {r.person_id: (r.birth_datetime.date(), r.gender_concept_id) for r in inputs.person.collect() if r.person_id in cases}
    want = set()
    for r in studies.clinical_events(plan).collect():
        if r.person_id in cases:
            start = link[r.person_id].index_date
            birth, gender = born[r.person_id]
            age = math.floor((start - birth).days / 365.25)
            days = r.event_date and (r.event_date - start).days
            want.add((link[r.person_id].study_id, gender, age, r.kind, r.concept_id, days))
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
    again = studies.export_study(plan, *(ResultStore(spark, os.path.join(scratch_dir, x)) for x in ("export2", "links2")))
    assert not {r.study_id for r in again.collect()} & {r.study_id for r in rows}


def test_worklist_by_clinic(spark, data, scratch_dir):
    _, inputs, cases = data
    plan = CasePlan(inputs)
    near = {r.person_id for r in plan.near_cases().collect()}
    store = ResultStore(spark, scratch_dir)
    got = {r.person_id: (r.stratum, r.care_site_id, r.record_number) for r in studies.review_worklist(plan, store).collect()}
    person = {r.person_id: (r.care_site_id, r.person_source_value) for r in inputs.person.collect()}
    assert got == {p: (s, *person.get(p, (None, None))) for s, ids in (("case", cases), ("near_case", near)) for p in ids}
    # Each clinic's folder opens alone and holds its whole rows.
    folder = store.load("chart_review_worklist").inputFiles()[0].split("/clinic=")[0]
    for clinic in {site for _, site, _ in got.values()}:
        part = spark.read.parquet(f"{folder}/clinic={'none' if clinic is None else clinic}")
        assert part.columns == ["person_id", "stratum", "care_site_id", "record_number"]
        assert {r.person_id for r in part.collect()} == {p for p, (_, site, _) in got.items() if site == clinic}
