"""Incidence, patient characteristics and agreement with chart review, against brute force over the given tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.plans.case_plan import CasePlan
from phenospark.plans.validation import review_status
from phenospark.queries import codes, studies
from phenospark.queries.review import read_reviews
from phenospark.sources.store import ResultExistsError, ResultStore
from phenospark.sources.tables import load_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, request):
    """The tables' folder, its inputs, and each case's index date and route."""
    d = data_dir(request.param)
    inputs = load_inputs(spark, d)
    return d, inputs, {r.person_id: (r.index_date, r.route) for r in CasePlan(inputs).index_dates.collect()}


def _ids(df):
    return {r.person_id for r in df.select("person_id").distinct().collect()}


def _status(reviews):
    """Each patient's last review date and status, one review at a time."""
    by_patient = defaultdict(list)
    for r in reviews:
        by_patient[r.person_id].append((r.review_date, (r.verdict or "").strip(" ").lower()))
    out = {}
    for person, rows in by_patient.items():
        last = max(d for d, _ in rows)
        said = {v if v in ("confirmed", "not_case") else "uncertain" for d, v in rows if d == last}
        out[person] = (last, said.pop() if len(said) == 1 else "uncertain")
    return out


def test_the_last_reviews_decide(spark):
    """Made-up verdicts: spelling, unknown text, and reviewers who differ on the last date."""
    old, new = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    rows = [
        (1, old, "not_case"), (1, new, " Confirmed "), (2, new, "confirmed"), (2, new, "not_case"), (3, new, "maybe"),
        (4, new, None), (5, new, "NOT_CASE"), (5, new, "not_case"), (5, old, "confirmed"),
    ]
    reviews = spark.createDataFrame(rows, "person_id long, review_date date, verdict string")
    got = {r.person_id: r.status for r in review_status(reviews.union(reviews)).collect()}
    assert got == {1: "confirmed", 2: "uncertain", 3: "uncertain", 4: "uncertain", 5: "not_case"}


def test_validated_cohort(spark, data, scratch_dir):
    d, inputs, cases = data
    status = _status(read_reviews(spark, d).collect())
    listed = {p: ("case", date) for p, (date, _) in cases.items()}
    listed |= {r.person_id: ("near_case", None) for r in CasePlan(inputs).near_cases().collect()}
    want = {(p, *kind, *status.get(p, (None, "unreviewed"))) for p, kind in listed.items()}
    got = [tuple(r) for r in studies.validated_cohort_build(spark, d, scratch_dir).collect()]
    assert len(got) == len(want) and set(got) == want
    store = ResultStore(spark, scratch_dir)
    assert set(map(tuple, store.load("validated_cohort").collect())) == {r for r in want if r[4] == "confirmed"}
    assert set(map(tuple, store.load("to_review").collect())) == {r for r in want if r[4] in ("uncertain", "unreviewed")}
    with pytest.raises(ResultExistsError):
        studies.validated_cohort_build(spark, d, scratch_dir)


def test_incidence_counts_single_days(spark, data):
    d, inputs, cases = data
    dead, visits = _ids(inputs.death), defaultdict(list)
    for r in inputs.visit_occurrence.collect():
        visits[r.person_id].append(r.visit_start_date)
    days, new = Counter(), Counter()
    for p in inputs.person.collect():
        if p.person_id in dead or p.birth_datetime is None or p.person_id not in visits:
            continue
        born, index = p.birth_datetime.date(), cases.get(p.person_id, (None, None))[0]
        day, last = max(min(visits[p.person_id]), born), max(visits[p.person_id])
        while day <= last and (day - born).days < 30 * 365.25 and (index is None or day <= index):
            group = (day.year, int((day - born).days / 365.25) // 5 * 5, p.gender_concept_id)
            days[group] += 1
            new[group] += day == index
            day += dt.timedelta(days=1)
    got = studies.case_incidence(spark, d).collect()
    want = {g: (new[g], n, pytest.approx(new[g] * 36525000 / n)) for g, n in days.items()}
    assert len(got) == len(want) > 0 and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_characteristics(spark, data):
    d, inputs, cases = data
    near = _ids(CasePlan(inputs).near_cases())
    subtype = {r.person_id: r.subtype for r in codes.case_subtype(spark, d).collect()}
    want, sizes = Counter(), Counter()
    for p in inputs.person.collect():
        group = "case" if p.person_id in cases else "near_case" if p.person_id in near else "other"
        traits = {"gender": p.gender_concept_id, "race": p.race_concept_id, "ethnicity": p.ethnicity_concept_id}
        if group == "case":
            date, route = cases[p.person_id]
            age = (date - p.birth_datetime.date()).days / 365.25 // 5 * 5
            traits |= {"subtype": subtype[p.person_id], "route": route, "index_age": int(age)}
        sizes[group] += 1
        want.update((group, name, str(value)) for name, value in traits.items())
    got = studies.cohort_characteristics(spark, d).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (n, pytest.approx(n / sizes[k[0]])) for k, n in want.items()}


def test_definition_accuracy(spark, data):
    """Each compared definition against its own case list over all patients."""
    d, inputs, cases = data
    dead = _ids(inputs.death)
    status = {p: s for p, (_, s) in _status(read_reviews(spark, d).collect()).items() if s != "uncertain" and p not in dead}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in studies.definition_accuracy(spark, d).collect()}
    assert len(got) == 32 and {sum(r[:4]) for r in got.values()} == {len(status)}

    def counts(included):
        pairs = Counter((p in included, s == "confirmed") for p, s in status.items())
        tp, fp, fn = pairs[True, True], pairs[True, False], pairs[False, True]
        return tp, fp, fn, pairs[False, False], tp / (tp + fn) if tp + fn else None, tp / (tp + fp) if tp + fp else None

    assert got[30, 2, True] == pytest.approx(counts(cases))
    for limit, least in ((18, 3), (25, 1)):
        plan = CasePlan(inputs, GLOMERULAR.with_options(age_limit_years=limit, case_threshold=least))
        assert got[limit, least, True] == pytest.approx(counts(_ids(plan.case_cohort)))
        assert got[limit, least, False] == pytest.approx(counts(_ids(plan.summary.where("by_encounters"))))
