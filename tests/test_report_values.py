"""Reports recomputed row by row in Python from the tables, given the case and near-case lists."""

from collections import defaultdict

import pytest

from conftest import data_dir
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.plans.case_plan import CasePlan
from phenospark.queries import codes, cohort, quality, reports, review
from phenospark.sources.tables import CLINICAL_TABLES, load_inputs, read_table

TIERS = {c: t for t in ("broad", "acute", "gs") for c in getattr(GLOMERULAR, t)}


class Tables:
    """All rows of a data set, and the lists and timelines that other tests pin."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for name in (*CLINICAL_TABLES, "condition_codeset"):
            setattr(self, name, read_table(spark, folder, name).collect())
        plan = CasePlan(load_inputs(spark, folder))
        self.cases = {r.person_id for r in plan.case_cohort.collect()}
        self.near = {r.person_id: r.total_count for r in plan.near_cases().collect()}
        self.timeline = {r.person_id: (r.biopsy_date, r.transplant_date) for r in plan.biopsy_timeline.collect()}
        self.born = {r.person_id: r.birth_datetime and r.birth_datetime.date() for r in self.person}
        self.listed = [r for r in self.condition_occurrence if r.condition_concept_id in TIERS]
        self.dates = defaultdict(set)
        for r in self.listed:
            self.dates[r.person_id].add((TIERS[r.condition_concept_id], r.condition_start_date))
        clinics = {r.care_site_id for r in self.care_site if r.specialty_concept_id in GLOMERULAR.nephrology}
        self.clinicians = {r.provider_id for r in self.provider if r.specialty_concept_id in GLOMERULAR.nephrology}
        self.clinics, self.seen = clinics, defaultdict(dict)
        for r in self.visit_occurrence:
            if r.care_site_id in clinics or r.provider_id in self.clinicians:
                self.seen[r.person_id][r.visit_occurrence_id] = r.visit_start_date

    def check(self, query, want):
        """``want`` has the query's rows as tuples in the order of its columns, once each."""
        got = [tuple(r) for r in query(self.spark, self.folder).collect()]
        assert len(got) == len(set(got)) and set(got) == set(want) and want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables(spark, data_dir(request.param))


def _grouped(rows, key):
    """Rows and distinct patients by ``key``."""
    found = defaultdict(list)
    for r in rows:
        found[key(r)].append(r.person_id)
    return [(k, len(ids), len(set(ids))) for k, ids in found.items()]


def test_problem_list_type_audit(t):
    def kind(r):
        c = r.condition_type_concept_id
        return "null" if c is None else "pl" if c in GLOMERULAR.problem_list_type else "alt" if c in GLOMERULAR.alternate_problem_list_types else "other"

    t.check(codes.problem_list_type_audit, [(*k, n, p) for k, n, p in _grouped(t.listed, lambda r: (TIERS[r.condition_concept_id], kind(r)))])


def test_codeset_coverage(t):
    listed = {r.omop_concept_id: (True, r.concept_name, r.nephrotic_syndrome, r.nephritis) for r in t.condition_codeset}
    t.check(codes.codeset_coverage, [(c, tier, *listed.get(c, (False, None, None, None))) for c, tier in TIERS.items()])


def test_classify_concepts(t):
    """Every diagnosis row comes back once, with the attributes of its code."""
    listed = {r.omop_concept_id: (r.snomed_concept, r.concept_name, r.nephrotic_syndrome, r.nephritis) for r in t.condition_codeset}
    rows = codes.classify_concepts(t.spark, t.folder)
    own = rows.columns[:-4]
    got = sorted(((tuple(r[c] for c in own), tuple(r[c] for c in codes.CODESET_ATTRIBUTES)) for r in rows.collect()), key=repr)
    want = sorted(((tuple(r[c] for c in own), listed.get(r.condition_concept_id, (None,) * 4)) for r in t.condition_occurrence), key=repr)
    assert got == want


def test_age_at_first_diagnosis(t):
    first = {p: min(d for _, d in dates) for p, dates in t.dates.items() if t.born.get(p)}
    t.check(codes.age_at_first_diagnosis, [(p, t.born[p], d, (d - t.born[p]).days) for p, d in first.items()])


def test_case_subtype(t):
    flags = {r.omop_concept_id: (r.nephrotic_syndrome == 1, r.nephritis == 1) for r in t.condition_codeset}
    found = {p: [False, False] for p in t.cases}
    for r in t.listed:
        if r.person_id in t.cases:
            for i, flag in enumerate(flags.get(r.condition_concept_id, ())):
                found[r.person_id][i] |= flag
    names = {(True, True): "both", (True, False): "nephrotic", (False, True): "nephritis", (False, False): "unclassified"}
    t.check(codes.case_subtype, [(p, *f, names[tuple(f)]) for p, f in found.items()])


def test_biopsy_text_audit(t):
    rows = [r for r in t.procedure_occurrence if r.procedure_concept_id == GLOMERULAR.biopsy_if_text]
    t.check(codes.biopsy_text_audit, [(*g, "renal" in (g[0] or "").lower()) for g in _grouped(rows, lambda r: r.procedure_source_value)])


def test_dropped_for_missing_birth(t):
    rows = [r for r in t.listed if not t.born.get(r.person_id)]
    t.check(codes.dropped_for_missing_birth, [(p, "no_birth" if p in t.born else "no_person", n) for p, n, _ in _grouped(rows, lambda r: r.person_id)])


def test_nephrology_visits(t):
    seen = {p: v for p, v in t.seen.items() if p is not None}
    t.check(reports.nephrology_visit_counts, [(p, len(v), min(v.values()), max(v.values())) for p, v in seen.items()])
    numbers = defaultdict(int)
    for p, visits in seen.items():
        numbers[len(visits)] += p not in t.cases
    t.check(reports.nephrology_visit_distribution, [x for x in numbers.items() if x[1]])


def test_near_case_diagnoses(t):
    def dates(p, *tiers):
        return len({d for tier, d in t.dates.get(p, ()) if tier in tiers})

    want = [(p, n, dates(p, "broad", "acute", "gs"), dates(p, "broad"), dates(p, "acute"), dates(p, "gs")) for p, n in t.near.items()]
    t.check(reports.near_case_diagnoses, want)


def test_site_and_clinician_loads(t):
    at_site, of_clinician = defaultdict(set), defaultdict(set)
    for r in t.visit_occurrence:
        at_site[r.care_site_id].add(r.person_id)
        of_clinician[r.provider_id].add((r.visit_occurrence_id, r.person_id))
    near = set(t.near)
    sites = [(r.care_site_id, r.care_site_id in t.clinics) for r in t.care_site]
    t.check(reports.cases_by_care_site, [(s, n, len(at_site[s] & t.cases), len(at_site[s] & near)) for s, n in sites])
    want = []
    for c in t.clinicians:
        patients = {p for _, p in of_clinician[c]} - {None}
        want.append((c, len({v for v, _ in of_clinician[c]}), len(patients), len(patients & t.cases), len(patients & near)))
    t.check(reports.provider_case_load, want)


def test_cases_by_birth_year(t):
    years = defaultdict(lambda: [0, 0])
    for i, ids in enumerate((t.cases, t.near)):
        for p in ids:
            years[t.born.get(p) and t.born[p].year][i] += 1
    t.check(reports.cases_by_birth_year, [(y, *n) for y, n in years.items()])


def test_case_profile(t):
    want = []
    for p in t.cases:
        dates = {d for _, d in t.dates[p]}
        want.append((p, t.born[p], min(dates), max(dates), len(dates), len(t.seen.get(p, ())), *t.timeline.get(p, (None, None))))
    t.check(reports.case_profile, want)


def test_deaths(t):
    """The qualifiers removed by death, conflicting records, and the steps to the case list."""
    records = defaultdict(list)
    for r in t.death:
        records[r.person_id].append(r.death_date)
    conflicts = [(p, len(d), len(set(d) - {None}), p in t.born) for p, d in records.items() if len(d) > 1]
    if conflicts:
        t.check(quality.death_record_conflicts, conflicts)
    plan = CasePlan(load_inputs(t.spark, t.folder))
    counted = {r.person_id for r in plan.combined_counts.where("total_visit_count >= 2").collect()}
    by_biopsy = {p for p, (b, x) in t.timeline.items() if x is None or b < x}
    gone = (counted | by_biopsy) & set(records)
    got = {tuple(r) for r in reports.deceased_qualifiers(t.spark, t.folder).collect()}
    assert got == {(p, len(records[p]), max((d for d in records[p] if d), default=None)) for p in gone}
    evidence = {r.person_id for r in plan.evidence_timeline.collect()}
    steps = {"any_dx": t.dates, "evidence": evidence, "two_encounters": counted, "biopsy_route": by_biopsy, "qualified": counted | by_biopsy, "died": gone, "cases": t.cases}
    t.check(reports.cohort_attrition, [(name, len(ids)) for name, ids in steps.items()])


def test_table_profiles(t):
    """NULLs of every column, and repeated rows and keys of every table."""
    nulls, repeats = {}, {}
    for r in quality.column_null_profile(t.spark, t.folder).collect():
        nulls.setdefault(r.table_name, {})[r.column_name] = (r.row_count, r.null_count)
    for r in quality.repeated_row_report(t.spark, t.folder).collect():
        repeats[r.table_name] = (r.row_count, r.distinct_rows, r.key_values, r.repeated_keys)
    for name in (*CLINICAL_TABLES, "condition_codeset"):
        rows = getattr(t, name)
        keys = defaultdict(int)
        for r in rows:
            keys[r[0]] += r[0] is not None
        assert repeats[name] == (len(rows), len(set(rows)), sum(n > 0 for n in keys.values()), sum(n > 1 for n in keys.values()))
        assert nulls[name] == {c: (len(rows), sum(r[c] is None for r in rows)) for c in rows[0].__fields__}


def test_referential_integrity(t):
    visits = {r.visit_occurrence_id: r.person_id for r in t.visit_occurrence}
    parents = {"person_id": set(t.born), "visit_occurrence_id": set(visits), "provider_id": {r.provider_id for r in t.provider},
               "care_site_id": {r.care_site_id for r in t.care_site}}
    want = []
    for table, columns in {
        "condition_occurrence": ("person_id", "visit_occurrence_id", "provider_id"), "procedure_occurrence": ("person_id", "visit_occurrence_id"),
        "visit_occurrence": ("person_id", "provider_id", "care_site_id"), "death": ("person_id",),
    }.items():
        for column in columns:
            values = [r[column] for r in getattr(t, table) if r[column] is not None]
            want.append((f"{table}.{column}", len(values), sum(v not in parents[column] for v in values)))
    linked = [r for r in t.condition_occurrence if r.visit_occurrence_id in visits]
    want.append(("condition_occurrence.visit_person", len(linked), sum(visits[r.visit_occurrence_id] != r.person_id for r in linked)))
    t.check(quality.referential_integrity_report, want)


def test_schema_check_lists_absent_tables(spark, scratch_dir):
    """An empty table of its own shape passes; all columns of tables that do not exist are reported."""
    read_table(spark, data_dir("sf0.001"), "death").limit(0).write.parquet(f"{scratch_dir}/death.parquet")
    rows = quality.input_schema_check(spark, scratch_dir).collect()
    assert len(rows) == 21 and [(r.table_name, r.type_ok) for r in rows if r.present] == [("death", True)]
    assert all(r.present and r.type_ok for r in quality.input_schema_check(spark, data_dir("sf0.001")).collect())


def test_review_model_scores_reviewed_patients_apart(spark):
    """Confirmed patients score higher on average than those found to be no case."""
    scores = {r.person_id: r.score for r in review.review_outcome_model(spark, data_dir("sf0.01")).collect()}
    verdicts = review.latest_verdicts(read_table(spark, data_dir("sf0.01"), "earlier_review")).collect()
    by_verdict = defaultdict(list)
    for r in verdicts:
        if r.person_id in scores:
            by_verdict[r.verdict].append(scores[r.person_id])
    mean = {v: sum(x) / len(x) for v, x in by_verdict.items()}
    assert all(0 <= s <= 1 for s in scores.values()) and mean["confirmed"] > mean["not_case"]


def test_case_routes(t):
    """The two inclusion routes, from the counts and procedure dates of each case."""
    totals = defaultdict(list)
    for r in cohort.combined_counts(t.spark, t.folder).collect():
        totals[r.person_id].append(r.total_visit_count)

    def by_biopsy(p):
        biopsy, transplant = t.timeline.get(p, (None, None))
        return biopsy is not None and (transplant is None or biopsy < transplant)

    want = [(p, max(totals.get(p, [0])) >= 2, by_biopsy(p), max(totals[p]) if p in totals else None) for p in t.cases]
    assert all(encounters or biopsy for _, encounters, biopsy, _ in want)
    t.check(reports.case_routes, want)


def test_cohort_option_diff(t):
    """Each patient's place in the default list and in its two variants, which are built apart here."""
    variants = (cohort.case_cohort_merged_tiers, cohort.case_cohort_uniform_flags)
    merged, uniform = ({r.person_id for r in variant(t.spark, t.folder).collect()} for variant in variants)
    assert t.cases <= merged
    t.check(reports.cohort_option_diff, [(p, p in t.cases, p in merged, p in uniform) for p in t.cases | merged | uniform])


def test_patient_event_timeline(t):
    """Every record of the listed patients, undated ones too, once each."""
    events = [(r.person_id, "visit", r.visit_start_date, r.visit_concept_id, r.visit_occurrence_id, r.visit_source_value) for r in t.visit_occurrence]
    for kind, rows in (("condition", t.condition_occurrence), ("procedure", t.procedure_occurrence)):
        columns = ("person_id", f"{kind}_start_date" if kind == "condition" else f"{kind}_date", f"{kind}_concept_id", "visit_occurrence_id", f"{kind}_source_value")
        for r in rows:
            person, *rest = (r[c] for c in columns)
            events.append((person, kind, *rest))
    events += [(r.person_id, "death", r.death_date, r.cause_concept_id, None, None) for r in t.death]
    lists = {p: "near_case" for p in t.near} | {p: "case" for p in t.cases}
    t.check(reports.patient_event_timeline, {(p, lists[p], *rest) for p, *rest in events if p in lists})
