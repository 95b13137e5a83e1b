"""Builds small clinical tables by hand for the definition's edge cases.

All patients, visits and codes here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from phenospark.sources.tables import CohortInputs

BROAD_CODE = 195314
ACUTE_CODE = 435308
GS_CODE = 261071
TYPE_PL = 38000245
TYPE_ALT = 2000000089
NEPHRO = 45756813
BIOPSY_CODE = 2109566
TRANSPLANT_CODE = 2003626

D1, D2, D3 = dt.date(2005, 3, 1), dt.date(2005, 6, 1), dt.date(2005, 9, 1)
BIRTH = dt.datetime(1990, 1, 1, 8, 30)


class World:
    """Rows of the seven tables; every patient gets visits 100+ and a nephrology provider 7."""

    def __init__(self):
        self.person, self.visits, self.conditions, self.procedures, self.death = [], [], [], [], []
        self.care_sites = [(1, 0), (2, NEPHRO)]
        self.providers = [(5, 0), (7, NEPHRO)]
        self._cid = 0

    def patient(self, pid: int, birth=BIRTH, visits=(), person_row=True):
        if person_row:
            self.person.append((pid, birth))
        for vid, site, prov in visits:
            self.visits.append((vid, pid, site, prov, D1))
        return pid

    def dx(self, pid, vid, date, code=BROAD_CODE, type_id=0, provider=5):
        self._cid += 1
        self.conditions.append((self._cid, pid, vid, provider, code, type_id, date))

    def proc(self, pid, code, date, text=None):
        self.procedures.append((pid, code, date, text))

    def inputs(self, spark) -> CohortInputs:
        tables = {
            "person": spark.createDataFrame(self.person, "person_id bigint, birth_datetime timestamp_ntz"),
            "visit_occurrence": spark.createDataFrame(
                self.visits,
                "visit_occurrence_id bigint, person_id bigint, care_site_id bigint, provider_id bigint, "
                "visit_start_date date",
            ),
            "condition_occurrence": spark.createDataFrame(
                self.conditions,
                "condition_occurrence_id bigint, person_id bigint, visit_occurrence_id bigint, provider_id bigint, "
                "condition_concept_id bigint, condition_type_concept_id bigint, condition_start_date date",
            ),
            "procedure_occurrence": spark.createDataFrame(
                self.procedures,
                "person_id bigint, procedure_concept_id bigint, procedure_date date, procedure_source_value string",
            ),
            "death": spark.createDataFrame([(p,) for p in self.death], "person_id bigint"),
            "care_site": spark.createDataFrame(self.care_sites, "care_site_id bigint, specialty_concept_id bigint"),
            "provider": spark.createDataFrame(self.providers, "provider_id bigint, specialty_concept_id bigint"),
        }
        return CohortInputs.from_tables(tables)
