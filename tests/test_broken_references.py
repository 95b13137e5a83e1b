"""References between tables, counted over a few rows made up for the test."""

from phenospark.queries.quality import referential_integrity_report

TABLES = {
    "person": ("person_id long", [(1,), (2,)]),
    "visit_occurrence": (
        "visit_occurrence_id long, person_id long, provider_id long, care_site_id long",
        [(10, 1, 5, 7), (11, 2, 6, None), (12, 9, None, 8)],
    ),
    "condition_occurrence": (
        "person_id long, visit_occurrence_id long, provider_id long",
        [(1, 10, 5), (1, 10, 5), (1, 11, None), (3, 99, 6), (2, None, 5)],
    ),
    "procedure_occurrence": ("person_id long, visit_occurrence_id long", [(1, 10), (4, 98), (4, 97)]),
    "death": ("person_id long", [(2,), (5,)]),
    "provider": ("provider_id long", [(5,)]),
    "care_site": ("care_site_id long", [(7,)]),
}


def test_broken_references_are_counted(spark, scratch_dir):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {r.reference: (r.checked_rows, r.broken_rows) for r in referential_integrity_report(spark, scratch_dir).collect()}
    assert found == {
        "condition_occurrence.person_id": (5, 1),
        "visit_occurrence.person_id": (3, 1),
        "procedure_occurrence.person_id": (3, 2),
        "death.person_id": (2, 1),
        "condition_occurrence.visit_occurrence_id": (4, 1),
        "procedure_occurrence.visit_occurrence_id": (3, 2),
        "condition_occurrence.provider_id": (4, 1),
        "visit_occurrence.provider_id": (2, 1),
        "visit_occurrence.care_site_id": (2, 1),
        "condition_occurrence.visit_person": (3, 1),
    }
