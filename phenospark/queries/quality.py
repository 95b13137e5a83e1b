"""Input checks: schemas, NULLs, repeats and broken references.

These show what the cohort rules will silently drop or double-count before a
job is trusted.  Each table is scanned once per report; all counts of a table
come from a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.sources.store import read_if_present
from phenospark.sources.tables import CLINICAL_TABLES, read_table, read_tables, schema_findings, table_path

# The tables profiled by the NULL and repeat reports.
PROFILED_TABLES = CLINICAL_TABLES + ("condition_codeset", "chart_review")


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each required input column: expected type, present, and whether its type converts.

    The columns of a table that does not exist are listed as absent.
    """
    found = {name: read_if_present(spark, table_path(data_dir, name)) for name in CLINICAL_TABLES}
    rows = schema_findings(found)
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, present boolean, type_ok boolean"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts for every column of every profiled table."""
    parts = []
    for name in PROFILED_TABLES:
        df = read_table(spark, data_dir, name)
        cols = [c.lower() for c in df.columns]
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
        )
        pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(cols))
        parts.append(
            counts.selectExpr(
                f"'{name}' AS table_name", "_rows AS row_count",
                f"stack({len(cols)}, {pairs}) AS (column_name, null_count)",
            ).select("table_name", "column_name", F.col("row_count").cast("bigint"),
                     F.col("null_count").cast("bigint"))
        )
    return _union(parts)


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and repeated first-column values per profiled table."""
    parts = []
    for name in PROFILED_TABLES:
        df = read_table(spark, data_dir, name)
        key = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).select(
            F.struct(
                F.count(F.lit(1)).alias("key_values"), F.count_if(F.col("n") > 1).alias("repeated_keys")
            )
        ).scalar()
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                keys.getField("key_values").cast("bigint").alias("key_values"),
                keys.getField("repeated_keys").cast("bigint").alias("repeated_keys"),
            )
        )
    return _union(parts)


# (reference name, child table, child column, parent table, parent column)
REFERENCES = (
    ("condition_occurrence.person_id", "condition_occurrence", "person_id", "person", "person_id"),
    ("visit_occurrence.person_id", "visit_occurrence", "person_id", "person", "person_id"),
    ("procedure_occurrence.person_id", "procedure_occurrence", "person_id", "person", "person_id"),
    ("death.person_id", "death", "person_id", "person", "person_id"),
    ("condition_occurrence.visit_occurrence_id", "condition_occurrence", "visit_occurrence_id",
     "visit_occurrence", "visit_occurrence_id"),
    ("procedure_occurrence.visit_occurrence_id", "procedure_occurrence", "visit_occurrence_id",
     "visit_occurrence", "visit_occurrence_id"),
    ("condition_occurrence.provider_id", "condition_occurrence", "provider_id", "provider", "provider_id"),
    ("visit_occurrence.provider_id", "visit_occurrence", "provider_id", "provider", "provider_id"),
    ("visit_occurrence.care_site_id", "visit_occurrence", "care_site_id", "care_site", "care_site_id"),
)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between the clinical tables that point nowhere or to another patient."""
    tables = read_tables(spark, data_dir, CLINICAL_TABLES)
    parts = []
    for ref, child, ccol, parent, pcol in REFERENCES:
        values = tables[child].select(F.col(ccol).alias("v")).where(F.col("v").isNotNull())
        parents = tables[parent].select(F.col(pcol).alias("v"), F.lit(True).alias("found")).distinct()
        parts.append(
            values.join(parents, "v", "left").agg(
                F.count(F.lit(1)).cast("bigint").alias("checked_rows"),
                F.count_if(F.col("found").isNull()).cast("bigint").alias("broken_rows"),
            ).select(F.lit(ref).alias("reference"), "checked_rows", "broken_rows")
        )
    cond = tables["condition_occurrence"].select("visit_occurrence_id", F.col("person_id").alias("dx_person"))
    visits = tables["visit_occurrence"].select("visit_occurrence_id", F.col("person_id").alias("visit_person"))
    parts.append(
        cond.join(visits, "visit_occurrence_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("checked_rows"),
            F.count_if(~F.col("dx_person").eqNullSafe(F.col("visit_person"))).cast("bigint").alias("broken_rows"),
        ).select(F.lit("condition_occurrence.visit_person").alias("reference"), "checked_rows", "broken_rows")
    )
    return _union(parts)


def death_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with more than one death record, before the death exclusion is trusted."""
    death = read_table(spark, data_dir, "death")
    person = read_table(spark, data_dir, "person").select("person_id", F.lit(True).alias("in_person")).distinct()
    multi = death.groupBy("person_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("death_rows"),
        F.count_distinct("death_date").cast("bigint").alias("distinct_dates"),
    ).where(F.col("death_rows") > 1)
    return multi.join(person, "person_id", "left").withColumn(
        "in_person", F.coalesce(F.col("in_person"), F.lit(False))
    )
