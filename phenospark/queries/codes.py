"""Code-list and diagnosis-code audits.

The diagnosis code list ships the source (SNOMED) code, a name and
nephrotic/nephritis subtype flags for most of the definition's codes.  No
cohort rule takes code membership from it; these queries attach it to
diagnoses and show where it and the data fall short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.functions import in_codes, mentions
from phenospark.functions.codes import tier_of
from phenospark.operators import evidence
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition
from phenospark.plans.case_plan import CasePlan
from phenospark.sources.tables import load_inputs, read_table

CODESET_ATTRIBUTES = ("snomed_concept", "concept_name", "nephrotic_syndrome", "nephritis")


def definition_codes(spark: SparkSession, definition: CaseDefinition = GLOMERULAR) -> DataFrame:
    """``concept_id, tier`` for every diagnosis code of the definition."""
    rows = [(c, "broad") for c in definition.broad] + [(c, "acute") for c in definition.acute]
    rows += [(c, "gs") for c in definition.gs]
    return spark.createDataFrame(rows, "concept_id bigint, tier string")


def attach_code_attributes(diagnoses: DataFrame, codeset: DataFrame) -> DataFrame:
    """Every diagnosis row plus the code list's attributes of its concept (NULL when unlisted).

    The code list is a small dimension table; the planner broadcasts it when
    it is under the broadcast threshold, so the diagnosis table is not shuffled.
    """
    attrs = codeset.select(F.col("omop_concept_id").alias("_code"), *CODESET_ATTRIBUTES)
    return diagnoses.join(attrs, diagnoses["condition_concept_id"] == F.col("_code"), "left").drop("_code")


def classify_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All diagnosis rows with the code list's source code, name and subtype flags."""
    conditions = read_table(spark, data_dir, "condition_occurrence")
    return attach_code_attributes(conditions, read_table(spark, data_dir, "condition_codeset"))


def codeset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the definition's diagnosis codes the code list covers."""
    codeset = read_table(spark, data_dir, "condition_codeset")
    attrs = codeset.select(
        F.col("omop_concept_id").alias("concept_id"), "concept_name", "nephrotic_syndrome", "nephritis",
        F.lit(True).alias("listed"),
    )
    return definition_codes(spark).join(attrs, "concept_id", "left").select(
        "concept_id", "tier", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "concept_name", "nephrotic_syndrome", "nephritis",
    )


def diagnosis_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, patients and under-age patients per diagnosis code of the definition."""
    inputs = load_inputs(spark, data_dir)
    dx = evidence.kidney_diagnoses(inputs.condition_occurrence).join(
        evidence.births(inputs.person), "person_id", "left"
    )
    young = F.datediff("condition_start_date", "birth_date") <= GLOMERULAR.max_age_days
    per_code = dx.groupBy(F.col("condition_concept_id").alias("concept_id")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("person_id").alias("patients"),
        F.count_distinct(F.when(young, F.col("person_id"))).alias("young_patients"),
    )
    return definition_codes(spark).join(per_code, "concept_id", "left").select(
        "concept_id", "tier",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "patients", "young_patients")],
    )


def problem_list_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How kidney diagnosis rows split over problem-list type codes, per tier."""
    conditions = read_table(spark, data_dir, "condition_occurrence")
    dx = conditions.where(in_codes("condition_concept_id", GLOMERULAR.any_dx))
    t = "condition_type_concept_id"
    type_class = (
        F.when(F.col(t).isNull(), F.lit("null"))
        .when(in_codes(t, GLOMERULAR.problem_list_type), F.lit("pl"))
        .when(in_codes(t, GLOMERULAR.alternate_problem_list_types), F.lit("alt"))
        .otherwise(F.lit("other"))
    )
    return (
        dx.select(tier_of("condition_concept_id", GLOMERULAR).alias("tier"), type_class.alias("type_class"), "person_id")
        .groupBy("tier", "type_class")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
             F.count_distinct("person_id").cast("bigint").alias("patients"))
    )


def biopsy_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text descriptions of the ambiguous biopsy code and whether each counts."""
    procs = read_table(spark, data_dir, "procedure_occurrence").where(
        F.col("procedure_concept_id") == GLOMERULAR.biopsy_if_text
    )
    return procs.groupBy("procedure_source_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("person_id").cast("bigint").alias("patients"),
    ).withColumn(
        "counts_as_biopsy", F.coalesce(mentions("procedure_source_value", GLOMERULAR.biopsy_text), F.lit(False))
    )


def age_at_first_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in days at each patient's first kidney diagnosis (any age, type or visit)."""
    inputs = load_inputs(spark, data_dir)
    return _age_at_first_diagnosis(inputs)


def _age_at_first_diagnosis(inputs) -> DataFrame:
    first = (
        evidence.kidney_diagnoses(inputs.condition_occurrence)
        .groupBy("person_id")
        .agg(F.min("condition_start_date").alias("first_dx_date"))
    )
    return first.join(evidence.births(inputs.person), "person_id").select(
        "person_id", "birth_date", "first_dx_date",
        F.datediff("first_dx_date", "birth_date").cast("bigint").alias("age_days"),
    )


def case_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case as nephrotic, nephritis, both or unclassified, from the code list flags."""
    inputs = load_inputs(spark, data_dir)
    return subtypes(inputs.condition_occurrence, CasePlan(inputs).case_cohort, read_table(spark, data_dir, "condition_codeset"))


def subtypes(diagnoses: DataFrame, cases: DataFrame, codeset: DataFrame) -> DataFrame:
    """``person_id, nephrotic, nephritis, subtype`` for each of ``cases``."""
    dx = evidence.kidney_diagnoses(diagnoses).join(cases, "person_id", "left_semi")
    flagged = attach_code_attributes(dx, codeset)
    per_case = flagged.groupBy("person_id").agg(
        F.coalesce(F.max(F.col("nephrotic_syndrome") == 1), F.lit(False)).alias("nephrotic"),
        F.coalesce(F.max(F.col("nephritis") == 1), F.lit(False)).alias("nephritis"),
    )
    out = cases.join(per_case, "person_id", "left").select(
        "person_id",
        F.coalesce(F.col("nephrotic"), F.lit(False)).alias("nephrotic"),
        F.coalesce(F.col("nephritis"), F.lit(False)).alias("nephritis"),
    )
    subtype = (
        F.when(F.col("nephrotic") & F.col("nephritis"), F.lit("both"))
        .when(F.col("nephrotic"), F.lit("nephrotic"))
        .when(F.col("nephritis"), F.lit("nephritis"))
        .otherwise(F.lit("unclassified"))
    )
    return out.withColumn("subtype", subtype)


def dropped_for_missing_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with kidney diagnoses whom every age test drops: no person row, or no birth."""
    inputs = load_inputs(spark, data_dir)
    people = inputs.person.select("person_id", F.col("birth_datetime").isNull().alias("no_birth"),
                                  F.lit(True).alias("known"))
    dx = evidence.kidney_diagnoses(inputs.condition_occurrence).join(people, "person_id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("no_person")).when(F.col("no_birth"), F.lit("no_birth"))
    return (
        dx.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("person_id", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("dx_rows"))
    )
