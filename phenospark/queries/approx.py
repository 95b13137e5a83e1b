"""Approximate counts for dashboards over very large tables.

Distinct patients are estimated with HyperLogLog sketches
(``hll_sketch_agg``): each task builds a fixed-size sketch per group and only
the sketches are shuffled, so the cost does not grow with the number of
distinct patients.  With ``lgConfigK = 14`` the relative standard error is
about 0.8%, and small groups are counted exactly (the sketch keeps the
individual hashes until it fills).  The sketches are mergeable, so stored
sketches of partitions or sites can be combined later without rescanning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.functions import in_codes
from phenospark.operators import evidence
from phenospark.phenotypes.glomerular import GLOMERULAR
from phenospark.queries.codes import _age_at_first_diagnosis
from phenospark.sources.tables import load_inputs, read_table

# log2 of the number of HyperLogLog registers.
HLL_LG_K = 14
# Quantiles reported for age at first diagnosis, and the sketch accuracy
# (relative rank error is about 1 / accuracy).
AGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K)).cast("double")


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per kidney diagnosis code present in the data."""
    conditions = read_table(spark, data_dir, "condition_occurrence")
    return (
        conditions.where(in_codes("condition_concept_id", GLOMERULAR.any_dx))
        .groupBy(F.col("condition_concept_id").alias("concept_id"))
        .agg(approx_distinct("person_id").alias("approx_patients"))
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of age in days at first kidney diagnosis."""
    ages = _age_at_first_diagnosis(load_inputs(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in AGE_QUANTILES])
    values = ages.agg(F.percentile_approx("age_days", list(AGE_QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("age_days"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.age_days").cast("bigint").alias("age_days")
    )


def approx_nephrology_patients_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per nephrology clinic with visits."""
    inputs = load_inputs(spark, data_dir)
    sites = evidence.nephrology_ids(inputs.care_site, "care_site_id")
    return (
        inputs.visit_occurrence.select("care_site_id", "person_id")
        .join(sites, "care_site_id", "left_semi")
        .groupBy("care_site_id")
        .agg(approx_distinct("person_id").alias("approx_patients"))
    )
