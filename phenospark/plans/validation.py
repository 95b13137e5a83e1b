"""Patient lists held against chart review.

A patient's review status is the verdict of their latest reviews: ``confirmed``,
``not_case`` or ``uncertain``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.functions import normalized_verdict
from phenospark.operators import cohorts
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition
from phenospark.plans.case_plan import CasePlan, age_limits
from phenospark.sources.store import ResultStore, stored
from phenospark.sources.tables import CohortInputs

DECIDED = ("confirmed", "not_case")


def review_status(reviews: DataFrame) -> DataFrame:
    """``person_id, last_review_date, status`` for every reviewed patient.

    Reviews of the last date decide.  Where they differ, and for any text but
    the known verdicts, the status is ``uncertain``.
    """
    verdict = normalized_verdict("verdict")
    read = F.when(verdict.isin(*DECIDED), verdict).otherwise(F.lit("uncertain"))
    by_date = reviews.select("person_id", "review_date", read.alias("verdict")).groupBy("person_id", "review_date").agg(
        F.min("verdict").alias("low"), F.max("verdict").alias("high")
    )
    last = by_date.groupBy("person_id").agg(F.max(F.struct("review_date", "low", "high")).alias("last"))
    status = F.when(F.col("last.low") == F.col("last.high"), F.col("last.low")).otherwise(F.lit("uncertain"))
    return last.select("person_id", F.col("last.review_date").alias("last_review_date"), status.alias("status"))


def build_validated_cohort(plan: CasePlan, reviews: DataFrame, store: ResultStore) -> DataFrame:
    """Store both patient lists with their review status, and return them.

    Stores ``reviewed_lists`` (every case and near case), ``validated_cohort``
    (the confirmed ones) and ``to_review`` (those without a clear verdict).
    Refuses to run where a result is already published.
    """
    store.begin()
    cases = stored(plan.index_dates.select("person_id", "index_date"), "index-dates")
    near = plan.near_cases(cases.select("person_id")).select("person_id", F.lit("near_case").alias("stratum"))
    listed = cases.withColumn("stratum", F.lit("case")).unionByName(near, allowMissingColumns=True)
    reviewed = listed.join(review_status(reviews), "person_id", "left").select(
        "person_id", "stratum", "index_date", "last_review_date", F.coalesce("status", F.lit("unreviewed")).alias("status")
    )
    lists = store.save("reviewed_lists", reviewed)
    store.save("validated_cohort", lists.where("status = 'confirmed'"))
    store.save("to_review", lists.where("status IN ('uncertain', 'unreviewed')"))
    store.publish()
    return lists


def definition_accuracy(
    inputs: CohortInputs,
    reviews: DataFrame,
    age_limits_years: Sequence[int],
    min_encounters: Sequence[int],
    definition: CaseDefinition = GLOMERULAR,
) -> DataFrame:
    """How stricter and looser definitions agree with review, with and without the biopsy route.

    Living patients with a decided status are counted.  Only their diagnoses
    and procedures are read into the plan, which computes all age limits in one pass.
    """
    decided = review_status(reviews).where(F.col("status").isin(*DECIDED))
    decided = cohorts.exclude_deceased(decided, inputs.death)
    decided = stored(decided.select("person_id", (F.col("status") == "confirmed").alias("confirmed")), "decided-reviews")

    def of_decided(table: DataFrame) -> DataFrame:
        return table.join(decided, "person_id", "left_semi")

    theirs = inputs.replace(
        condition_occurrence=of_decided(inputs.condition_occurrence), procedure_occurrence=of_decided(inputs.procedure_occurrence)
    )
    summary = CasePlan(theirs, definition, age_limits(age_limits_years)).summary
    found = summary.select("age_limit_years", "person_id", "max_total", "by_biopsy")
    limits = F.explode(F.array(*map(F.lit, age_limits_years))).alias("age_limit_years")
    graded = decided.select("person_id", "confirmed", limits).join(found, ["age_limit_years", "person_id"], "left")
    rules = F.array(*[F.struct(F.lit(n).alias("min_encounters"), F.lit(b).alias("biopsy_route")) for n in min_encounters for b in (True, False)])
    graded = graded.select("age_limit_years", "confirmed", "max_total", "by_biopsy", F.inline(rules))
    included = F.coalesce(F.col("max_total") >= F.col("min_encounters"), F.lit(False)) | (
        F.col("biopsy_route") & F.coalesce("by_biopsy", F.lit(False))
    )
    counts = graded.withColumn("included", included).groupBy("age_limit_years", "min_encounters", "biopsy_route").agg(
        F.expr("count_if(included AND confirmed)").alias("true_positives"),
        F.expr("count_if(included AND NOT confirmed)").alias("false_positives"),
        F.expr("count_if(NOT included AND confirmed)").alias("false_negatives"),
        F.expr("count_if(NOT included AND NOT confirmed)").alias("true_negatives"),
    )
    # Every definition has its row, also where no patient has a decided status.
    keys = ["age_limit_years", "min_encounters", "biopsy_route"]
    every = inputs.person.sparkSession.range(1).select(limits).select("age_limit_years", F.inline(rules))
    counts = every.join(counts, keys, "left").fillna(0)
    hits = F.col("true_positives")
    return counts.withColumns({
        "sensitivity": F.try_divide(hits, hits + F.col("false_negatives")),
        "ppv": F.try_divide(hits, hits + F.col("false_positives")),
    })
