"""Chart review: sampling candidates, measuring precision, learning from verdicts.

Chart review is the manual check that decides whether a listed patient truly
has the disease.  Verdicts are read trimmed and lower-cased: ``confirmed``,
``not_case`` or ``uncertain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.functions import normalized_verdict
from phenospark.plans.case_plan import CasePlan
from phenospark.queries.reports import _nephrology_visit_counts
from phenospark.sources.store import stored
from phenospark.sources.tables import load_inputs, read_table

# Patients drawn per stratum by the review sample.
SAMPLE_SIZE = 50


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``person_id, review_date, verdict`` of the current and the earlier reviews."""
    new, old = (read_table(spark, data_dir, name).select("person_id", "review_date", "verdict") for name in ("chart_review", "earlier_review"))
    return new.unionByName(old)


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """``person_id, verdict``: the verdict of each patient's latest review date.

    Reviews on that date that disagree give ``uncertain``.
    """
    r = reviews.select("person_id", "review_date", normalized_verdict("verdict").alias("verdict"))
    latest = r.groupBy("person_id").agg(F.max("review_date").alias("review_date"))
    return (
        r.join(latest, ["person_id", "review_date"], "left_semi")
        .groupBy("person_id")
        .agg(F.min("verdict").alias("lo"), F.max("verdict").alias("hi"))
        .select("person_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.lit("uncertain")).alias("verdict"))
    )


def _groups(inputs) -> DataFrame:
    plan = CasePlan(inputs)
    return plan.case_cohort.select("person_id", F.lit("case").alias("grp")).unionByName(
        plan.near_cases().select("person_id", F.lit("near_case").alias("grp"))
    )


def chart_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often review confirms cases and near cases (positive predictive value)."""
    inputs = load_inputs(spark, data_dir)
    verdicts = latest_verdicts(read_table(spark, data_dir, "chart_review"))
    graded = verdicts.join(_groups(inputs), "person_id", "left").withColumn(
        "grp", F.coalesce(F.col("grp"), F.lit("other"))
    )
    out = graded.groupBy("grp").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviewed"),
        F.count_if(F.col("verdict") == "confirmed").cast("bigint").alias("confirmed"),
        F.count_if(F.col("verdict") == "not_case").cast("bigint").alias("not_case"),
        F.count_if(F.col("verdict") == "uncertain").cast("bigint").alias("uncertain"),
    )
    decided = F.col("confirmed") + F.col("not_case")
    return out.withColumn("ppv", F.when(decided > 0, F.col("confirmed") / decided))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between reviewers on patients reviewed more than once."""
    reviews = read_table(spark, data_dir, "chart_review").select("person_id", normalized_verdict("verdict").alias("v"))
    per_patient = reviews.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).where(F.col("n") >= 2)
    return per_patient.agg(
        F.count(F.lit(1)).cast("bigint").alias("multi_reviewed"),
        F.count_if(F.col("lo").eqNullSafe(F.col("hi"))).cast("bigint").alias("agreeing"),
    ).withColumn(
        "agreement", F.when(F.col("multi_reviewed") > 0, F.col("agreeing") / F.col("multi_reviewed"))
    )


def chart_review_sample(spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int | None = None) -> DataFrame:
    """A uniform random sample of unreviewed cases and near cases, up to ``size`` per stratum.

    Each patient gets a random sort key; the ``size`` smallest keys per
    stratum are kept with a per-partition top-k, so no stratum is gathered
    into one task.
    """
    inputs = load_inputs(spark, data_dir)
    reviewed = read_table(spark, data_dir, "chart_review").select("person_id")
    pool = _groups(inputs).join(reviewed, "person_id", "left_anti").withColumnRenamed("grp", "stratum")
    keyed = pool.withColumn("_key", F.rand(seed) if seed is not None else F.rand())
    parts = [
        keyed.where(F.col("stratum") == s).orderBy("_key").limit(size).select("person_id", "stratum")
        for s in ("case", "near_case")
    ]
    return parts[0].unionByName(parts[1])


FEATURES = (
    "biglist_npl", "biglist_pl", "an_npl", "an_pl", "gs_npl", "gs_pl",
    "has_biopsy", "has_transplant", "nephrology_visits", "is_case", "is_near_case",
)


def candidate_features(inputs) -> DataFrame:
    """Per-patient features of every case, near case or patient with kidney evidence."""
    plan = CasePlan(inputs)
    s = plan.summary
    groups = _groups(inputs)
    neph = _nephrology_visit_counts(inputs).select("person_id", "nephrology_visits")
    people = s.select("person_id").unionByName(groups.select("person_id")).distinct()
    feats = (
        people.join(s, "person_id", "left")
        .join(neph, "person_id", "left")
        .join(groups, "person_id", "left")
        .select(
            "person_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
              for c in ("biglist_npl", "biglist_pl", "an_npl", "an_pl", "gs_npl", "gs_pl", "nephrology_visits")],
            F.col("biopsy_date").isNotNull().cast("double").alias("has_biopsy"),
            F.col("transplant_date").isNotNull().cast("double").alias("has_transplant"),
            (F.col("grp") == "case").cast("double").alias("is_case"),
            (F.col("grp") == "near_case").cast("double").alias("is_near_case"),
            "grp",
        )
        .fillna(0.0, subset=["has_biopsy", "has_transplant", "is_case", "is_near_case"])
    )
    return feats


def review_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates by the learned probability that review confirms them.

    A logistic regression is fit on patients reviewed now or in an earlier study (confirmed = 1,
    not_case = 0; uncertain verdicts are left out) using the encounter counts,
    biopsy and transplant marks, nephrology visits and list membership, and
    then applied to every unreviewed case and near case.  Output:
    ``person_id, grp, reviewed, score`` with ``score`` in [0, 1].
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    inputs = load_inputs(spark, data_dir)
    # Training and scoring both read the features; storing them runs the cohort plan once for both.
    feats = stored(candidate_features(inputs), "review-features")
    verdicts = latest_verdicts(read_reviews(spark, data_dir))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # The optimiser makes one pass per iteration; storing the training rows keeps
    # each pass from replaying the verdict join, and survives the loss of an executor.
    labelled = assembler.transform(stored(
        feats.join(verdicts.where(F.col("verdict").isin("confirmed", "not_case")), "person_id").withColumn(
            "label", (F.col("verdict") == "confirmed").cast("double")
        ),
        "review-labels",
    ))
    model = LogisticRegression(maxIter=20, regParam=0.01).fit(labelled)
    candidates = feats.where(F.col("grp").isNotNull()).join(
        verdicts.select("person_id", F.lit(True).alias("reviewed")), "person_id", "left"
    ).withColumn("reviewed", F.coalesce(F.col("reviewed"), F.lit(False)))
    scored = model.transform(assembler.transform(candidates))
    prob = F.element_at(vector_to_array("probability"), 2)
    return scored.select("person_id", "grp", "reviewed", prob.alias("score"))
