"""How often the disease begins, and who the patients are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenospark.functions import birth_date
from phenospark.phenotypes.glomerular import DAYS_PER_YEAR
from phenospark.plans.case_plan import CasePlan

AGE_GROUP_YEARS = 5
PER_PATIENT_YEARS = 100_000


def age_group(event_date: Column, born: Column) -> Column:
    """Age in whole years, rounded down to a multiple of five."""
    years = F.floor(F.datediff(event_date, born) / DAYS_PER_YEAR)
    return (F.floor(years / AGE_GROUP_YEARS) * AGE_GROUP_YEARS).cast("int")


def days_at_risk(plan: CasePlan) -> DataFrame:
    """``person_id, gender_concept_id, born, index_date, first_day, last_day`` of every patient with a day at risk.

    Living patients are at risk from their first to their last visit, while
    under the age limit and, for cases, up to their index date.
    """
    i = plan.inputs
    seen = i.visit_occurrence.groupBy("person_id").agg(F.min("visit_start_date").alias("first_visit"), F.max("visit_start_date").alias("last_visit"))
    people = i.person.select("person_id", "gender_concept_id", birth_date("birth_datetime").alias("born")).where("born is not null")
    people = people.join(i.death.select("person_id"), "person_id", "left_anti").join(seen, "person_id")
    people = people.join(plan.index_dates.select("person_id", "index_date"), "person_id", "left")
    last_young = F.date_add("born", plan.definition.max_age_days)
    return people.select(
        "person_id", "gender_concept_id", "born", "index_date",
        F.greatest("first_visit", "born").alias("first_day"),
        # A patient who is no case has no index date, which least() leaves out.
        F.least("last_visit", last_young, "index_date").alias("last_day"),
    ).where("first_day <= last_day")


def incidence(plan: CasePlan) -> DataFrame:
    """New cases per 100,000 patient-years by calendar year, age group and sex.

    Each patient's time at risk is cut at new years and at the birthdays that
    begin an age group, so it becomes a few spans and never single days.
    """
    years = F.explode(F.sequence(F.year("first_day"), F.year("last_day"))).alias("calendar_year")
    in_year = days_at_risk(plan).select("*", years).select(
        "gender_concept_id", "born", "index_date", "calendar_year",
        F.greatest("first_day", F.make_date("calendar_year", F.lit(1), F.lit(1))).alias("first_day"),
        F.least("last_day", F.make_date("calendar_year", F.lit(12), F.lit(31))).alias("last_day"),
    )
    first_group, last_group = (age_group(F.col(day), F.col("born")) for day in ("first_day", "last_day"))
    spans = in_year.select("*", F.explode(F.sequence(first_group, last_group, F.lit(AGE_GROUP_YEARS))).alias("age_group"))
    # The first day on which a patient has reached an age.
    begins = F.expr(f"date_add(born, CAST(ceil(age_group * {DAYS_PER_YEAR}) AS INT))")
    ends = F.expr(f"date_add(born, CAST(ceil((age_group + {AGE_GROUP_YEARS}) * {DAYS_PER_YEAR}) AS INT) - 1)")
    spans = spans.withColumns({"first_day": F.greatest("first_day", begins), "last_day": F.least("last_day", ends)})
    groups = spans.groupBy("calendar_year", "age_group", "gender_concept_id").agg(
        F.count_if(F.col("index_date").between(F.col("first_day"), F.col("last_day"))).alias("new_cases"),
        F.sum(F.datediff("last_day", "first_day") + 1).alias("patient_days"),
    )
    days = int(DAYS_PER_YEAR * PER_PATIENT_YEARS)
    return groups.withColumn("rate", F.col("new_cases") * days / F.col("patient_days"))


def characteristics(plan: CasePlan, cases: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Number and share of patients with each trait, among cases, near cases and all others.

    ``cases`` are the plan's index dates, stored, and ``subtypes`` has
    ``person_id, subtype`` of them.  All traits are counted from one row for each patient.
    """
    near = plan.near_cases(cases.select("person_id")).select("person_id", F.lit(True).alias("near"))
    people = plan.inputs.person.join(cases, "person_id", "left").join(subtypes.select("person_id", "subtype"), "person_id", "left")
    people = people.join(near, "person_id", "left")
    group = F.when(F.col("route").isNotNull(), F.lit("case")).when(F.col("near"), F.lit("near_case")).otherwise(F.lit("other"))
    traits = {
        "gender": F.col("gender_concept_id"),
        "race": F.col("race_concept_id"),
        "ethnicity": F.col("ethnicity_concept_id"),
        "subtype": F.col("subtype"),
        "route": F.col("route"),
        "index_age": age_group(F.col("index_date"), birth_date("birth_datetime")),
    }
    told = F.array(*[F.struct(F.lit(name).alias("characteristic"), value.cast("string").alias("value")) for name, value in traits.items()])
    counts = people.select(group.alias("grp"), F.inline(told)).where("value is not null")
    counts = counts.groupBy("grp", "characteristic", "value").agg(F.count(F.lit(1)).alias("patients"))
    sizes = people.groupBy(group.alias("grp")).agg(F.count(F.lit(1)).alias("size"))
    return counts.join(F.broadcast(sizes), "grp").select("grp", "characteristic", "value", "patients", (F.col("patients") / F.col("size")).alias("share"))
