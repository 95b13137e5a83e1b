"""The case and near-case definitions as one lazy Spark plan.

``CasePlan`` builds every intermediate result of the case definition from
the seven input tables.  Each attribute is a lazy DataFrame; nothing runs
until the caller acts on one.

The plan reads each input once.  Kidney diagnoses flow through one stream
(see ``operators.stream``) and two window passes (``operators.encounters``);
kidney procedures are reduced to their first dates; both meet in a single
per-patient aggregate, the *summary*, from which every count, the
single-date gate, the biopsy timeline and both inclusion routes are read.

A plan may carry *scenarios*: variants of the definition that differ only in
a cutoff date or an age limit.  Rows are copied into the variants they
belong to and the variant becomes part of the patient key, so all variants
are computed by the same joins, windows and aggregate in one pass instead of
one plan per variant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenospark.operators import cohorts, encounters, evidence, onset, procedures, stream
from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition, max_age_days
from phenospark.sources.tables import CohortInputs


@dataclass(frozen=True)
class Scenarios:
    """Variants of a definition, keyed by ``column``.

    ``cutoff_of(value)`` gives the last event date (``YYYY-MM-DD``) a variant
    sees, for diagnoses and procedures alike; ``age_limit_of(value)`` gives the
    age limit in years that replaces the definition's in every age test.
    """

    column: str
    values: tuple
    cutoff_of: Callable[[object], str] | None = None
    age_limit_of: Callable[[object], float] | None = None

    def expand(self, df: DataFrame, date_col: str) -> DataFrame:
        """Copy each row once per variant whose cutoff it meets, adding ``column``."""
        choices = []
        for value in self.values:
            cond = F.lit(True)
            if self.cutoff_of is not None:
                cond = F.col(date_col) <= F.lit(self.cutoff_of(value)).cast("date")
            choices.append(F.when(cond, F.lit(value)))
        picked = F.filter(F.array(*choices), lambda v: v.isNotNull())
        return df.withColumn(self.column, F.explode(picked))

    def max_age_days(self, default: int) -> Column:
        """The age bound of each row's variant."""
        if self.age_limit_of is None:
            return F.lit(default)
        expr = None
        for value in self.values:
            bound = F.lit(max_age_days(self.age_limit_of(value)))
            cond = F.col(self.column) == F.lit(value)
            expr = F.when(cond, bound) if expr is None else expr.when(cond, bound)
        return expr


def as_of_date(cutoff: str) -> Scenarios:
    """A single variant seeing events up to ``cutoff`` (``YYYY-MM-DD``)."""
    return Scenarios("as_of_date", (cutoff,), cutoff_of=lambda d: d)


def age_limits(limits: Sequence[int]) -> Scenarios:
    """One variant per age limit in years."""
    return Scenarios("age_limit_years", tuple(limits), age_limit_of=lambda years: years)


class CasePlan:
    """Every intermediate result of the case definition over ``inputs``."""

    def __init__(
        self,
        inputs: CohortInputs,
        definition: CaseDefinition = GLOMERULAR,
        scenarios: Scenarios | None = None,
    ):
        self.inputs = inputs
        self.definition = definition
        self.scenarios = scenarios
        self.keys: tuple[str, ...] = ("person_id",) if scenarios is None else (scenarios.column, "person_id")

    # -- rows in scope ------------------------------------------------------
    def _scoped(self, df: DataFrame, date_col: str) -> tuple[DataFrame, Column]:
        """Rows placed in their variants, and the age test of each row in its variant."""
        bound = F.lit(self.definition.max_age_days)
        if self.scenarios is not None:
            df = self.scenarios.expand(df, date_col)
            bound = self.scenarios.max_age_days(self.definition.max_age_days)
        return df, F.coalesce(F.col("age_days") <= bound, F.lit(False))

    # -- diagnoses ----------------------------------------------------------
    @cached_property
    def kidney_stream(self) -> DataFrame:
        i = self.inputs
        rows = stream.kidney_rows(i.condition_occurrence, i.person, self.definition)
        scoped, young = self._scoped(rows, "condition_start_date")
        return stream.kidney_stream(scoped, young, i.visit_occurrence, i.care_site, i.provider, self.keys,
                                    self.definition)

    @cached_property
    def marked(self) -> DataFrame:
        """Stream rows with their survival marks and count carriers."""
        return encounters.mark_survival(self.kidney_stream, self.keys)

    # -- procedures ---------------------------------------------------------
    @cached_property
    def procedure_rows(self) -> DataFrame:
        i = self.inputs
        kp = stream.aged(procedures.kidney_procedures(i.procedure_occurrence, self.definition), i.person,
                         "procedure_date")
        scoped, young = self._scoped(kp, "procedure_date")
        return scoped.where(young)

    # -- the per-patient summary ---------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        """One row per patient (and variant) with any kidney diagnosis or procedure."""
        none_date = F.lit(None).cast("date")
        dx = self.marked.select(
            *self.keys,
            *encounters.count_contributions(),
            F.when(F.col("tier") == "broad", F.col("condition_start_date")).alias("broad_date"),
            F.col("condition_start_date").alias("dx_date"),
            F.expr("date_rep AND condition_start_date IS NOT NULL").cast("int").alias("new_dx_date"),
            F.lit(True).alias("has_dx"),
            none_date.alias("bx_date"),
            none_date.alias("tx_date"),
        )
        px = self.procedure_rows.select(
            *self.keys,
            *encounters.empty_contributions(),
            none_date.alias("broad_date"),
            none_date.alias("dx_date"),
            F.lit(0).alias("new_dx_date"),
            F.lit(False).alias("has_dx"),
            F.when(F.col("is_biopsy"), F.col("procedure_date")).alias("bx_date"),
            F.when(F.col("is_transplant"), F.col("procedure_date")).alias("tx_date"),
        )
        agg = dx.unionByName(px).groupBy(*self.keys).agg(
            *encounters.count_aggregates(),
            F.min("broad_date").alias("first_broad_date"),
            F.max("broad_date").alias("last_broad_date"),
            F.min("dx_date").alias("first_dx_date"),
            F.max("dx_date").alias("last_dx_date"),
            F.sum("new_dx_date").alias("dx_dates"),
            F.max("has_dx").alias("has_dx"),
            F.min("bx_date").alias("first_biopsy_date"),
            F.min("tx_date").alias("transplant_date"),
        )
        gate = F.expr("first_broad_date IS NOT NULL AND first_broad_date = last_broad_date")
        d = self.definition
        wide = encounters.finish_counts(agg.withColumn("single_date", gate), "single_date")
        biopsy = F.when(F.col("has_dx"), F.col("first_biopsy_date"))
        by_biopsy = biopsy.isNotNull() & (F.col("transplant_date").isNull() | (biopsy < F.col("transplant_date")))
        return wide.withColumns({
            "biopsy_date": biopsy,
            "by_encounters": encounters.meets_count_threshold(d.case_threshold, d.merge_tier_rows),
            "by_biopsy": by_biopsy,
            "max_total": encounters.max_combined_total(d.merge_tier_rows),
        }).withColumn("qualified", F.col("by_encounters") | F.col("by_biopsy"))

    # -- results ------------------------------------------------------------
    @cached_property
    def single_date_gate(self) -> DataFrame:
        return self.summary.where(F.col("single_date")).select(*self.keys, F.lit(1).cast("bigint").alias("cnt"))

    @cached_property
    def survival(self) -> DataFrame:
        """Distinct evidence rows with ``counted``; glomerulosclerosis rows only past the gate."""
        ev = self.marked.where(F.col("problem_list_flag").isNotNull())
        gated = ev.join(self.summary.select(*self.keys, "single_date"), list(self.keys), "left")
        kept = gated.where((F.col("tier") != "gs") | F.col("single_date"))
        return kept.select(
            *self.keys, "tier", "visit_occurrence_id", "condition_start_date", "problem_list_flag", "counted"
        ).distinct()

    @cached_property
    def evidence_timeline(self) -> DataFrame:
        return self.survival.drop("counted").distinct()

    def tier_evidence(self, tier: str) -> DataFrame:
        return self.evidence_timeline.where(F.col("tier") == tier).select(
            *self.keys, *evidence.EVIDENCE_COLUMNS[1:]
        )

    def counts(self, tier: str) -> DataFrame:
        return encounters.counts_of_tier(self.summary, tier, self.keys)

    @cached_property
    def combined_counts(self) -> DataFrame:
        return encounters.combined_counts(self.summary, self.keys, self.definition.merge_tier_rows)

    @cached_property
    def first_procedures(self) -> DataFrame:
        """First biopsy and transplant per patient, read from the procedures alone."""
        return procedures.first_procedures(self.procedure_rows, self.keys)

    @cached_property
    def biopsy_timeline(self) -> DataFrame:
        listed = evidence.kidney_diagnoses(self.inputs.condition_occurrence, self.definition)
        if self.scenarios is not None:
            listed = self.scenarios.expand(listed, "condition_start_date")
        diagnosed = procedures.diagnosed_patients(listed, self.keys)
        return procedures.biopsy_timeline_from(self.first_procedures, diagnosed, self.keys)

    @cached_property
    def first_biopsy(self) -> DataFrame:
        return self.biopsy_timeline.select(*self.keys, "biopsy_date")

    @cached_property
    def first_transplant(self) -> DataFrame:
        return self.first_procedures.where(F.col("transplant_date").isNotNull()).select(*self.keys, "transplant_date")

    @cached_property
    def qualified(self) -> DataFrame:
        return self.summary.where(F.col("qualified")).select(*self.keys)

    @cached_property
    def case_cohort(self) -> DataFrame:
        return cohorts.exclude_deceased(self.qualified, self.inputs.death)

    @cached_property
    def encounter_status(self) -> DataFrame:
        d = self.definition
        return onset.encounter_status(self.marked, d.case_threshold, d.merge_tier_rows, self.keys)

    @cached_property
    def index_dates(self) -> DataFrame:
        """The date on which each case first met the definition, and by which route."""
        return onset.onset(self.summary, self.encounter_status, self.case_cohort, self.keys)

    @cached_property
    def membership(self) -> DataFrame:
        """From which dates on each living patient was, or was not, on the case list as of that date."""
        changes = onset.membership(self.summary, self.encounter_status, self.keys)
        return cohorts.exclude_deceased(changes, self.inputs.death)

    def near_cases(self, cases: DataFrame | None = None) -> DataFrame:
        if self.scenarios is not None:
            raise ValueError("near cases are defined for the plain definition only")
        i = self.inputs
        # The plan's own cases never have a NULL id: every route starts from an inner join on person.
        return cohorts.near_cases(
            i.visit_occurrence, i.care_site, i.provider, self.case_cohort if cases is None else cases,
            self.definition, cases_may_hold_null=cases is not None,
        )
