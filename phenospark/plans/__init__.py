"""Whole definitions and jobs composed from the operators."""

from phenospark.plans.case_plan import CasePlan, Scenarios, age_limits

__all__ = ["CasePlan", "Scenarios", "age_limits"]
