"""DataFrame operators of rule-based cohort selection."""
