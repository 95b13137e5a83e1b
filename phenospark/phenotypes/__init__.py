"""Case definitions built on the cohort operators."""

from phenospark.phenotypes.glomerular import GLOMERULAR, CaseDefinition

__all__ = ["GLOMERULAR", "CaseDefinition"]
