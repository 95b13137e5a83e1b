"""Rule-based patient cohort selection on Spark.

Operators select coded diagnoses by age, specialty and comorbidity, count
encounters across overlapping tiers of evidence, order procedures in time and
apply inclusion and exclusion rules.  The first definition built on them
identifies cases of pediatric glomerular disease, and near cases for chart
review.
"""

from phenospark.phenotypes import GLOMERULAR, CaseDefinition
from phenospark.plans import CasePlan
from phenospark.sources import CohortInputs, load_inputs

__all__ = ["GLOMERULAR", "CaseDefinition", "CasePlan", "CohortInputs", "load_inputs"]
