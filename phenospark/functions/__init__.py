"""Column expressions shared by the cohort operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from phenospark.functions.dates import age_days, birth_date
from phenospark.functions.codes import in_codes, tier_of
from phenospark.functions.flags import FLAG, NO_FLAG, problem_list_flags
from phenospark.functions.text import mentions, normalized_verdict

__all__ = [
    "FLAG",
    "NO_FLAG",
    "age_days",
    "birth_date",
    "in_codes",
    "mentions",
    "normalized_verdict",
    "problem_list_flags",
    "tier_of",
]
