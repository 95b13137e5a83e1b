"""Problem-list flags of diagnosis evidence.

The published definition tests the condition type differently per tier:

* acute codes: ``flag`` for the problem-list type, ``no_flag`` for any other
  non-NULL type;
* broad and glomerulosclerosis codes: ``no_flag`` for any non-NULL type other
  than the problem-list type, and *also* ``flag`` for the alternate
  problem-list types, so such a row yields both flags and a row of the
  problem-list type yields none.

With ``uniform_flags`` every tier uses one rule: ``flag`` for either set of
problem-list types, ``no_flag`` for any other non-NULL type.  A NULL type never
gives evidence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phenospark.functions.codes import in_codes_sql

FLAG = "flag"
NO_FLAG = "no_flag"


def problem_list_flags_sql(tier: str, type_concept: str, definition) -> str:
    pl = in_codes_sql(type_concept, definition.problem_list_type)
    alt = in_codes_sql(type_concept, definition.alternate_problem_list_types)
    known = f"{type_concept} IS NOT NULL"
    if definition.uniform_flags:
        one = f"CASE WHEN {known} AND ({pl} OR {alt}) THEN '{FLAG}' WHEN {known} THEN '{NO_FLAG}' END"
        chosen = f"array({one})"
    else:
        acute = f"array(CASE WHEN {known} AND {pl} THEN '{FLAG}' WHEN {known} THEN '{NO_FLAG}' END)"
        other = (
            f"array(CASE WHEN {known} AND NOT {pl} THEN '{NO_FLAG}' END, "
            f"CASE WHEN {known} AND {alt} THEN '{FLAG}' END)"
        )
        chosen = f"CASE WHEN {tier} = 'acute' THEN {acute} ELSE {other} END"
    return f"filter({chosen}, f -> f IS NOT NULL)"


def problem_list_flags(tier: str, type_concept: str, definition) -> Column:
    """Array of the flags a diagnosis row contributes as evidence (maybe empty)."""
    return F.expr(problem_list_flags_sql(tier, type_concept, definition))
