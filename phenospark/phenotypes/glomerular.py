"""The pediatric glomerular disease case definition.

A patient is a *case* when they have no death record and either

* two qualifying diagnosis encounters before the age limit, counted across
  three tiers of diagnosis codes (broad codes that count on their own, acute
  nephritis codes that count only in a nephrology setting, and
  glomerulosclerosis that counts only next to exactly one broad-code date), or
* a kidney biopsy before the age limit, strictly before any transplant, plus
  any listed kidney diagnosis.

A *near case* is a non-case with three or more nephrology visits; near cases
are drawn for manual chart review.

The values below must equal those of the published definition for the results
to agree, so they are stated here once, in the order the definition lists them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

# Broad glomerular disease diagnosis codes (OMOP condition concept ids) that
# count as evidence on their own.
BROAD = (
    4298809, 4125958, 4286024, 4128061, 4161421, 4260398, 4030513, 4263367,
    4059452, 195289, 4027120, 4093431, 4222610, 4236844, 4056346, 4056478,
    4125954, 4125955, 4128055, 4172011, 4241966, 4294813, 4008560, 4030514,
    4056462, 4058840, 4058843, 4128065, 193253, 195314, 252365, 312358,
    199071, 194405, 192364, 433257, 442075, 435320, 197319, 192362,
    442074, 196464, 435003, 442076,
)
# Acute glomerulonephritis codes; evidence only in a nephrology setting.
ACUTE = (435308, 259070)
# Glomerulosclerosis; evidence only for patients with exactly one broad-code date.
GLOMERULOSCLEROSIS = (261071,)
# Care site or provider specialties that mark a nephrology setting.
NEPHROLOGY_SPECIALTIES = (45756813, 38004479, 38003880)
# Condition type marking a problem-list entry for acute codes.
PROBLEM_LIST_TYPE = (38000245,)
# Condition types marking a problem-list entry for broad and glomerulosclerosis codes.
ALTERNATE_PROBLEM_LIST_TYPES = (2000000089, 2000000090, 2000000091)
# Procedure codes of a kidney biopsy.
BIOPSY = (2109566, 2003588)
# Procedure code that is a kidney biopsy only when its text mentions "renal".
BIOPSY_IF_TEXT = 2211783
BIOPSY_TEXT = "renal"
# Procedure codes of a kidney transplant.
TRANSPLANT = (2003626, 45887600, 2109587, 2109586)
# Days per year used by the age test: an event counts while
# (event date - birth date) < 365.25 * age limit in years.
DAYS_PER_YEAR = 365.25

TIERS = ("broad", "acute", "gs")


@dataclass(frozen=True)
class CaseDefinition:
    """Code sets, thresholds and options of a tiered case definition.

    ``uniform_flags`` switches from the tier-specific problem-list tests of the
    published definition to a single rule for all tiers; ``merge_tier_rows``
    gives each patient one combined count row instead of the split rows that
    arise when a patient has broad and glomerulosclerosis counts but no acute
    counts.
    """

    broad: tuple[int, ...] = BROAD
    acute: tuple[int, ...] = ACUTE
    gs: tuple[int, ...] = GLOMERULOSCLEROSIS
    nephrology: tuple[int, ...] = NEPHROLOGY_SPECIALTIES
    problem_list_type: tuple[int, ...] = PROBLEM_LIST_TYPE
    alternate_problem_list_types: tuple[int, ...] = ALTERNATE_PROBLEM_LIST_TYPES
    biopsy: tuple[int, ...] = BIOPSY
    biopsy_if_text: int = BIOPSY_IF_TEXT
    biopsy_text: str = BIOPSY_TEXT
    transplant: tuple[int, ...] = TRANSPLANT
    age_limit_years: float = 30
    case_threshold: int = 2
    near_case_threshold: int = 3
    uniform_flags: bool = False
    merge_tier_rows: bool = False

    @property
    def any_dx(self) -> tuple[int, ...]:
        """Every diagnosis code of the definition (all three tiers)."""
        return self.broad + self.acute + self.gs

    @property
    def procedures(self) -> tuple[int, ...]:
        """Every procedure code the definition reads."""
        return self.biopsy + (self.biopsy_if_text,) + self.transplant

    @property
    def max_age_days(self) -> int:
        """Largest whole number of days since birth that passes the age test."""
        return max_age_days(self.age_limit_years)

    def with_options(self, **changes) -> "CaseDefinition":
        return replace(self, **changes)


def max_age_days(age_limit_years: float) -> int:
    """Largest integer day count d with d < 365.25 * years."""
    return math.ceil(DAYS_PER_YEAR * age_limit_years) - 1


GLOMERULAR = CaseDefinition()
