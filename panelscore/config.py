"""Defaults for scoring an entity x indicator x year panel.

Every operator takes its rules and thresholds as arguments; the values below are
the defaults of the scoring method (an ESG-style panel with E, S and G pillars).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Identifier columns of the wide panel, in file order.
ID_COLUMNS = ("Country_Name", "Country_Code", "Indicator_Name", "Indicator_Code")

# The wide file carries one text column per year, 1960 through 2025.
FIRST_YEAR = 1960
LAST_YEAR = 2025
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))

# Label the header line carries in the entity-name column.
HEADER_LABEL = "Country Name"

# Pillar rules on the metadata Topic, first match wins, compared without regard
# to case (ILIKE patterns). Anything unmatched, NULL included, is "U".
PILLAR_RULES = (
    ("Environment%", "E"),
    ("Governance%", "G"),
    ("Social%", "S"),
    ("Education", "S"),
)
PILLAR_DEFAULT = "U"

# Direction rules on Unit_of_measure, first match wins; each pattern is an ILIKE
# pattern wrapped in % on both sides. Anything unmatched, NULL included, is
# Higher_Better.
LOWER = "Lower_Better"
HIGHER = "Higher_Better"
DIRECTION_RULES = (
    ("Mt CO2eq", LOWER),
    ("kg of oil equivalent", LOWER),
    ("Degrees%Celsius", LOWER),
    ("microgram per cubic meter", LOWER),
    ("t CO2e/capita", LOWER),
    ("index (2014-2016=100)", HIGHER),
    ("Score on 1-100 scale", HIGHER),
    ("Standardized scores", HIGHER),
    ("Standardized value", HIGHER),
    ("Per 1000 live births", LOWER),
    ("Per 1000 people", LOWER),
    ("MJ per 2021 USD PPP GDP", LOWER),
    ("Births per woman", HIGHER),
    ("Fractional count", HIGHER),
)
DIRECTION_DEFAULT = HIGHER

# Display text explaining a unit-based direction; first match wins, same pattern
# style as DIRECTION_RULES. Our own wording.
RATIONALE_RULES = (
    ("Mt CO2eq", "Emissions: lower output scores higher"),
    ("kg of oil equivalent", "Energy use: lower consumption scores higher"),
    ("Degrees%Celsius", "Temperature: lower heat exposure scores higher"),
    ("microgram per cubic meter", "Air pollution: lower concentration scores higher"),
    ("t CO2e/capita", "Per-capita emissions: lower output scores higher"),
    ("index (2014-2016=100)", "Index already oriented: higher scores higher"),
    ("Score on 1-100 scale", "Score already oriented: higher scores higher"),
    ("Standardized scores", "Standardized score: higher scores higher"),
    ("Standardized value", "Standardized value: higher scores higher"),
    ("Per 1000 live births", "Mortality rate: lower scores higher"),
    ("Per 1000 people", "Rate per population: lower scores higher"),
    ("MJ per 2021 USD PPP GDP", "Energy intensity: lower scores higher"),
    ("Births per woman", "Fertility: higher scores higher"),
    ("Fractional count", "Count measure: higher scores higher"),
)
RATIONALE_DEFAULT = "No unit rule matched: higher values assumed better"

# Scoring window and baseline.
SCORE_FROM_YEAR = 2000
BASELINE = (2020, 2025)
COVERAGE_THRESHOLD = 30
FLAT_SCORE = 50

PILLARS = ("E", "S", "G")
# Expected indicators per pillar and the data-quality cut-offs of the main view.
EXPECTED_PER_PILLAR = {"E": 35, "S": 28, "G": 17}
QUALITY_COMPLETE = 68
QUALITY_GOOD = 60

# Tier labels by quintile bucket (1 is the best fifth).
TIER_BUCKETS = 5
TIER_LABELS = {1: "High", 2: "Medium", 3: "Medium", 4: "Medium", 5: "Low"}

# Declared limits of the stored tables.
MAX_CODE_LENGTH = 50
MAX_ENTITY_CODE_LENGTH = 10
MAX_NAME_LENGTH = 100
MAX_ABS_VALUE = 10**12
MAX_ABS_SCORE_CENTS = 99999


@dataclass(frozen=True)
class ScoringConfig:
    """One place for every knob of the scoring job."""

    pillar_rules: tuple = PILLAR_RULES
    pillar_default: str = PILLAR_DEFAULT
    direction_rules: tuple = DIRECTION_RULES
    direction_default: str = DIRECTION_DEFAULT
    rationale_rules: tuple = RATIONALE_RULES
    rationale_default: str = RATIONALE_DEFAULT
    score_from_year: int = SCORE_FROM_YEAR
    baseline: tuple = BASELINE
    coverage_threshold: float = COVERAGE_THRESHOLD
    flat_score: int = FLAT_SCORE
    pillars: tuple = PILLARS
    expected_per_pillar: dict = field(default_factory=lambda: dict(EXPECTED_PER_PILLAR))
    tier_buckets: int = TIER_BUCKETS


DEFAULT = ScoringConfig()
