"""Column names and labels shared by every job.

The answer table carries twelve measures per unit x product pair.  Eleven are
1..7 rating-scale items; ``wtp`` (willingness to pay, dollars) is unbounded
above.  The two arms of the study are ``loneliness`` (treatment)
and ``control``; every effect is treatment minus control.
"""

UNIT = "participant_id"
ITEM = "product_id"
ARM = "condition"

TREATMENT = "loneliness"
CONTROL = "control"
ARMS = (TREATMENT, CONTROL)

# The twelve measures in the column order of the stored answer table.
MEASURES = (
    "mc_lonely", "mc_disconnected", "mc_isolated",
    "wtp", "purchase_intention",
    "appeal_1", "appeal_2", "appeal_3",
    "attention_check",
    "med_nostalgia", "med_comfort", "med_surrogate",
)
AMOUNT_MEASURES = ("wtp",)
SCALE_MEASURES = tuple(m for m in MEASURES if m not in AMOUNT_MEASURES)
SCALE_MIN, SCALE_MAX = 1, 7

MC_ITEMS = ("mc_lonely", "mc_disconnected", "mc_isolated")
APPEAL_ITEMS = ("appeal_1", "appeal_2", "appeal_3")
# Mediator name (as keyed in the study spec) to its answer column.
MEDIATORS = {
    "nostalgia": "med_nostalgia",
    "comfort": "med_comfort",
    "surrogate": "med_surrogate",
}

# The 15 columns of the stored answer table, in file order.
RESPONSE_COLUMNS = MEASURES + (UNIT, ITEM, ARM)

# Profile covariates.
COVARIATES = ("age", "gender", "income", "education", "employment", "relationship_status")
CATEGORICAL_PROFILE = ("gender", "education", "employment", "relationship_status")

# Domains of the profile columns, as generated for the cohort.
GENDERS = ("male", "female", "non-binary")
EDUCATIONS = ("high_school", "bachelors", "masters", "phd")
EMPLOYMENTS = ("full_time", "part_time", "student", "retired", "unemployed")
RELATIONSHIPS = ("single", "in_relationship", "married", "divorced")
AGE_RANGE = (18, 75)
INCOME_RANGE = (15000, 300000)

# Right-closed bins (lo, hi] used for subgroup breakdowns.
AGE_BINS = ((17, 25, "18-25"), (25, 35, "26-35"), (35, 50, "36-50"), (50, 80, "51+"))
INCOME_BINS = (
    (0, 35000, "Low"),
    (35000, 65000, "Medium"),
    (65000, 100000, "High"),
    (100000, 500000, "Very High"),
)

# Model call statuses in the call log; only ``ok`` carries a reply.
STATUS_OK = "ok"

# Profile distributions of a generated cohort.
AGE_NORMAL = (35.0, 12.0)            # mean, SD; clipped to AGE_RANGE and truncated to an integer
INCOME_LOGNORMAL = (10.9, 0.7)       # mu, sigma of log income; clipped to INCOME_RANGE and truncated
GENDER_WEIGHTS = (("male", 0.48), ("female", 0.48), ("non-binary", 0.04))
EDUCATION_WEIGHTS = (("high_school", 0.25), ("bachelors", 0.40), ("masters", 0.25), ("phd", 0.10))
EMPLOYMENT_WEIGHTS = (("full_time", 0.55), ("part_time", 0.15), ("student", 0.15), ("retired", 0.08),
                      ("unemployed", 0.07))
RELATIONSHIP_WEIGHTS = (("single", 0.35), ("in_relationship", 0.20), ("married", 0.35), ("divorced", 0.10))
