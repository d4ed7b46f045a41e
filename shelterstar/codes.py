"""Code lists of the shelter data.

These values are part of the data contract of the published tables: the outcome-type ids
are foreign keys of the outcome fact, and the sex labels decide the recoded sex and fixed
status.  They are listed here in one place, in their natural order.
"""

from __future__ import annotations

# Text that marks a missing value in raw exports, besides SQL NULL.
MISSING_TOKENS: tuple[str, ...] = ("NULL", "N/A", "NA", "None", "")

# The twelve record fields of an outcome, in export column order.
RECORD_FIELDS: tuple[str, ...] = (
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)

# Outcome type label -> outcome_type_id of the star model.  "NA" stands for a missing type.
OUTCOME_TYPE_IDS: dict[str, int] = {
    "Rto-Adopt": 1,
    "Adoption": 2,
    "Euthanasia": 3,
    "Transfer": 4,
    "Return to Owner": 5,
    "Died": 6,
    "Disposal": 7,
    "Missing": 8,
    "Relocate": 9,
    "NA": 10,
    "Stolen": 11,
}
MISSING_OUTCOME_TYPE_ID = 10
ADOPTION_ID = 2
ADOPTION_LABEL = "Adoption"

# The ten outcome labels a record may carry (the code list without the missing marker).
OUTCOME_LABELS: tuple[str, ...] = tuple(k for k in OUTCOME_TYPE_IDS if k != "NA")

# Sex upon outcome -> (sex code, fixed status).  "Unknown" is a valid label with no code.
SEX_CODES: dict[str, tuple[str | None, bool | None]] = {
    "Neutered Male": ("M", True),
    "Spayed Female": ("F", True),
    "Intact Male": ("M", False),
    "Intact Female": ("F", False),
    "Unknown": (None, None),
}
SEX_LABELS: tuple[str, ...] = tuple(SEX_CODES)

# Age bands by whole years: below 1 is Kitten, above 10 is Senior, the rest Adult.
KITTEN, ADULT, SENIOR = "Kitten", "Adult", "Senior"
KITTEN_BELOW_YEARS = 1
SENIOR_ABOVE_YEARS = 10

# Declared text widths of the star tables (table, column) -> characters.
STAR_WIDTHS: dict[tuple[str, str], int] = {
    ("dim_animals", "animal_id"): 7,
    ("dim_animals", "sex"): 1,
    ("dim_dates", "date_id"): 8,
    ("fct_outcomes", "animal_id"): 7,
    ("fct_outcomes", "date_id"): 8,
}

# Zone of the feed's run dates: runs are dated by the local calendar at the shelter.
FEED_ZONE = "US/Mountain"
