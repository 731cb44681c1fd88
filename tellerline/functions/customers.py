"""Business rules for classifying customers by age, tenure, province and credit bureau score."""

from pyspark.sql import Column

from tellerline.functions.rules import (
    at_least,
    bucket_by_upper_bound,
    first_matching_label,
)

# Keys are exclusive upper bounds on age.
AGE_GROUPS = {25: "18-24", 35: "25-34", 45: "35-44", 55: "45-54", 65: "55-64"}
# Keys are inclusive lower bounds on age, tenure in years and bureau score, respectively.
SEGMENTS = {65: "Senior Banking", 45: "Established Banking", 30: "Prime Banking"}
TENURE_CATEGORIES = {
    10: "Long-term (10+ years)",
    5: "Established (5-9 years)",
    2: "Developing (2-4 years)",
}
CREDIT_TIERS = {750: 1, 650: 2, 550: 3}
# Province codes for each sales region.
REGIONS = {
    "Central": ("ON", "QC"),
    "Western": ("BC", "AB", "SK", "MB"),
    "Atlantic": ("NB", "NS", "PE", "NL"),
}
DEFAULT_REGION = "Northern"
TERRITORIES = ("YT", "NT", "NU")
PROVINCES = (*(code for codes in REGIONS.values() for code in codes), *TERRITORIES)
# Inclusive (min, max) bureau score for each risk category.
SCORE_BANDS = {
    "VERY_LOW": (800, 900),
    "LOW": (750, 799),
    "MEDIUM": (650, 749),
    "MEDIUM_HIGH": (600, 649),
    "HIGH": (550, 599),
    "VERY_HIGH": (300, 549),
}
LOWEST_SCORE, HIGHEST_SCORE = 300, 900


def age_group(age: Column) -> Column:
    """Return the ten-year age bracket."""
    return bucket_by_upper_bound(age, AGE_GROUPS, "65+")


def segment(age: Column) -> Column:
    """Return the age-based marketing segment."""
    return at_least(age, SEGMENTS, "Young Professional")


def tenure_category(years: Column) -> Column:
    """Return the tenure category for the number of years as a customer."""
    return at_least(years, TENURE_CATEGORIES, "New (0-1 years)")


def credit_tier(score: Column) -> Column:
    """Return the credit tier for a bureau score, from 1 (best) to 4 (worst or null)."""
    return at_least(score, CREDIT_TIERS, 4)


def region(province: Column) -> Column:
    """Return the sales region for a two-letter province code."""
    return first_matching_label(
        {name: province.isin(*codes) for name, codes in REGIONS.items()}, DEFAULT_REGION
    )


def score_band(score: Column) -> Column:
    """Return the bank's risk category for a bureau score, or UNKNOWN if the score is out of range."""
    return first_matching_label(
        {name: score.between(*bounds) for name, bounds in SCORE_BANDS.items()},
        "UNKNOWN",
    )
