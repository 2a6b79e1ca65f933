"""Record-linkage match keys and the candidate key, as Column expressions.

A match key concatenates character prefixes of five name and address
parts with no separator, trimming or case folding.  A NULL part makes the
whole key NULL; an empty or short part only shortens it.  Prefixes count
Unicode characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix widths per recipe, for (first name, last name, ZIP, city, street line);
# None takes the whole part.
RECIPES: dict[str, tuple] = {
    "standard": (3, 4, None, 1, 2),
    "qa": (3, 4, None, 2, 2),
    "initial": (1, None, None, 4, 2),
}

DONOR_PARTS = ("donor_first_name", "donor_last_name", "donor_zip", "donor_city",
               "donor_original_address")
VOTER_PARTS = ("FIRST_NAME", "LAST_NAME", "RESIDENTIAL_ZIP", "RESIDENTIAL_CITY",
               "RESIDENTIAL_ADDRESS1")


def prefix(col: Column | str, width: int | None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c if width is None else F.substring(c, 1, width)


def match_key(parts, recipe: str = "standard") -> Column:
    """The match key of ``recipe`` over five part columns (names or Columns)."""
    widths = RECIPES[recipe]
    return F.concat(*[prefix(p, w) for p, w in zip(parts, widths)])


def donor_key(recipe: str = "standard") -> Column:
    """Match key of a contribution line."""
    return match_key(DONOR_PARTS, recipe)


def voter_key(recipe: str = "standard") -> Column:
    """Match key of a voter-file row."""
    return match_key(VOTER_PARTS, recipe)


def candidate_key(first="candidate_first_name", last="candidate_last_name",
                  party="candidate_party") -> Column:
    """Five-character candidate id: 2 letters of the first name, the first and last
    letter of the last name and the party's initial; NULL if any part is NULL.
    Different people can share it."""
    last_col = F.col(last)
    return F.concat(prefix(first, 2), prefix(last, 1), F.right(last_col, F.lit(1)),
                    prefix(party, 1))


def normalized_district(col: str = "office_district") -> Column:
    """District as the calendar join sees it: statewide 'NA' reads as ''."""
    return F.when(F.col(col) == "NA", F.lit("")).otherwise(F.col(col))
