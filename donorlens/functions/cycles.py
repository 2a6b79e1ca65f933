"""Report years and two-year election cycles.

Cycle 2000 is the year 2000 alone; each later even year Y from 2002 to
2020 covers Y-1 and Y.  Other years belong to no cycle and count only in
lifetime totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLES = list(range(2000, 2021, 2))
FIRST_CYCLE, LAST_CYCLE = CYCLES[0], CYCLES[-1]


def report_year_text(col: str = "report_year") -> Column:
    """The first four characters of the report name, which hold its year."""
    return F.substring(F.col(col), 1, 4)


def report_year(col: str = "report_year") -> Column:
    """The report's year as an int; NULL when the text does not start with one."""
    text = report_year_text(col)
    return F.when(text.rlike("^[0-9]{4}$"), text.cast("int"))


def cycle_of(year: Column) -> Column:
    """Election cycle of an int year, NULL outside 2000-2020."""
    return (F.when(year == FIRST_CYCLE, F.lit(FIRST_CYCLE))
            .when((year > FIRST_CYCLE) & (year <= LAST_CYCLE), year + year % 2)
            .cast("int"))


def line_cycle(col: str = "report_year") -> Column:
    return cycle_of(report_year(col))
