"""Locating election-history columns in a voter file.

Voter files name history columns either by date (``GENERAL_2008_11_04``)
or by year alone (``GENERAL_2008``).  A year-only column wins when present;
otherwise the earliest dated column of that year is used (restricted to
November for generals, where a year can also hold a runoff).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATED = re.compile(r"^(GENERAL|PRIMARY)_(\d{4})_(\d{2})_(\d{2})$")


def dated_columns(columns) -> list[tuple[str, str, str]]:
    """(column, kind, ISO date) for every dated history column, in column order."""
    out = []
    for c in columns:
        m = DATED.match(c)
        if m:
            out.append((c, m.group(1), f"{m.group(2)}-{m.group(3)}-{m.group(4)}"))
    return out


def election_column(columns, kind: str, year: int, month: int | None = None) -> str | None:
    """Name of the column holding ``kind`` history for ``year``, or None."""
    exact = f"{kind}_{year}"
    if exact in columns:
        return exact
    found = sorted((iso, c) for c, k, iso in dated_columns(columns)
                   if k == kind and iso.startswith(f"{year}-")
                   and (month is None or int(iso[5:7]) == month))
    return found[0][1] if found else None


def history_value(columns, kind: str, year: int, month: int | None = None) -> Column:
    name = election_column(columns, kind, year, month)
    return F.col(name).cast("string") if name else F.lit(None).cast("string")
