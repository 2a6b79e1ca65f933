"""Hidden rows of the public giving table, judged by linear algebra over all of its sums."""

import numpy as np
import pytest

from donorlens import jobs
from donorlens.plans import publishing
from tests.conftest import data_dir
from tests.rows import filing, filings


def gives_away(rows, hidden):
    """Whether a row with few donors follows from the shown ones: its unit vector is then a combination
    of the sums, taken over hidden rows alone."""
    place = {(r.zip, r.cycle): i for i, r in enumerate(r for r in rows if (r.zip, r.cycle) in hidden)}
    sums = []
    for side in (0, 1):
        for value in {(r.zip, r.cycle)[side] for r in rows}:
            line = np.zeros(len(place))
            for key, i in place.items():
                if key[side] == value:
                    line[i] = -1 if key[1 - side] is None else 1
            sums.append(line)
    _, size, basis = np.linalg.svd(np.array(sums), full_matrices=False)
    basis = basis[size > 1e-9]
    return any(r.small and (basis[:, place[r.zip, r.cycle]] ** 2).sum() > 1 - 1e-9 for r in rows)


def check(table):
    rows = table.collect()
    hidden = {(r.zip, r.cycle) for r in rows if r.hidden}
    assert {(r.zip, r.cycle) for r in rows if r.small} <= hidden
    assert not gives_away(rows, hidden)
    for r in rows:
        if r.hidden and not r.small:
            assert gives_away(rows, hidden - {(r.zip, r.cycle)}), f"{r} need not be hidden"
    return rows, hidden


@pytest.mark.parametrize("tables, fewest", [("sf0.001", 3), ("odd", 2), ("sf0.001", 10)])
def test_nothing_small_follows_and_nothing_is_hidden_in_vain(spark, tables, fewest):
    current = jobs.current_filings(spark, data_dir(tables)).where("substring(donor_zip, 1, 4) < '4330'")
    protected = publishing.protected_totals(current, fewest)
    check(protected)
    assert publishing.public_zip_giving(protected).where("dollars is null").count() == protected.where("hidden").count()


def gifts(spark, counts):
    """Made-up gifts: ``counts`` has the donors of each (zip, year)."""
    rows = [filing(donor_zip=z, report_year=str(year), donor_first_name=f"{i:03}", contribution_amount=10 + i)
            for (z, year), n in counts.items() for i in range(n)]
    return filings(spark, [{**r, "contribution_id": i} for i, r in enumerate(rows)])


@pytest.mark.parametrize("counts", [
    {("43001", 2010): 3, ("43001", 2012): 20, ("43002", 2010): 30, ("43002", 2012): 30, ("43003", 2010): 15, ("43003", 2012): 15},
    {("43001", 2010): 3, ("43001", 2012): 20},
    {("43001", 2010): 3, ("43002", 2012): 20},
    {("43001", 2010): 1},
    {("43001", 2010): 12},
    {(str(43001 + i), 2002 + 2 * (i // 2 + i % 2)): 3 if i % 2 else 12 for i in range(12)},
    {(str(43001 + i), year): 2 if year == 2004 + 2 * i else 11 for i in range(5) for year in range(2002, 2016, 2)},
])
def test_made_up_tables(spark, counts):
    rows, _ = check(publishing.protected_totals(gifts(spark, counts)))
    assert len(rows) == len(counts) + len({z for z, _ in counts}) + len({y for _, y in counts}) + 1


def test_no_gifts_and_a_table_that_would_give_away(spark):
    assert publishing.public_zip_giving(publishing.protected_totals(filings(spark, []))).count() == 0
    table = publishing.protected_totals(gifts(spark, {("43001", 2010): 3, ("43001", 2012): 20, ("43002", 2010): 30, ("43002", 2012): 30}))
    with pytest.raises(ValueError, match="give away"):
        publishing.public_zip_giving(table.withColumn("hidden", table.small))
