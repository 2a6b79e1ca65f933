"""Shared donors and partisan lean of committees, against plain calculations."""

import random

import numpy as np
import pytest

from donorlens import jobs
from donorlens.operators import overlap
from donorlens.plans import committees
from tests.conftest import data_dir
from tests.rows import filing, filings


def test_pairs_of_sets_equal_a_plain_count(monkeypatch):
    """Made-up sets: some members in one set, some in nearly all, over several blocks."""
    monkeypatch.setattr(overlap, "TILE", 7)
    monkeypatch.setattr(overlap, "COLUMNS", 5)
    pick = random.Random(3)
    sets = {s: {m for m in range(60) if pick.random() < (0.9 if m < 20 else 0.05)} for s in range(10, 50)}
    rows = [(s, m) for s, own in sets.items() for m in own]
    pick.shuffle(rows)
    rows = np.array(rows)
    got = {(a, b): n for a, b, n in overlap.count_pairs(rows[:, 0], rows[:, 1]).itertuples(index=False)}
    want = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b and sets[a] & sets[b]}
    assert got == want


@pytest.mark.parametrize("folder, sample", [("sf0.01", committees.SAMPLE), ("odd", committees.SAMPLE), ("sf0.01", 512)])
def test_estimated_overlap_is_near_the_exact_one(spark, folder, sample):
    current = jobs.current_filings(spark, data_dir(folder))
    pair = lambda r: (r.committee_a, r.committee_b)
    exact = {pair(r): r.jaccard for r in committees.committee_donor_overlap(current).collect()}
    found = {pair(r): r for r in committees.committee_donor_overlap_estimate(current, sample).collect()}
    errors = {p: abs((found[p].jaccard_estimate if p in found else 0) - j) for p, j in exact.items()}
    assert found.keys() <= exact.keys() and max(errors.values()) <= 0.2
    assert sum(errors[p] <= 0.02 + j / 4 for p, j in exact.items()) >= 0.99 * len(exact)
    assert all(found[p].jaccard_estimate == 1 for p, j in exact.items() if j == 1)


def test_samples_of_large_committees(spark):
    """Made-up gifts to three committees of 3,000 donors: two the same, one half the same."""
    rows = [filing(contribution_id=3 * i + c, donor_zip=f"{i + 1500 * (c == 2):05d}", committee_name=f"C{c}")
            for i in range(3000) for c in range(3)]
    got = {(r.committee_a, r.committee_b): r.jaccard_estimate
           for r in committees.committee_donor_overlap_estimate(filings(spark, rows), 1024).collect()}
    assert got["C0", "C1"] == 1 and got["C0", "C2"] == got["C1", "C2"] and abs(got["C0", "C2"] - 1 / 3) < 0.06


def direct_leans(current):
    """The same system solved as one matrix."""
    lines = current.select("committee_name", "candidate_party").collect()
    parties = {}
    for r in lines:
        parties.setdefault(r.committee_name, set()).add(r.candidate_party)
    gifts = committees.gifts(current).toPandas()
    names = sorted(parties)
    donors = {d: i for i, d in enumerate(sorted(set(gifts.donor_id)))}
    weight = np.zeros((len(names), len(donors)))
    for c, d, cents in gifts.itertuples(index=False):
        weight[names.index(c), donors[d]] += cents
    share = lambda w: w / np.maximum(w.sum(1, keepdims=True), 1e-9)
    fixed = np.array([{("REPUBLICAN",): 1.0, ("DEMOCRAT",): -1.0}.get(tuple(parties[n]), np.nan) for n in names])
    open_ = np.isnan(fixed)
    system = np.eye(len(names)) - 0.85 * open_[:, None] * (share(weight) @ share(weight.T))
    return dict(zip(names, np.linalg.solve(system, np.where(open_, 0, fixed))))


def test_leans_solve_the_system_and_change_sign_with_the_parties(spark):
    current = jobs.current_filings(spark, data_dir("sf0.001"))
    got = {r.committee_name: r for r in committees.committee_partisan_lean(current).collect()}
    want = direct_leans(current)
    assert got.keys() == want.keys() and max(abs(got[n].lean - x) for n, x in want.items()) < 1e-6
    swapped = current.replace({"REPUBLICAN": "DEMOCRAT", "DEMOCRAT": "REPUBLICAN"}, subset=["candidate_party"])
    assert all(abs(r.lean + want[r.committee_name]) < 1e-6 for r in committees.committee_partisan_lean(swapped).collect())


def test_leans_of_odd_committees(spark):
    """Made-up gifts: a mixed committee with one donor, one without gifts, one whose donor gives nowhere else."""
    rows = [filing(contribution_id=1, committee_name="R", candidate_party="REPUBLICAN"),
            filing(contribution_id=2, committee_name="MIXED", candidate_party="REPUBLICAN"),
            filing(contribution_id=3, committee_name="MIXED", candidate_party="DEMOCRAT", contribution_amount=20),
            filing(contribution_id=4, committee_name="NONE", candidate_party=None, contribution_amount=-5),
            filing(contribution_id=5, committee_name="ALONE", candidate_party=None, donor_first_name="ZOE")]
    got = {r.committee_name: (r.party_known, r.donors, round(r.lean, 6)) for r in committees.committee_partisan_lean(filings(spark, rows)).collect()}
    # MIXED: x = 0.85 * (10 * 1 + 30 * x) / 40
    assert got == {"R": (True, 1, 1.0), "MIXED": (False, 1, round(0.2125 / 0.3625, 6)), "NONE": (False, 0, 0.0), "ALONE": (False, 1, 0.0)}
    assert committees.committee_partisan_lean(filings(spark, [])).count() == 0
