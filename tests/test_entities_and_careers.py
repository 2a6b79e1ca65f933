"""Entity ids over the years, careers of similarly written occupations, and donors who give in step."""

import datetime as dt
import random
import re

import pandas as pd
import pytest

from donorlens import jobs
from donorlens.functions.keys import donor_key
from donorlens.plans import entities, occupations
from donorlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.rows import filing, filings, rules


def plain_entities(lines):
    """{id: entity} of (id, keys) rows by merging whatever shares a key."""
    owner = {i: i for i, _ in lines}

    def top(i):
        while owner[i] != i:
            i = owner[i]
        return i

    seen = {}
    for i, keys in lines:
        for key in enumerate(keys):
            if key[1] is not None:
                a, b = sorted((top(i), top(seen.setdefault(key, i))))
                owner[b] = a
    return {i: top(i) for i in owner}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_crosswalk_equals_resolving_each_year(spark, tables):
    lines = Tables(spark, data_dir(tables)).filings
    rows = lines.select("contribution_id", "filed_at", *(donor_key(r) for r in ("standard", "qa", "initial"))).collect()
    rows.sort(key=lambda r: r[1])
    want, before = {}, {}
    for year in range(rows[0][1].year, rows[-1][1].year + 1):
        now = plain_entities(list({r[0]: (r[0], r[2:]) for r in rows if r[1].year <= year}.values()))
        used = set(now.values())
        for i, old in before.items():
            if now[i] != old:
                key = year, old, now[i]
                want[key] = (want.get(key, (0,))[0] + 1, old in used)
        before = now
    got = {tuple(r[:3]): tuple(r[3:]) for r in entities.donor_entity_crosswalk(lines).collect()}
    assert got == want and want


def test_crosswalk_of_a_split(spark):
    """Made-up lines: 1 and 2 are one donor until 2 is amended to another name."""
    rows = [filing(contribution_id=i, filed_at=dt.datetime(2018, 1, 1)) for i in (1, 2)]
    rows += [filing(contribution_id=2, donor_first_name="ZOE", donor_last_name="XU", filed_at=dt.datetime(2020, 1, 1)),
             filing(contribution_id=3, donor_zip=None, filed_at=dt.datetime(2021, 1, 1))]
    assert [tuple(r) for r in entities.donor_entity_crosswalk(filings(spark, rows)).collect()] == [(2020, 1, 2, 1, True)]
    assert entities.donor_entity_crosswalk(filings(spark, [])).count() == 0


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(lines, known):
    """``known`` has the career of each text that a rule matches."""
    clean = lambda text: re.sub(r"[\W_]+", " ", text.upper()).strip()
    out = {}
    for text in lines.keys() - known.keys():
        near = min(((changes(clean(text), clean(k)), -lines[k], k) for k in known), default=(10 ** 9, 0, None))
        fits = 5 * near[0] <= len(clean(text))
        out[text] = (lines[text], near[2], known[near[2]], near[0]) if fits else (lines[text], None, None, None)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_suggestions_equal_comparing_all_texts(spark, tables):
    root = data_dir(tables)
    lines = {r[0]: r[1] for r in jobs.current_filings(spark, root).groupBy("donor_occupation").count().collect() if r[0] is not None}
    known = {r.donor_occupation: r.label for r in jobs.classify_occupations_first_match(spark, root).collect()
             if r.rule_no is not None and r.donor_occupation in lines}
    got = {r[0]: tuple(r[1:]) for r in jobs.suggest_occupation_careers(spark, root).collect()}
    assert got == plain_suggestions(lines, known)


def test_suggestions_for_made_up_spellings(spark):
    """Made-up misspellings, other scripts, empty and very short texts."""
    known = {"REGISTERED NURSE": "H", "nurse": "H", "NURSE": "H", "ENGINEER": "E", "CAFÉ OWNER": "F", "X": "X", "--": "N", "LAW": "L"}
    texts = [*known, "REGISTRED NRUSE", "nurce", "Nurze", "ENGINER", "ENNGINEEER", "CAFE  OWNER", "x.", "", " ", "LAV", "law!", "ИНЖЕНЕР",
             "THE REGISTERED-NURSES", "EGISTERED NURS", "ENGINEERING AND MORE OF IT " * 40, "NURSE" * 3, "CURSER"]
    rows = [filing(contribution_id=i, donor_occupation=t) for i, t in enumerate([*texts, "NURSE", "nurse", None])]
    table = rules(spark, [(i, f"^{t.replace('-', '[-]')}$", c) for i, (t, c) in enumerate(known.items())])
    got = {r[0]: tuple(r[1:]) for r in occupations.suggest_occupation_careers(filings(spark, rows), table).collect()}
    lines = {t: 2 if t in ("NURSE", "nurse") else 1 for t in texts}
    assert got == plain_suggestions(lines, known)
    assert got["nurce"] == (1, "NURSE", "H", 1) and got[""][1] == "--" and got["LAV"][1] is None


def test_key_texts_are_kept_once_for_all_years(spark):
    rows = [filing(contribution_id=i, filed_at=dt.datetime(year, 1, 1)) for i, year in ((1, 2012), (2, 2014))]
    rows += [filing(contribution_id=2, donor_zip="43005", filed_at=dt.datetime(2020, 1, 1))]
    sets = entities.key_sets(entities.yearly_versions(filings(spark, rows))).localCheckpoint()
    assert sets.count() == 2
    years = entities.yearly_sets(sets)
    assert not [c for c, kind in years.dtypes if "string" in kind]
    assert sorted(tuple(r)[1:] for r in years.collect()) == sorted(
        [(y, 1, (y > 2012) + (2014 < y < 2020)) for y in range(2012, 2021)] + [(2020, 2, 0)])
