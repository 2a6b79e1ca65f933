"""Building small input tables from partial rows for tests.

All names, places and amounts in the tests are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from donorlens.sources import schemas


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def filing(**kw):
    base = {
        "contribution_id": 1, "contribution_amount": Decimal("10.00"),
        "contribution_date": dt.date(2018, 5, 1), "report_year": "2018 ANNUAL",
        "donor_first_name": "ALICE", "donor_last_name": "WALKER", "donor_zip": "43004",
        "donor_city": "COLUMBUS", "donor_state": "OH", "donor_original_address": "12 OAK ST",
        "candidate_first_name": "MARA", "candidate_last_name": "STONE",
        "candidate_party": "DEMOCRAT", "candidate_office": "HOUSE", "office_district": "1",
        "committee_name": "COMMITTEE 1", "filed_at": dt.datetime(2018, 6, 1, 12, 0, 0),
    }
    base.update(kw)
    if isinstance(base["contribution_amount"], (int, float, str)):
        base["contribution_amount"] = Decimal(str(base["contribution_amount"]))
    return base


def filings(spark, rows):
    return frame(spark, schemas.CONTRIBUTIONS, rows)


def voter(**kw):
    base = {
        "SOS_VOTERID": "OH0000000001", "FIRST_NAME": "ALICE", "LAST_NAME": "WALKER",
        "DATE_OF_BIRTH": dt.date(1980, 1, 1), "AGE": 41, "PARTY_AFFILIATION": "D",
        "RESIDENTIAL_ADDRESS1": "12 OAK ST", "RESIDENTIAL_CITY": "COLUMBUS",
        "RESIDENTIAL_STATE": "OH", "RESIDENTIAL_ZIP": "43004",
    }
    base.update(kw)
    return base


def voters(spark, rows):
    return frame(spark, schemas.VOTERS, rows)


def calendar(spark, rows):
    return frame(spark, schemas.ELECTIONS, rows)


def rules(spark, rows):
    return spark.createDataFrame(rows, "rule_no bigint, token string, career string")
