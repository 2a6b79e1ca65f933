"""Per-donor giving: lifetime, party and office buckets, and election cycles.

All of these are sums, so they are computed in two aggregation steps that
both combine map-side:

1. per (donor key, report year, contribution_id) -- spreads a hot donor
   over many tasks and makes "distinct contribution ids per year" a plain
   row count in step 2;
2. per donor key -- partial aggregation collapses a hot key to one row
   per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.cycles import CYCLES, cycle_of, report_year
from donorlens.functions.keys import donor_key
from donorlens.functions.money import MONEY, cents, from_cents

# Party buckets: (output prefix, candidate_party value); other_party is any
# other non-NULL party.
PARTY_BUCKETS = [("republican", "REPUBLICAN"), ("democrat", "DEMOCRAT")]
# Office buckets: (output prefix, candidate_office value), in output order.
OFFICE_BUCKETS = [
    ("house", "HOUSE"), ("senate", "SENATE"), ("treasurer", "TREASURER"),
    ("secretary_of_state", "SECRETARY_OF_STATE"), ("governor", "GOVERNOR"),
    ("auditor", "AUDITOR"), ("attorney_general", "ATTORNEY_GENERAL"),
    ("undeclared", "UNDECLARED_DONATIONS"),
]
# Offices subtracted from the lifetime totals to give the residual "other" bucket.
RESIDUAL_OFFICES = [name for name, _ in OFFICE_BUCKETS if name != "undeclared"]


def _bucket_conditions() -> list[tuple[str, Column]]:
    amount, party, office = F.col("contribution_amount"), F.col("candidate_party"), F.col("candidate_office")
    positive = amount > 0
    out = [(name, positive & (party == value)) for name, value in PARTY_BUCKETS]
    out.append(("other_party", positive & ~party.isin([v for _, v in PARTY_BUCKETS])))
    out += [(name, positive & (office == value)) for name, value in OFFICE_BUCKETS]
    return out


BUCKET_COLUMNS = (
    ["total_donations_made_all_time", "total_dollars_all_time"]
    + [c for name, _ in PARTY_BUCKETS for c in (f"{name}_donations", f"{name}_dollars")]
    + ["other_party_dollars", "other_party_donations"]
    + [c for name, _ in OFFICE_BUCKETS for c in (f"{name}_donations", f"{name}_dollars")]
    + ["other_dollars", "other_donations"]
)


def keyed_lines(filings: DataFrame, recipe: str = "standard") -> DataFrame:
    """Lines with their donor key, report year, cycle and amount in cents."""
    year = report_year()
    return filings.select("*", donor_key(recipe).alias("donor_id"), year.alias("_year"),
                          cycle_of(year).alias("_cycle"),
                          cents(F.col("contribution_amount")).alias("_cents"))


def per_contribution(lines: DataFrame) -> DataFrame:
    """Step 1: partial sums per (donor_id, year, contribution_id)."""
    amount = F.col("_cents")
    aggs = [F.sum(amount).alias("_dollars"), F.count(amount).alias("_n")]
    for name, cond in _bucket_conditions():
        aggs.append(F.count(F.when(cond, amount)).alias(f"_{name}_n"))
        aggs.append(F.sum(F.when(cond, amount)).alias(f"_{name}_d"))
    return lines.groupBy("donor_id", "_year", "_cycle", "contribution_id").agg(*aggs)


def _cycles_array(cycle_dollars: dict, cycle_counts: dict) -> Column:
    return F.array(*[
        F.struct(F.lit(c).cast("int").alias("cycle"),
                 cycle_dollars[c].cast(MONEY).alias("dollars_donated"),
                 cycle_counts[c].cast("bigint").alias("donations_made"))
        for c in CYCLES])


def per_donor(partials: DataFrame, with_cycles: bool = True) -> DataFrame:
    """Step 2: one row per donor key (the NULL key included) with the lifetime,
    bucket and (optionally) cycle columns."""
    aggs = [F.sum("_n").alias("total_donations_made_all_time"),
            F.coalesce(F.sum("_dollars"), F.lit(0)).alias("total_dollars_all_time")]
    names = [n for n, _ in PARTY_BUCKETS] + ["other_party"] + [n for n, _ in OFFICE_BUCKETS]
    for name in names:
        aggs.append(F.sum(f"_{name}_n").alias(f"{name}_donations"))
        aggs.append(F.coalesce(F.sum(f"_{name}_d"), F.lit(0)).alias(f"{name}_dollars"))
    if with_cycles:
        in_cycle = {c: F.col("_cycle") == c for c in CYCLES}
        dollars = {c: from_cents(F.sum(F.when(in_cycle[c], F.col("_dollars")))) for c in CYCLES}
        counts = {c: F.sum(F.when(in_cycle[c], F.lit(1))) for c in CYCLES}
        aggs.append(_cycles_array(dollars, counts).alias("cycles"))
    out = partials.groupBy("donor_id").agg(*aggs)
    other_d = F.col("total_dollars_all_time")
    other_n = F.col("total_donations_made_all_time")
    for name in RESIDUAL_OFFICES:
        other_d = other_d - F.col(f"{name}_dollars")
        other_n = other_n - F.col(f"{name}_donations")
    money_cols = ["total_dollars_all_time"] + [f"{n}_dollars" for n in names]
    kept = [from_cents(F.col(c)).alias(c) if c in money_cols else F.col(c) for c in out.columns]
    return out.select(*kept, from_cents(other_d).alias("other_dollars"),
                      other_n.cast("bigint").alias("other_donations"))


def null_cycles() -> Column:
    """The cycles array with every entry's values NULL."""
    none = {c: F.lit(None) for c in CYCLES}
    return _cycles_array(none, none)


def counted_twice(again: DataFrame) -> DataFrame:
    """(donor_id, cycles) that takes away the donations in ``again``, distinct rows of (donor_id, _cycle, ...)."""
    n = {c: -F.sum(F.when(F.col("_cycle") == c, F.lit(1))) for c in CYCLES}
    return again.groupBy("donor_id").agg(_cycles_array({c: F.lit(None) for c in CYCLES}, n).alias("cycles"))


def summed_cycles() -> Column:
    """The cycles arrays of several rows added up, cycle by cycle."""
    entry = {c: F.col("cycles")[i] for i, c in enumerate(CYCLES)}
    return _cycles_array({c: F.sum(e["dollars_donated"]) for c, e in entry.items()},
                         {c: F.sum(e["donations_made"]) for c, e in entry.items()})


def category_breakdown(filings: DataFrame, recipe: str = "standard") -> DataFrame:
    """Lifetime totals and party/office buckets per donor key, NULL key included."""
    amount, lines = F.col("_cents"), keyed_lines(filings, recipe)
    one = lambda cond: cond.cast("int")
    buckets = [c for name, cond in _bucket_conditions() for c in (
        one(F.coalesce(cond, F.lit(False))).alias(f"_{name}_n"), F.when(cond, amount).alias(f"_{name}_d"))]
    single = lines.select("donor_id", amount.alias("_dollars"), one(amount.isNotNull()).alias("_n"), *buckets)
    return per_donor(single, with_cycles=False).select("donor_id", *BUCKET_COLUMNS)
