"""Committees seen through their donors: shared donors and partisan lean.

A committee's gifts are current lines with a donor key and an amount above 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.keys import donor_key
from donorlens.functions.money import cents
from donorlens.operators.overlap import shared_members
from donorlens.plans.giving import CURRENT_ONLY
from donorlens.plans.builds import KEY_SQL
from donorlens.session import materialize

SAMPLE = 2048
DAMPING, TOLERANCE = 0.85, 5e-7
LEANS = {"REPUBLICAN": 1.0, "DEMOCRAT": -1.0}


def gifts(current: DataFrame) -> DataFrame:
    """(committee_name, donor_id, cents) for every gift."""
    return (current.select("committee_name", donor_key().alias("donor_id"), cents(F.col("contribution_amount")).alias("cents"))
            .where("donor_id is not null and cents > 0"))


# ------------------------------------------------------------ shared donors
def _numbered(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(owner, committee_name) and the distinct (owner, member) of committees and their donors."""
    pairs = materialize(gifts(current).select("committee_name", F.col("donor_id").alias("member")).distinct(), "donors")
    names = materialize(pairs.select("committee_name").distinct().withColumn("owner", F.monotonically_increasing_id()), "committees")
    return names, pairs.join(names, "committee_name").select("owner", "member")


def _named(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``pairs`` with the committees' names in text order as committee_a and committee_b, and their donors."""
    for side in "ab":
        pairs = pairs.join(names.select(F.col("owner").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in names.columns[1:])), side)
    first = F.col("committee_name_a") < F.col("committee_name_b")
    pick = lambda c, x, y: F.when(first, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}"))
    return pairs.select("*", *(pick(c, *xy).alias(f"{to}_{xy[0]}") for c, to in (("committee_name", "committee"), ("n", "donors"))
                               for xy in ("ab", "ba")))


def committee_donor_overlap(current: DataFrame) -> DataFrame:
    """Shared donors and Jaccard similarity of every two committees with a common donor."""
    names, members = _numbered(current)
    names = names.join(members.groupBy("owner").agg(F.count(F.lit(1)).alias("n")), "owner")
    either = F.col("donors_a") + F.col("donors_b") - F.col("shared")
    return (_named(shared_members(members), names)
            .select("committee_a", "committee_b", "shared", "donors_a", "donors_b",
                    (F.col("shared") / either).cast("double").alias("jaccard")))


COMMITTEE_DONOR_OVERLAP_SQL = f"""
with {CURRENT_ONLY},
m as (select distinct committee_name as c, {KEY_SQL} as d from current where contribution_amount > 0 and {KEY_SQL} is not null),
n as (select c, count(*) as n from m group by 1),
p as (select x.c as a, y.c as b, count(*) as shared from m x join m y on x.d = y.d and x.c < y.c group by 1, 2)
select a, b, shared, na.n, nb.n, shared / (na.n + nb.n - shared)::double from p join n na on na.c = a join n nb on nb.c = b
"""


def sample_level(member: Column) -> Column:
    """How many times a member survives when half of all members are left out at random: level 0
    has all, level 1 half of them, and so on.  It depends on the member alone."""
    h = F.xxhash64(member)
    return F.bit_count(h.bitwiseAND(-h) - 1)  # zeros at the end of the hash


def committee_donor_overlap_estimate(current: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Estimated Jaccard similarity of every two committees, from at most ``sample`` donors of each.

    A committee keeps the donors of the lowest level that has no more than ``sample`` of them, so
    small committees keep all.  Two committees are compared on the higher of their levels, where
    both samples are complete; sketches of parts of the gifts can be united and thinned again.
    """
    names, members = _numbered(current)
    members = members.withColumn("level", sample_level(F.col("member")))
    counts = F.map_from_entries(F.collect_list(F.struct("level", "n")))  # 65 levels at most
    sizes = members.groupBy("owner", "level").agg(F.count(F.lit(1)).alias("n")).groupBy("owner").agg(
        F.sum("n").alias("n"), counts.alias("by_level"))
    from_level = lambda level: F.aggregate(
        F.map_values(F.map_filter("by_level", lambda k, _: k >= level)), F.lit(0).cast("long"), lambda total, n: total + n)
    left = F.transform(F.sequence(F.lit(0), F.lit(64)), from_level)
    names = materialize(names.join(sizes.withColumn("left", left), "owner").withColumn(
        "level", F.array_position(F.transform("left", lambda n: n <= sample), True) - 1).drop("by_level"), "sketches")
    kept = members.join(names.select("owner", F.col("level").alias("lowest")), "owner").where("level >= lowest")
    at = lambda side: F.element_at(f"left_{side}", F.greatest("level_a", "level_b").cast("int") + 1)
    pairs = _named(shared_members(materialize(kept.select("owner", "member"), "samples")), names)
    return (pairs.withColumn("jaccard_estimate", (F.col("shared") / (at("a") + at("b") - F.col("shared"))).cast("double"))
            .select("committee_a", "committee_b", "donors_a", "donors_b", "jaccard_estimate"))


# ------------------------------------------------------------ partisan lean
def committee_partisan_lean(current: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Each committee's lean from 1 (Republican) to -1 (Democratic), within ``tolerance`` of the solution.

    Committees whose lines all name one major party are fixed.  A donor leans like the mean of
    their committees, and any other committee ``damping`` times like the mean of its donors, both
    weighted by dollars.  That is a linear system x = b + G x over the open committees.  G only
    averages, so its eigenvalues lie between 0 and ``damping``, for which Chebyshev's steps need a
    third of the rounds of plain repetition, and what x still lacks is at most the greatest
    remainder of a round / (1 - ``damping``): the rounds end once that is small enough.
    """
    party = {p: F.count_if(F.col("candidate_party") == p) == F.count(F.lit(1)) for p in LEANS}
    fixed = F.coalesce(*(F.when(all_lines, LEANS[p]) for p, all_lines in party.items()))
    committees = materialize(current.groupBy("committee_name").agg(fixed.alias("fixed")), "committees")
    edges = materialize(gifts(current).groupBy("committee_name", "donor_id").agg(F.sum("cents").cast("double").alias("w"))
                        .join(committees, "committee_name"), "gifts")
    donors = edges.groupBy("donor_id").agg(
        F.sum("w").alias("given"), F.coalesce(F.sum(F.col("w") * F.col("fixed")), F.lit(0.0)).alias("known"),
        F.count_if(F.col("fixed").isNull()).alias("open"))
    totals = edges.groupBy("committee_name").agg(F.sum("w").alias("raised"), F.count(F.lit(1)).alias("donors"))
    share, pull = F.col("w") / F.col("given"), damping * F.col("w") / F.col("raised")
    links = materialize(edges.where("fixed is null").join(donors, "donor_id").join(totals.drop("donors"), "committee_name")
                        .select("committee_name", "donor_id", "open", share.alias("share"), pull.alias("pull"),
                                (F.col("known") / F.col("given")).alias("known")), "links")
    # A donor of one open committee only leans on that one itself: a number, not a link.
    own = F.sum(F.when(F.col("open") == 1, F.col("pull") * F.col("share")).otherwise(0.0))
    state = links.groupBy("committee_name").agg(F.sum(F.col("pull") * F.col("known")).alias("rest"), own.alias("own"))
    links = materialize(links.where("open > 1").select("committee_name", "donor_id", "share", "pull"), "links")

    middle, spread = 1 - damping / 2, damping / 2  # of the eigenvalues of 1 - G
    rho = spread / middle
    state = materialize(state.select("committee_name", "own", F.lit(0.0).alias("lean"), "rest",
                                     (F.col("rest") / middle).alias("step")), "leans")
    while (state.agg(F.max(F.abs("rest"))).first()[0] or 0.0) > tolerance * (1 - damping):
        donor = links.join(state.select("committee_name", "step"), "committee_name").groupBy("donor_id").agg(
            F.sum(F.col("share") * F.col("step")).alias("towards"))
        moved = links.join(donor, "donor_id").groupBy("committee_name").agg(F.sum(F.col("pull") * F.col("towards")).alias("moved"))
        new_rho = 1 / (2 * middle / spread - rho)
        rest = F.col("rest") - F.col("step") + F.col("own") * F.col("step") + F.coalesce("moved", F.lit(0.0))
        state = materialize(
            state.join(moved, "committee_name", "left").withColumn("lean", F.col("lean") + F.col("step")).withColumn("rest", rest)
            .withColumn("step", new_rho * rho * F.col("step") + 2 * new_rho / spread * F.col("rest")).drop("moved"), "leans")
        rho = new_rho
    return (committees.join(totals, "committee_name", "left").join(state.select("committee_name", "lean"), "committee_name", "left")
            .select("committee_name", F.col("fixed").isNotNull().alias("party_known"),
                    F.coalesce("donors", F.lit(0)).cast("long").alias("donors"), F.coalesce("fixed", "lean", F.lit(0.0)).alias("lean")))
