"""Donors who never gave to a committee but are likely to, learned from who gives to which committees.

Candidates for a committee are its most active non-givers and the most active donors of the
committees nearest to it.  A donor's activity is the number of gifts so far, and the donor's nearness
to a committee says how many of the committees like it they give to.  What a gift so far is worth
at each nearness is counted one cycle earlier: how many new givers there were per gift.  All of
this is counted in whole numbers, so the same gifts always give the same ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.keys import DONOR_PARTS, RECIPES, prefix
from donorlens.operators.ranking import positions_in_groups
from donorlens.plans.committees import committee_donor_overlap
from donorlens.plans.giving import with_key_and_cycle
from donorlens.session import materialize

CUTOFF = 2018
LISTED = 100
NEAREST = 5  # committees that count as like another
FROM_EACH = 40  # donors that each of them names
TRUST = 50  # new givers at which a nearness is judged half by itself, half by all


def nearest_committees(known: DataFrame) -> DataFrame:
    """(committee_name, like, weight): the committees with the most similar donors, and how similar in millionths."""
    pairs = committee_donor_overlap(known).withColumn("weight", F.round(F.col("jaccard") * 1_000_000).cast("long"))
    both = (pairs.select(F.col("committee_a").alias("committee_name"), F.col("committee_b").alias("like"), "weight")
            .unionByName(pairs.select(F.col("committee_b").alias("committee_name"), F.col("committee_a").alias("like"), "weight")))
    order = Window.partitionBy("committee_name").orderBy(F.desc("weight"), "like")
    return both.withColumn("n", F.row_number().over(order)).where(F.col("n") <= NEAREST).drop("n")


def most_active_others(donors: DataFrame, givers: DataFrame, listed: int) -> DataFrame:
    """(committee_name, donor_id): the ``listed`` first donors, by place, who are not among its givers.

    ``donors`` has (donor_id, place), places running from 1 without gaps; ``givers`` has (committee_name,
    place, position), the position being the giver's among those of the committee.  place - position
    donors before a giver are not givers, so non-giver i stands i places on, plus one for each giver
    with fewer than i non-givers before.  No committee is compared with all donors."""
    passed = (givers.select("committee_name", (F.col("place") - F.col("position")).alias("i")).where(F.col("i") < listed)
              .groupBy("committee_name", (F.col("i") + 1).alias("i")).agg(F.count(F.lit(1)).alias("n")))
    places = givers.select("committee_name").distinct().withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(listed))))
    so_far = Window.partitionBy("committee_name").orderBy("i")
    return (places.join(passed, ["committee_name", "i"], "left")
            .withColumn("place", F.col("i") + F.coalesce(F.sum("n").over(so_far), F.lit(0)))
            .join(donors, "place").select("committee_name", "donor_id"))


def candidates(gifts: DataFrame, cutoff: int, listed: int = LISTED) -> DataFrame:
    """(committee_name, donor_id, gifts, nearness, gave_next) for the candidates of every committee with gifts up to ``cutoff``."""
    known = gifts.where(F.col("cycle") <= cutoff)
    pairs = materialize(known.groupBy("committee_name", "donor_id").agg(F.count(F.lit(1)).alias("n")), "pairs")
    donors = pairs.groupBy("donor_id").agg(F.sum("n").alias("gifts")).withColumn("all", F.lit(0))
    donors = materialize(positions_in_groups(donors, "all", [F.desc("gifts"), F.col("donor_id")], "place").drop("all"), "places")
    givers = materialize(positions_in_groups(pairs.join(donors, "donor_id"), "committee_name", [F.col("place")]), "givers")
    near = materialize(nearest_committees(known), "near")
    named = (near.join(givers.where(F.col("position") <= FROM_EACH).select(F.col("committee_name").alias("like"), "donor_id"), "like")
             .select("committee_name", "donor_id"))
    keys = ["committee_name", "donor_id"]
    found = materialize(named.unionByName(most_active_others(donors, givers, listed)).distinct().join(pairs, keys, "left_anti"), "found")
    weights = (found.join(near, "committee_name").join(pairs.select(F.col("committee_name").alias("like"), "donor_id"), ["like", "donor_id"])
               .groupBy(*keys).agg(F.sum("weight").alias("weight")))
    later = gifts.where(F.col("cycle") == cutoff + 2).select(*keys, F.lit(True).alias("later")).distinct()
    nearness = F.length(F.bin(F.coalesce("weight", F.lit(0))))  # doubles from step to step
    return (found.join(weights, keys, "left").join(donors, "donor_id").join(later, keys, "left")
            .select(*keys, "gifts", nearness.alias("nearness"), F.coalesce("later", F.lit(False)).alias("gave_next")))


def committee_donor_prospects(current: DataFrame, cutoff: int = CUTOFF, listed: int = LISTED) -> DataFrame:
    """Per committee, the ``listed`` donors most likely to give to it for the first time after ``cutoff``."""
    gifts = with_key_and_cycle(current).where("donor_id is not null and contribution_amount > 0 and cycle is not null")
    parts = (prefix(c, width).alias(c) for c, width in zip(DONOR_PARTS, RECIPES["standard"]))  # all that donor keys are made of
    gifts = materialize(gifts.select("committee_name", "contribution_amount", "cycle", "donor_id", *parts), "gifts")
    past = (candidates(gifts, cutoff - 2, listed).groupBy("nearness")
            .agg(F.sum("gifts").alias("seen"), F.count_if("gave_next").alias("new")))  # at most 21 rows
    every = Window.partitionBy(F.lit(0))
    usual = (F.sum("new").over(every) + 1) / (F.sum("seen").over(every) + 1)
    worth = past.select("nearness", ((F.col("new") + TRUST) / (F.col("seen") + TRUST / usual)).alias("worth"), usual.alias("usual"))
    worth = materialize(worth, "worth")
    usual = F.coalesce("worth", F.lit(worth.agg(F.max("usual")).first()[0] or 1.0))
    order = Window.partitionBy("committee_name").orderBy(F.desc("score"), "donor_id")
    return (candidates(gifts, cutoff, listed).join(F.broadcast(worth), "nearness", "left")
            .withColumn("score", F.col("gifts") * usual).withColumn("standing", F.row_number().over(order))
            .where(F.col("standing") <= listed).select("committee_name", "standing", "donor_id", "score", "gave_next"))
