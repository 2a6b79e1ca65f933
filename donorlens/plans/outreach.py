"""Whom to contact: voters in donors' households, and voters likely to turn out."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.elections import dated_columns
from donorlens.functions.keys import donor_key, voter_key
from donorlens.functions.money import sum_money
from donorlens.plans.builds import AGE_REPAIR_CUTOFF, KEY_SQL
from donorlens.plans.giving import CURRENT_ONLY
from donorlens.plans.model import HOLDOUT_PERCENT
from donorlens.session import materialize

HOME = ["RESIDENTIAL_ADDRESS1", "RESIDENTIAL_ZIP"]
ELECTION = "GENERAL_2020_11_03"
RECENT = 4  # elections of each kind that count one by one
VOTER_KEY_SQL = ("substring(FIRST_NAME, 1, 3) || substring(LAST_NAME, 1, 4) || RESIDENTIAL_ZIP"
                 " || substring(RESIDENTIAL_CITY, 1, 1) || substring(RESIDENTIAL_ADDRESS1, 1, 2)")


def household_prospects(current: DataFrame, voters: DataFrame) -> DataFrame:
    """Voters who never gave but live with a donor, with what the donors of their household gave."""
    donors = (current.withColumn("donor_id", donor_key()).where("donor_id is not null and contribution_amount > 0")
              .groupBy("donor_id").agg(sum_money(F.col("contribution_amount")).alias("dollars"),
                                       F.max("contribution_date").alias("last_gift")))
    people = materialize(voters.select("SOS_VOTERID", "FIRST_NAME", "LAST_NAME", *HOME, voter_key().alias("donor_id"))
                         .join(donors, "donor_id", "left"), "people")
    homes = (people.where("dollars is not null").select(*HOME, "donor_id", "dollars", "last_gift").distinct()
             .groupBy(*HOME).agg(F.count(F.lit(1)).alias("donor_keys"), F.sum("dollars").cast("decimal(28,2)").alias("household_dollars"),
                                 F.max("last_gift").alias("last_gift_date")))
    return (people.where("dollars is null").join(homes, HOME)
            .select("SOS_VOTERID", "FIRST_NAME", "LAST_NAME", *HOME, "donor_keys", "household_dollars", "last_gift_date"))


HOUSEHOLD_PROSPECTS_SQL = f"""
with {CURRENT_ONLY},
d as (select {KEY_SQL} as k, sum(contribution_amount) as s, max(contribution_date) as last from current
      where contribution_amount > 0 and {KEY_SQL} is not null group by 1),
v as (select *, {VOTER_KEY_SQL} as k from voter_registrations),
h as (select RESIDENTIAL_ADDRESS1 as a, RESIDENTIAL_ZIP as z, count(*) as n, sum(s) as s, max(last) as last
      from (select distinct RESIDENTIAL_ADDRESS1, RESIDENTIAL_ZIP, d.* from v join d on v.k = d.k) group by 1, 2)
select SOS_VOTERID, FIRST_NAME, LAST_NAME, RESIDENTIAL_ADDRESS1, RESIDENTIAL_ZIP, n, h.s, h.last
from v join h on RESIDENTIAL_ADDRESS1 = a and RESIDENTIAL_ZIP = z where v.k is null or v.k not in (select k from d)
"""


def voter_features(voters: DataFrame, election: str = ELECTION) -> DataFrame:
    """Numbers known before ``election`` for each voter, with voted and held_out.

    They are the birth date and, for general and primary elections apart, how many the voter took
    part in and which of the last ones.  Held out are voters picked by their id alone."""
    dated = sorted(dated_columns(voters.columns), key=lambda c: c[2], reverse=True)
    day = next(day for name, _, day in dated if name == election)
    part = lambda c: F.col(c).isNotNull().cast("double")
    features = {"age": F.when(F.col("DATE_OF_BIRTH") >= F.lit(AGE_REPAIR_CUTOFF), F.lit(int(day[:4])) - F.year("DATE_OF_BIRTH"))}
    for kind in ("GENERAL", "PRIMARY"):
        earlier = [name for name, k, when in dated if k == kind and when < day]
        features[f"f_{kind}"] = sum(map(part, earlier), F.lit(0.0))
        features |= {f"f_{name}": part(name) for name in earlier[:RECENT]}
    age = F.coalesce("age", F.lit(0)).cast("double")
    return (voters.select("SOS_VOTERID", *(c.alias(name) for name, c in features.items()),
                          part(election).alias("voted"), (F.pmod(F.xxhash64("SOS_VOTERID"), F.lit(100)) < HOLDOUT_PERCENT).alias("held_out"))
            .withColumn("f_age", age / 100).withColumn("f_age_squared", age * age / 10_000)
            .withColumn("f_no_age", F.col("age").isNull().cast("double")).withColumn("f_minor", (age < 18).cast("double")))


def likely_voter_scores(voters: DataFrame, election: str = ELECTION) -> tuple[DataFrame, float | None]:
    """(SOS_VOTERID, score, voted, held_out) with each voter's chance of voting in ``election``, and the
    ranking quality on held-out voters: how often one who voted scores above one who did not.

    Without voters to learn from on both sides, every score is the share that voted, and there
    is no ranking quality."""
    rows = materialize(voter_features(voters, election), "features")
    learned = rows.where("not held_out")
    share = learned.agg(F.avg("voted")).first()[0]
    columns = ["SOS_VOTERID", "score", F.col("voted").cast("int").alias("voted"), "held_out"]
    if share in (None, 0.0, 1.0):
        return rows.withColumn("score", F.lit(0.5 if share is None else share)).select(*columns), None
    model = Pipeline(stages=[VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("f_")], outputCol="features"),
                             LogisticRegression(labelCol="voted", maxIter=60)]).fit(learned)
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    quality = BinaryClassificationEvaluator(labelCol="voted", metricName="areaUnderROC").evaluate(scored.where("held_out"))
    return scored.select(*columns), quality
