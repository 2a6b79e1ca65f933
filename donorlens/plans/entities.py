"""How donor entity ids change from year to year as filings arrive and are amended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import utc_date
from donorlens.functions.keys import RECIPES, donor_key
from donorlens.operators.components import connected_components
from donorlens.session import materialize


def yearly_versions(filings: DataFrame) -> DataFrame:
    """(contribution_id, keys, since, until, next_keys): the version of each line that stood at the
    end of the years since..until, with its linkage keys and those of the version after it.

    A line without any key is linked with nothing, so its id serves as its only key."""
    last = filings.agg(F.max(F.year(utc_date("filed_at")))).first()[0]
    keys = F.array_compact(F.array(*(F.concat(F.lit(f"{r}:"), donor_key(r)) for r in RECIPES)))
    alone = F.array(F.concat(F.lit("line:"), F.col("contribution_id").cast("string")))
    lines = filings.select("contribution_id", "filed_at", F.year(utc_date("filed_at")).alias("since"),
                           F.when(F.size(keys) > 0, keys).otherwise(alone).alias("keys"))
    filed = Window.partitionBy("contribution_id").orderBy("filed_at")
    next_since = F.lead(F.struct("since")).over(filed)  # NULL after the last version only
    at_end = lines.withColumn("next", next_since).where(F.col("next").isNull() | ~F.col("next.since").eqNullSafe(F.col("since")))
    return at_end.select("contribution_id", "keys", "since", F.coalesce(F.lead("since").over(filed) - 1, F.lit(last)).alias("until"),
                         F.lead("keys").over(filed).alias("next_keys"))


def key_sets(versions: DataFrame) -> DataFrame:
    """(set, keys, spells): each distinct set of keys once, with a number, and how many lines had it
    from which year to which and the smallest of them.  Years bound the length of ``spells``."""
    spell = F.struct("since", "until", "n", "first")
    return (versions.where("since is not null").groupBy("keys", "since", "until")
            .agg(F.count(F.lit(1)).alias("n"), F.min("contribution_id").alias("first"))
            .groupBy("keys").agg(F.collect_list(spell).alias("spells")).withColumn("set", F.monotonically_increasing_id()))


def yearly_sets(sets: DataFrame) -> DataFrame:
    """(set, year, first, stayed) for each year at whose end some line has the set: the smallest
    such line, and how many were there before the year."""
    def in_year(year):
        there = F.filter("spells", lambda s: (s["since"] <= year) & (s["until"] >= year))
        stayed = F.aggregate(there, F.lit(0).cast("long"), lambda n, s: n + F.when(s["since"] < year, s["n"]).otherwise(0))
        return F.struct(year.alias("year"), F.array_min(F.transform(there, lambda s: s["first"])).alias("first"), stayed.alias("stayed"))
    years = F.sequence(F.array_min("spells.since"), F.array_max("spells.until"))
    return sets.select("set", F.explode(F.transform(years, in_year)).alias("y")).select("set", "y.*").where("first is not null")


def shared_keys(sets: DataFrame) -> DataFrame:
    """(set, recipe, hub) for each key that several sets have; the smallest of these sets stands for the key."""
    keys = sets.select("set", F.explode("keys").alias("k"))
    shared = keys.groupBy("k").agg(F.min("set").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(shared, "k").select("set", F.substring_index("k", ":", 1).alias("recipe"), "hub")


def donor_entity_crosswalk(filings: DataFrame) -> DataFrame:
    """Per year, which entity ids of the year before gave way to which, and for how many lines.

    Lines with equal keys always share an entity, so each year is resolved over distinct sets of
    keys instead of lines, and all years at once: a year is part of every node and key, which
    keeps the years apart in one graph.  Sets and keys are numbered first, so that no text is
    repeated for each year.  The smallest line of a set stands for it, and so the smallest of a
    component is the entity's id."""
    versions = materialize(yearly_versions(filings), "versions")
    sets = materialize(key_sets(versions), "sets")
    alive = yearly_sets(sets).withColumn("item", F.struct("year", "first"))
    edges = alive.join(shared_keys(sets), "set").select("item", F.struct("year", "recipe", "hub").alias("key"))
    found = connected_components(edges.select("item"), edges)
    by_year = Window.partitionBy("set").orderBy("year")
    before = F.lag(F.struct("year", "entity")).over(by_year)
    entities = (alive.join(found, "item", "left").select("set", "year", "stayed", F.coalesce("component.first", "first").alias("entity"))
                .withColumn("before", before))
    entities = materialize(entities, "entities")

    stayed = (entities.where("stayed > 0 and before.year = year - 1 and before.entity <> entity")
              .select("year", F.col("before.entity").alias("old_entity_id"), F.col("entity").alias("new_entity_id"), F.col("stayed").alias("n")))
    numbers = sets.select("keys", "set")
    old = entities.select((F.col("year") + 1).alias("year"), "set", F.col("entity").alias("old_entity_id"))
    new = entities.select("year", F.col("set").alias("next_set"), F.col("entity").alias("new_entity_id"))
    amended = (versions.where("next_keys is not null").groupBy((F.col("until") + 1).alias("year"), "keys", "next_keys")
               .agg(F.count(F.lit(1)).alias("n")).join(numbers, "keys")
               .join(numbers.select(F.col("keys").alias("next_keys"), F.col("set").alias("next_set")), "next_keys")
               .join(old, ["year", "set"]).join(new, ["year", "next_set"])
               .select("year", "old_entity_id", "new_entity_id", "n"))
    used = entities.select("year", F.col("entity").alias("old_entity_id"), F.lit(True).alias("used")).distinct()
    return (stayed.unionByName(amended).where("old_entity_id <> new_entity_id")
            .groupBy("year", "old_entity_id", "new_entity_id").agg(F.sum("n").alias("lines"))
            .join(used, ["year", "old_entity_id"], "left")
            .select("year", "old_entity_id", "new_entity_id", "lines", F.coalesce("used", F.lit(False)).alias("still_used")))
