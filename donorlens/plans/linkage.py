"""Donor-to-voter linkage: match keys, match rates, linkage failures and the
reports that join giving to the voter file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.keys import RECIPES, donor_key, voter_key
from donorlens.functions.money import MONEY, cents, from_cents
from donorlens.operators.latest import first_per_key
from donorlens.plans import builds
from donorlens.plans.giving import amount, money_sum, ratio
from donorlens.session import dealt_by
from donorlens.sources.schemas import GENERAL_ELECTION_DATES

IN_STATE = "OH"
AGE_BAND_WIDTH = 10


def _sql_key(parts, recipe):
    widths = RECIPES[recipe]
    return " || ".join(p if w is None else f"substring({p}, 1, {w})" for p, w in zip(parts, widths))


DONOR_PARTS_SQL = ("donor_first_name", "donor_last_name", "donor_zip", "donor_city",
                   "donor_original_address")
VOTER_PARTS_SQL = ("FIRST_NAME", "LAST_NAME", "RESIDENTIAL_ZIP", "RESIDENTIAL_CITY",
                   "RESIDENTIAL_ADDRESS1")


# ---------------------------------------------------------------- the keys
def donor_match_keys(filings: DataFrame) -> DataFrame:
    """The three linkage keys of every filed line."""
    return filings.select("contribution_id", "filed_at",
                          *[donor_key(r).alias(f"key_{r}") for r in RECIPES])


DONOR_MATCH_KEYS_SQL = "select contribution_id, filed_at, " + ", ".join(
    f"{_sql_key(DONOR_PARTS_SQL, r)} as key_{r}" for r in RECIPES) + " from contribution_filings"


def voter_match_keys(voters: DataFrame) -> DataFrame:
    """The three linkage keys of every voter."""
    return voters.select("SOS_VOTERID", *[voter_key(r).alias(f"key_{r}") for r in RECIPES])


VOTER_MATCH_KEYS_SQL = "select SOS_VOTERID, " + ", ".join(
    f"{_sql_key(VOTER_PARTS_SQL, r)} as key_{r}" for r in RECIPES) + " from voter_registrations"


# ------------------------------------------------------------ match rates
def _recipe_keys(df: DataFrame, key_fn, recipes) -> DataFrame:
    """Distinct non-NULL (recipe, key) pairs of ``df`` for every recipe, in one pass."""
    entries = F.array(*[F.struct(F.lit(r).alias("recipe"), key_fn(r).alias("key")) for r in recipes])
    return (df.select(F.explode(entries).alias("_e")).select("_e.recipe", "_e.key")
            .where(F.col("key").isNotNull()).distinct())


def match_rate_by_recipe(filings: DataFrame, voters: DataFrame, recipes=tuple(RECIPES),
                         state: str = IN_STATE) -> DataFrame:
    """Per recipe: distinct in-state donor keys, distinct voter keys, donor keys
    found among voter keys, and the match rate."""
    donor_keys = (_recipe_keys(filings.where(F.col("donor_state") == state), donor_key, recipes)
                  .withColumn("_donor", F.lit(True)))
    voter_keys = _recipe_keys(voters, voter_key, recipes).withColumn("_voter", F.lit(True))
    both = donor_keys.join(voter_keys, ["recipe", "key"], "full_outer")
    counts = both.groupBy("recipe").agg(
        F.count("_donor").alias("donor_keys"), F.count("_voter").alias("voter_keys"),
        F.count(F.when(F.col("_donor") & F.col("_voter"), 1)).alias("matched_keys"))
    names = filings.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(r) for r in recipes])).alias("recipe"))
    out = names.join(counts, "recipe", "left")
    dk = F.coalesce("donor_keys", F.lit(0)).cast("bigint")
    mk = F.coalesce("matched_keys", F.lit(0)).cast("bigint")
    return out.select("recipe", dk.alias("donor_keys"),
                      F.coalesce("voter_keys", F.lit(0)).cast("bigint").alias("voter_keys"),
                      mk.alias("matched_keys"), ratio(mk, dk).alias("match_rate"))


MATCH_RATE_BY_RECIPE_SQL = " union all ".join(f"""
select '{r}' as recipe,
       (select count(distinct {_sql_key(DONOR_PARTS_SQL, r)}) from contribution_filings where donor_state = 'OH') as donor_keys,
       (select count(distinct {_sql_key(VOTER_PARTS_SQL, r)}) from voter_registrations) as voter_keys,
       (select count(distinct {_sql_key(DONOR_PARTS_SQL, r)}) from contribution_filings
         where donor_state = 'OH' and {_sql_key(DONOR_PARTS_SQL, r)} in
           (select {_sql_key(VOTER_PARTS_SQL, r)} from voter_registrations)) as matched_keys,
       case when (select count(distinct {_sql_key(DONOR_PARTS_SQL, r)}) from contribution_filings where donor_state = 'OH') > 0
            then (select count(distinct {_sql_key(DONOR_PARTS_SQL, r)}) from contribution_filings
                   where donor_state = 'OH' and {_sql_key(DONOR_PARTS_SQL, r)} in
                   (select {_sql_key(VOTER_PARTS_SQL, r)} from voter_registrations))::double
                 / (select count(distinct {_sql_key(DONOR_PARTS_SQL, r)}) from contribution_filings where donor_state = 'OH')::double
       end as match_rate""" for r in RECIPES)


def qa_donor_keys(filings: DataFrame, recipe: str = "qa", state: str = IN_STATE) -> DataFrame:
    """Distinct in-state donor keys (exact count)."""
    return (filings.where(F.col("donor_state") == state)
            .agg(F.countDistinct(donor_key(recipe)).alias("donor_keys")))


def qa_voter_keys(voters: DataFrame, recipe: str = "qa") -> DataFrame:
    """Distinct voter keys (exact count)."""
    return voters.agg(F.countDistinct(voter_key(recipe)).alias("voter_keys"))


def qa_matched_keys(filings: DataFrame, voters: DataFrame, recipe: str = "qa",
                    state: str = IN_STATE) -> DataFrame:
    """Distinct in-state donor keys that also occur among voter keys."""
    d = (filings.where(F.col("donor_state") == state)
         .select(donor_key(recipe).alias("key")).where(F.col("key").isNotNull()).distinct())
    v = voters.select(voter_key(recipe).alias("key")).where(F.col("key").isNotNull()).distinct()
    return d.join(v, "key", "left_semi").agg(F.count(F.lit(1)).alias("matched_keys"))


QA_DONOR_KEYS_SQL = (f"select count(distinct {_sql_key(DONOR_PARTS_SQL, 'qa')}) as donor_keys "
                     "from contribution_filings where donor_state = 'OH'")
QA_VOTER_KEYS_SQL = (f"select count(distinct {_sql_key(VOTER_PARTS_SQL, 'qa')}) as voter_keys "
                     "from voter_registrations")
QA_MATCHED_KEYS_SQL = f"""
select count(distinct d.k) as matched_keys
from (select {_sql_key(DONOR_PARTS_SQL, 'qa')} as k from contribution_filings where donor_state = 'OH') d
join (select {_sql_key(VOTER_PARTS_SQL, 'qa')} as k from voter_registrations) v on d.k = v.k
"""


def match_rate_by_county(filings: DataFrame, voters: DataFrame, zip_county: DataFrame,
                         state: str = IN_STATE) -> DataFrame:
    """Per county: distinct in-state donor keys located there, how many occur among
    voter keys, and the rate.  A key in two counties counts in both."""
    keys = (filings.where(F.col("donor_state") == state)
            .select(donor_key().alias("donor_id"), "donor_zip")
            .where(F.col("donor_id").isNotNull() & F.col("donor_zip").isNotNull()).distinct())
    counties = (zip_county.select(
        F.col("zip").cast("string").alias("donor_zip"), "STCOUNTYFP", "COUNTYNAME"))
    located = keys.join(counties, "donor_zip").select("STCOUNTYFP", "COUNTYNAME", "donor_id").distinct()
    voter_keys = (voters.select(voter_key().alias("donor_id")).where(F.col("donor_id").isNotNull())
                  .distinct().withColumn("_voter", F.lit(True)))
    flagged = located.join(voter_keys, "donor_id", "left")
    out = flagged.groupBy("STCOUNTYFP", "COUNTYNAME").agg(
        F.count(F.lit(1)).alias("donor_keys"), F.count("_voter").alias("matched_keys"))
    return out.withColumn("match_rate", ratio(F.col("matched_keys"), F.col("donor_keys")))


MATCH_RATE_BY_COUNTY_SQL = f"""
with k as (select distinct z.STCOUNTYFP, z.COUNTYNAME, {builds.KEY_SQL} as donor_id
           from contribution_filings f join zip_county z on f.donor_zip = cast(z.zip as varchar)
           where f.donor_state = 'OH' and {builds.KEY_SQL} is not null),
v as (select distinct {_sql_key(VOTER_PARTS_SQL, 'standard')} as donor_id from voter_registrations)
select STCOUNTYFP, COUNTYNAME, count(*) as donor_keys, count(v.donor_id) as matched_keys,
       count(v.donor_id)::double / count(*)::double as match_rate
from k left join v on k.donor_id = v.donor_id group by 1, 2
"""


# ------------------------------------------------------- linkage failures
def shared_voter_keys(voters: DataFrame) -> DataFrame:
    """Standard voter keys held by two or more voters, with their voter ids sorted."""
    keyed = voters.select(voter_key().alias("donor_id"), "SOS_VOTERID").where(
        F.col("donor_id").isNotNull())
    return (dealt_by(keyed, "donor_id").groupBy("donor_id")
            .agg(F.count(F.lit(1)).alias("voter_count"), F.array_sort(F.collect_list("SOS_VOTERID")).alias("voter_ids"))
            .where("voter_count >= 2"))


SHARED_VOTER_KEYS_SQL = f"""
select {_sql_key(VOTER_PARTS_SQL, 'standard')} as donor_id, count(*) as voter_count,
       list_sort(list(SOS_VOTERID)) as voter_ids
from voter_registrations where {_sql_key(VOTER_PARTS_SQL, 'standard')} is not null
group by 1 having count(*) >= 2
"""


def _voter_keys(voters: DataFrame) -> DataFrame:
    return voters.select(voter_key().alias("donor_id")).where(F.col("donor_id").isNotNull()).distinct()


def unmatched_donors(current: DataFrame, voters: DataFrame, state: str = IN_STATE) -> DataFrame:
    """In-state donor keys of current lines that match no voter key."""
    lines = (current.where(F.col("donor_state") == state).withColumn("donor_id", donor_key())
             .where(F.col("donor_id").isNotNull()))
    per_key = lines.groupBy("donor_id").agg(F.count(F.lit(1)).alias("lines"),
                                            money_sum(amount()).alias("dollars"))
    return per_key.join(_voter_keys(voters), "donor_id", "left_anti")


CURRENT_ONLY = """current as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id order by filed_at desc) as rn
  from contribution_filings) where rn = 1)"""

UNMATCHED_DONORS_SQL = f"""
with {CURRENT_ONLY}
select {builds.KEY_SQL} as donor_id, count(*) as lines, coalesce(sum(contribution_amount), 0) as dollars
from current where donor_state = 'OH' and {builds.KEY_SQL} is not null
  and {builds.KEY_SQL} not in (select {_sql_key(VOTER_PARTS_SQL, 'standard')} from voter_registrations
                              where {_sql_key(VOTER_PARTS_SQL, 'standard')} is not null)
group by 1
"""


def _clean(col: str) -> Column:
    """Upper case with edge white space removed."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def donor_key_fragmentation(current: DataFrame) -> DataFrame:
    """People (cleaned last name, first initial, ZIP5, house number) whose current
    lines carry two or more distinct standard keys."""
    person = current.select(
        _clean("donor_last_name").alias("last_name"),
        F.substring(_clean("donor_first_name"), 1, 1).alias("first_initial"),
        F.substring("donor_zip", 1, 5).alias("zip5"), "address_number",
        donor_key().alias("donor_id"))
    parts = ["last_name", "first_initial", "zip5", "address_number"]
    for p in parts:
        person = person.where(F.col(p).isNotNull() & (F.col(p) != ""))
    out = person.groupBy(*parts).agg(F.countDistinct("donor_id").alias("key_count"),
                                     F.count(F.lit(1)).alias("lines"))
    return out.where(F.col("key_count") >= 2)


DONOR_KEY_FRAGMENTATION_SQL = f"""
with {CURRENT_ONLY},
p as (select upper(regexp_replace(donor_last_name, '^\\s+|\\s+$', '', 'g')) as last_name,
             substring(upper(regexp_replace(donor_first_name, '^\\s+|\\s+$', '', 'g')), 1, 1) as first_initial,
             substring(donor_zip, 1, 5) as zip5, address_number, {builds.KEY_SQL} as donor_id
      from current)
select last_name, first_initial, zip5, address_number, count(distinct donor_id) as key_count,
       count(*) as lines
from p where coalesce(last_name, '') <> '' and coalesce(first_initial, '') <> ''
  and coalesce(zip5, '') <> '' and coalesce(address_number, '') <> ''
group by 1, 2, 3, 4 having count(distinct donor_id) >= 2
"""


# ------------------------------------------------ giving joined to voters
def _current_keyed(current: DataFrame) -> DataFrame:
    return current.withColumn("donor_id", donor_key()).where(F.col("donor_id").isNotNull())


def giving_by_voter_party(current: DataFrame, voterfiles_df: DataFrame) -> DataFrame:
    """Dollars by the donor's registered party (agreed by all voters on the key,
    else 'MIXED'; 'NONE' when all are NULL) and the candidate's party."""
    party = F.col("PARTY_AFFILIATION")
    per_key = voterfiles_df.groupBy("donor_id").agg(
        F.count(party).alias("_known"), F.count(F.lit(1)).alias("_all"),
        F.min(party).alias("_lo"), F.max(party).alias("_hi"))
    voter_party = (F.when(F.col("_known") == 0, F.lit("NONE"))
                   .when((F.col("_known") == F.col("_all")) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
                   .otherwise(F.lit("MIXED")))
    parties = per_key.select("donor_id", voter_party.alias("voter_party"))
    lines = _current_keyed(current).join(parties, "donor_id")
    return lines.groupBy("voter_party", "candidate_party").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(amount()).alias("dollars"),
        F.countDistinct("donor_id").alias("donors"))


GIVING_BY_VOTER_PARTY_SQL = f"""
with {CURRENT_ONLY},
vf as ({builds.VOTERFILES_SQL}),
vp as (select donor_id, case when count(PARTY_AFFILIATION) = 0 then 'NONE'
                             when count(distinct PARTY_AFFILIATION) = 1 and count(PARTY_AFFILIATION) = count(*)
                             then min(PARTY_AFFILIATION) else 'MIXED' end as voter_party
       from vf group by 1),
l as (select *, {builds.KEY_SQL} as donor_id from current)
select voter_party, candidate_party, count(*) as lines, coalesce(sum(contribution_amount), 0) as dollars,
       count(distinct l.donor_id) as donors
from l join vp on l.donor_id = vp.donor_id group by 1, 2
"""


def giving_by_age_band(current: DataFrame, voterfiles_df: DataFrame,
                       width: int = AGE_BAND_WIDTH) -> DataFrame:
    """Giving of linked donors by the kept voter's age band."""
    kept = builds.one_voter_per_key(voterfiles_df).select(
        "donor_id", (F.floor(F.col("AGE") / width) * width).cast("bigint").alias("age_band"))
    lines = _current_keyed(current).join(kept, "donor_id")
    return lines.groupBy("age_band").agg(
        money_sum(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
        F.countDistinct("donor_id").alias("donors"))


GIVING_BY_AGE_BAND_SQL = f"""
with {CURRENT_ONLY},
kept as (select * from (
    select *, row_number() over (partition by donor_id order by LAST_NAME asc nulls last,
             FIRST_NAME asc nulls last, DATE_OF_BIRTH asc nulls last, SOS_VOTERID asc nulls last) as rn
    from ({builds.VOTERFILES_SQL})) where rn = 1),
l as (select *, {builds.KEY_SQL} as donor_id from current)
select cast(floor(kept.AGE / 10) * 10 as bigint) as age_band, coalesce(sum(contribution_amount), 0) as dollars,
       count(*) as gifts, count(distinct l.donor_id) as donors
from l join kept on l.donor_id = kept.donor_id group by 1
"""


def household_giving(current: DataFrame, voters: DataFrame) -> DataFrame:
    """Per household (street line and ZIP): voters, their distinct keys, and the
    current dollars given under those keys (each line once)."""
    hh = (voters.where(F.col("RESIDENTIAL_ADDRESS1").isNotNull() & F.col("RESIDENTIAL_ZIP").isNotNull())
          .groupBy("RESIDENTIAL_ADDRESS1", "RESIDENTIAL_ZIP", voter_key().alias("donor_id"))
          .agg(F.count(F.lit(1)).alias("_voters")))
    key_dollars = _current_keyed(current).groupBy("donor_id").agg(F.sum(cents(amount())).alias("_d"))
    linked = hh.join(key_dollars, "donor_id", "left")
    out = linked.groupBy("RESIDENTIAL_ADDRESS1", "RESIDENTIAL_ZIP").agg(
        F.sum("_voters").alias("voters"), F.count("donor_id").alias("voter_keys"),
        F.sum("_d").alias("_dollars"))
    return out.select("RESIDENTIAL_ADDRESS1", "RESIDENTIAL_ZIP", "voters", "voter_keys",
                      F.coalesce(from_cents(F.col("_dollars")), F.lit(0).cast(MONEY)).alias("dollars"))


HOUSEHOLD_GIVING_SQL = f"""
with {CURRENT_ONLY},
hh as (select RESIDENTIAL_ADDRESS1, RESIDENTIAL_ZIP, {_sql_key(VOTER_PARTS_SQL, 'standard')} as k
       from voter_registrations where RESIDENTIAL_ADDRESS1 is not null and RESIDENTIAL_ZIP is not null),
l as (select contribution_id, contribution_amount, {builds.KEY_SQL} as k from current)
select h.RESIDENTIAL_ADDRESS1, h.RESIDENTIAL_ZIP, count(*) as voters, count(distinct h.k) as voter_keys,
       coalesce((select sum(l.contribution_amount) from l where l.k in
                   (select k from hh h2 where h2.RESIDENTIAL_ADDRESS1 = h.RESIDENTIAL_ADDRESS1
                      and h2.RESIDENTIAL_ZIP = h.RESIDENTIAL_ZIP)), 0) as dollars
from hh h group by 1, 2
"""


def donor_turnout_comparison(filings: DataFrame, voters: DataFrame) -> DataFrame:
    """General-election turnout of voters whose key gave a positive amount,
    against all other voters.  Counts are taken per donor flag in one pass and
    then unpivoted, so voters are never multiplied by elections."""
    donor_keys = (filings.where(amount() > 0).select(donor_key().alias("_k"))
                  .where(F.col("_k").isNotNull()).distinct().withColumn("_donor", F.lit(True)))
    keyed = voters.withColumn("_k", voter_key())
    flagged = keyed.join(donor_keys, "_k", "left").withColumn(
        "is_donor", F.coalesce(F.col("_donor"), F.lit(False)))
    cols = [c for c in voters.columns if c.startswith("GENERAL_") and len(c) == len("GENERAL_2000_11_07")]
    aggs = [F.count(F.lit(1)).alias("voters")] + [F.count(c).alias(c) for c in cols]
    per = flagged.groupBy("is_donor").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.to_date(F.lit(c[len("GENERAL_"):]), "yyyy_MM_dd").alias("election_date"),
                 F.col(c).alias("voted")) for c in cols]))
    out = per.select("is_donor", "voters", stacked.alias("_e"))
    return out.select("_e.election_date", "is_donor", "voters", F.col("_e.voted").alias("voted"),
                      ratio(F.col("_e.voted"), F.col("voters")).alias("turnout"))


DONOR_TURNOUT_COMPARISON_SQL = f"""
with dk as (select distinct {builds.KEY_SQL} as k from contribution_filings
            where contribution_amount > 0 and {builds.KEY_SQL} is not null),
v as (select *, ({_sql_key(VOTER_PARTS_SQL, 'standard')}) in (select k from dk) as d0 from voter_registrations),
v2 as (select *, coalesce(d0, false) as is_donor from v)
""" + " union all ".join(f"""
select date '{d.replace('_', '-')}' as election_date, is_donor, count(*) as voters, count(GENERAL_{d}) as voted,
       count(GENERAL_{d})::double / count(*)::double as turnout from v2 group by is_donor""" for d in GENERAL_ELECTION_DATES)


def zip_giving_per_voter(current: DataFrame, voters: DataFrame) -> DataFrame:
    """Per ZIP text found among donors or voters: current dollars and donors, and
    registered voters."""
    lines = current.where(F.col("donor_zip").isNotNull()).withColumn("donor_id", donor_key())
    giving = lines.groupBy(F.col("donor_zip").alias("zip")).agg(
        F.sum(cents(amount())).alias("_d"), F.countDistinct("donor_id").alias("donors"))
    reg = (voters.where(F.col("RESIDENTIAL_ZIP").isNotNull())
           .groupBy(F.col("RESIDENTIAL_ZIP").alias("zip")).agg(F.count(F.lit(1)).alias("voters")))
    out = giving.join(reg, "zip", "full_outer")
    voters_col = F.coalesce("voters", F.lit(0)).cast("bigint")
    dollars = F.coalesce(from_cents(F.col("_d")), F.lit(0).cast(MONEY))
    return out.select("zip", dollars.alias("dollars"),
                      F.coalesce("donors", F.lit(0)).cast("bigint").alias("donors"),
                      voters_col.alias("voters"), ratio(dollars, voters_col).alias("dollars_per_voter"))


ZIP_GIVING_PER_VOTER_SQL = f"""
with {CURRENT_ONLY},
g as (select donor_zip as zip, sum(contribution_amount) as d, count(distinct {builds.KEY_SQL}) as donors
      from current where donor_zip is not null group by 1),
r as (select RESIDENTIAL_ZIP as zip, count(*) as voters from voter_registrations
      where RESIDENTIAL_ZIP is not null group by 1)
select coalesce(g.zip, r.zip) as zip, coalesce(d, 0) as dollars, coalesce(donors, 0) as donors,
       coalesce(voters, 0) as voters,
       case when coalesce(voters, 0) > 0 then coalesce(d, 0)::double / voters::double end as dollars_per_voter
from g full outer join r on g.zip = r.zip
"""


# --------------------------------------------------------- entity resolution
def donor_entity_resolution(current: DataFrame, recipes=tuple(RECIPES)) -> DataFrame:
    """Group current lines into donor entities: lines sharing any non-NULL key of
    the same recipe are linked, transitively.  entity_id is the group's smallest
    contribution_id."""
    from donorlens.operators.components import connected_components

    keys = F.array(*[F.concat(F.lit(f"{r}:"), donor_key(r)) for r in recipes])
    edges = current.select("contribution_id", F.explode(keys).alias("node"))
    comps = connected_components(current.select("contribution_id"), edges,
                                 item="contribution_id", key="node")
    return comps.select("contribution_id", F.col("component").alias("entity_id"))


# ----------------------------------------------------------- fuzzy linkage
# Common given-name nicknames and the formal name they are matched as.
NICKNAMES = {
    "BOB": "ROBERT", "BOBBY": "ROBERT", "ROB": "ROBERT", "ROBBIE": "ROBERT",
    "BILL": "WILLIAM", "BILLY": "WILLIAM", "WILL": "WILLIAM", "WILLIE": "WILLIAM",
    "JIM": "JAMES", "JIMMY": "JAMES", "JAMIE": "JAMES", "MIKE": "MICHAEL", "MIKEY": "MICHAEL",
    "DAVE": "DAVID", "DAN": "DANIEL", "DANNY": "DANIEL", "TOM": "THOMAS", "TOMMY": "THOMAS",
    "JOE": "JOSEPH", "JOEY": "JOSEPH", "CHRIS": "CHRISTOPHER", "MATT": "MATTHEW",
    "STEVE": "STEVEN", "RICK": "RICHARD", "RICH": "RICHARD", "DICK": "RICHARD",
    "CHUCK": "CHARLES", "CHARLIE": "CHARLES", "ED": "EDWARD", "EDDIE": "EDWARD",
    "TONY": "ANTHONY", "ANDY": "ANDREW", "DREW": "ANDREW", "NICK": "NICHOLAS", "KEN": "KENNETH",
    "KENNY": "KENNETH", "GREG": "GREGORY", "JEFF": "JEFFREY", "RON": "RONALD", "DON": "DONALD",
    "LARRY": "LAWRENCE", "JERRY": "GERALD", "PAT": "PATRICIA", "PATTY": "PATRICIA",
    "LIZ": "ELIZABETH", "BETH": "ELIZABETH", "BETTY": "ELIZABETH", "SUE": "SUSAN",
    "KATHY": "KATHERINE", "KATE": "KATHERINE", "KATIE": "KATHERINE", "CINDY": "CYNTHIA",
    "DEBBIE": "DEBORAH", "DEB": "DEBORAH", "JENNY": "JENNIFER", "JEN": "JENNIFER",
    "BARB": "BARBARA", "PEGGY": "MARGARET", "MAGGIE": "MARGARET", "SAM": "SAMUEL",
    "BEN": "BENJAMIN", "ALEX": "ALEXANDER", "TIM": "TIMOTHY", "JON": "JONATHAN",
    "STEPH": "STEPHANIE", "VICKY": "VICTORIA", "TERRY": "TERESA", "NANCE": "NANCY",
}
# Street-type words and their postal abbreviations.
STREET_TYPES = {
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "DRIVE": "DR", "LANE": "LN", "COURT": "CT",
    "PLACE": "PL", "BOULEVARD": "BLVD", "CIRCLE": "CIR", "TERRACE": "TER", "PARKWAY": "PKWY",
    "HIGHWAY": "HWY", "TRAIL": "TRL", "SQUARE": "SQ", "NORTH": "N", "SOUTH": "S", "EAST": "E",
    "WEST": "W", "APARTMENT": "APT",
}
LINK_THRESHOLD = 0.75


def _clean_text(col: Column) -> Column:
    """Upper case, accents stripped to ASCII letters, punctuation to spaces,
    single-spaced and trimmed."""
    up = F.upper(col)
    ascii_ = F.translate(up, "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ", "AAAAAACEEEEIIIINOOOOOUUUUY")
    return F.trim(F.regexp_replace(F.regexp_replace(ascii_, r"[^A-Z0-9 ]", " "), r"\s+", " "))


def _map_words(col: Column, mapping: dict) -> Column:
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    words = F.split(col, " ")
    return F.array_join(F.transform(words, lambda w: F.coalesce(table[w], w)), " ")


def _first_name(col: Column) -> Column:
    first_word = F.split(_clean_text(col), " ").getItem(0)
    table = F.create_map(*[F.lit(x) for kv in NICKNAMES.items() for x in kv])
    return F.coalesce(table[first_word], first_word)


def _last_name(col: Column) -> Column:
    cleaned = _clean_text(col)
    return F.trim(F.regexp_replace(cleaned, r" (JR|SR|II|III|IV)$", ""))


def _identities(df: DataFrame, first, last, zip_, city, address) -> DataFrame:
    addr = _map_words(_clean_text(F.col(address)), STREET_TYPES)
    return df.select(
        "*", _first_name(F.col(first)).alias("_first"), _last_name(F.col(last)).alias("_last"),
        F.substring(F.col(zip_), 1, 5).alias("_zip5"), _clean_text(F.col(city)).alias("_city"),
        addr.alias("_addr"), F.regexp_extract(addr, r"^(\d+)", 1).alias("_house"))


def _similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, in [0, 1]; NULL if either is NULL."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - F.levenshtein(a, b) / longest)


IDENTITY_FIELDS = ("_first", "_last", "_zip5", "_city", "_addr", "_house")


def fuzzy_identities(donor_identities: DataFrame, voters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalized donor and voter identities (prefixed ``d_`` and ``v_``); rows
    without ZIP or last name cannot be linked and are left out."""
    d = _identities(donor_identities, "donor_first_name", "donor_last_name", "donor_zip",
                    "donor_city", "donor_original_address")
    v = _identities(voters, "FIRST_NAME", "LAST_NAME", "RESIDENTIAL_ZIP", "RESIDENTIAL_CITY",
                    "RESIDENTIAL_ADDRESS1")
    usable = F.col("_zip5").isNotNull() & F.col("_last").isNotNull()
    d = d.where(usable).select("donor_id", *[F.col(c).alias("d" + c) for c in IDENTITY_FIELDS])
    v = v.where(usable).select("SOS_VOTERID", *[F.col(c).alias("v" + c) for c in IDENTITY_FIELDS])
    return d, v


def fuzzy_score() -> Column:
    """Weighted field similarity of a donor-voter pair, in [0, 1]."""
    return (0.35 * F.coalesce(_similarity(F.col("d_last"), F.col("v_last")), F.lit(0.0))
            + 0.25 * F.coalesce(_similarity(F.col("d_first"), F.col("v_first")), F.lit(0.0))
            + 0.25 * F.coalesce(_similarity(F.col("d_addr"), F.col("v_addr")), F.lit(0.0))
            + 0.15 * F.coalesce(_similarity(F.col("d_city"), F.col("v_city")), F.lit(0.0)))


def _blocks(prefix: str) -> Column:
    """Blocking keys of an identity: ZIP5 and house number; ZIP5, last-name sound
    code and first initial."""
    house = F.when(F.col(f"{prefix}_house") != "",
                   F.concat(F.lit("A:"), F.col(f"{prefix}_zip5"), F.lit(":"), F.col(f"{prefix}_house")))
    name = F.concat(F.lit("N:"), F.col(f"{prefix}_zip5"), F.lit(":"), F.soundex(f"{prefix}_last"),
                    F.lit(":"), F.substring(f"{prefix}_first", 1, 1))
    return F.explode(F.filter(F.array(house, name), lambda b: b.isNotNull())).alias("_block")


def best_links(pairs: DataFrame, threshold: float = None) -> DataFrame:
    """The best-scoring voter per donor among scored pairs, at or above ``threshold``
    (ties to the smaller voter id)."""
    threshold = LINK_THRESHOLD if threshold is None else threshold
    scored = pairs.select("donor_id", "SOS_VOTERID", fuzzy_score().alias("score")).where(
        F.col("score") >= threshold)
    best = first_per_key(scored, "donor_id", [F.col("score").desc(), F.col("SOS_VOTERID").asc()])
    return best.select("donor_id", "SOS_VOTERID", F.round("score", 4).alias("score"))


def fuzzy_donor_voter_linkage(donor_identities: DataFrame, voters: DataFrame,
                              threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Link each donor key to its most similar voter, tolerating nicknames,
    abbreviations and typos.

    Candidates come from two equi-join blocks -- same ZIP5 and house number, or
    same ZIP5, last-name sound code and first initial -- so no donor is compared
    with every voter.  Each candidate is scored by weighted field similarity
    (last name 0.35, first name 0.25, street line 0.25, city 0.15), and the best
    voter at or above ``threshold`` is kept (ties to the smaller voter id).
    """
    d, v = fuzzy_identities(donor_identities, voters)
    # A pair that meets in both blocks is scored twice and kept once; scoring before
    # any shuffle lets only pairs above the threshold leave the join.
    return best_links(d.select("*", _blocks("d")).join(v.select("*", _blocks("v")), "_block"), threshold)
