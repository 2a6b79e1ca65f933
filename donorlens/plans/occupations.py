"""Occupation labelling with ordered career rules, and the reports that tune them.

Reports on the texts themselves take the rules as a table and join it with the distinct
texts, so a text is tested once however many lines have it.  Labelling lines and totals
uses one compiled expression instead, which needs no join (see ``functions.rules``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.keys import donor_key
from donorlens.functions.rules import NO_OCCUPATION, UNKNOWN, all_matches, as_rules, first_match, first_rules, matching_rules
from donorlens.plans import builds
from donorlens.plans.giving import amount, money_sum
from donorlens.session import materialize

TOP_OCCUPATIONS = 100
COMMON_SHARE = 0.005
LEAST_SHARE = 0.001

CURRENT_ONLY = """current as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id order by filed_at desc) as rn
  from contribution_filings) where rn = 1)"""


def classify_occupations_first_match(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct occupation text (NULL included) with its first-match label,
    the deciding rule and the number of lines using it."""
    texts = filings.groupBy("donor_occupation").agg(F.count(F.lit(1)).alias("lines"))
    return (texts.join(first_rules(filings, rules), "donor_occupation", "left")
            .select("donor_occupation", F.coalesce("career", F.lit(UNKNOWN)).alias("label"), "rule_no", "lines"))


CLASSIFY_OCCUPATIONS_FIRST_MATCH_SQL = """
with occ as (select donor_occupation, count(*) as lines from contribution_filings group by 1),
m as (select donor_occupation, arg_min(career, rule_no) as career, min(rule_no) as rule_no
      from occ join career_rules r on regexp_matches(occ.donor_occupation, r.token) group by 1)
select occ.donor_occupation, coalesce(m.career, 'UNK') as label, m.rule_no, occ.lines
from occ left join m on occ.donor_occupation is not distinct from m.donor_occupation
"""


def classify_occupations_all_matches(current: DataFrame, rules) -> DataFrame:
    """(contribution_id, rule_no, career) for every current line and rule matching
    its occupation (NULL read as 'No Occupation Listed')."""
    text = F.coalesce(F.col("donor_occupation"), F.lit(NO_OCCUPATION))
    return (current.select("contribution_id", F.explode(all_matches(text, as_rules(rules))).alias("_m"))
            .select("contribution_id", "_m.rule_no", "_m.career"))


CLASSIFY_OCCUPATIONS_ALL_MATCHES_SQL = f"""
with {CURRENT_ONLY}
select c.contribution_id, r.rule_no, r.career
from current c join career_rules r
  on regexp_matches(coalesce(c.donor_occupation, 'No Occupation Listed'), r.token)
"""


def career_rule_coverage(current: DataFrame, rules) -> DataFrame:
    """Per rule: current lines it matches and lines where it is the first match."""
    rules = as_rules(rules)
    text = F.coalesce(F.col("donor_occupation"), F.lit(NO_OCCUPATION))
    per_text = current.groupBy(text.alias("_text")).agg(F.count(F.lit(1)).alias("_lines"))
    labelled = per_text.select(
        "_lines", first_match(F.col("_text"), rules)["rule_no"].alias("_first"),
        F.explode(all_matches(F.col("_text"), rules)).alias("_m"))
    counts = labelled.groupBy(F.col("_m.rule_no").alias("rule_no")).agg(
        F.sum("_lines").alias("matched_lines"),
        F.sum(F.when(F.col("_first") == F.col("_m.rule_no"), F.col("_lines"))).alias("deciding_lines"))
    spark = current.sparkSession
    table = spark.createDataFrame([(r.rule_no, r.token, r.career) for r in rules],
                                  "rule_no bigint, token string, career string")
    out = table.join(counts, "rule_no", "left")
    return out.select("rule_no", "token", "career",
                      F.coalesce("matched_lines", F.lit(0)).cast("bigint").alias("matched_lines"),
                      F.coalesce("deciding_lines", F.lit(0)).cast("bigint").alias("deciding_lines"))


CAREER_RULE_COVERAGE_SQL = f"""
with {CURRENT_ONLY},
t as (select coalesce(donor_occupation, 'No Occupation Listed') as text, count(*) as lines
      from current group by 1),
m as (select t.text, t.lines, r.rule_no from t join career_rules r on regexp_matches(t.text, r.token)),
f as (select text, min(rule_no) as first from m group by 1)
select r.rule_no, r.token, r.career, coalesce(sum(m.lines), 0) as matched_lines,
       coalesce(sum(m.lines) filter (where m.rule_no = f.first), 0) as deciding_lines
from career_rules r left join m on r.rule_no = m.rule_no left join f on m.text = f.text
group by 1, 2, 3
"""


def unclassified_occupations(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Non-NULL occupation texts of current lines that no rule matches."""
    lines = current.where(F.col("donor_occupation").isNotNull()).withColumn("donor_id", donor_key())
    per = lines.groupBy("donor_occupation").agg(F.count(F.lit(1)).alias("lines"),
                                                F.countDistinct("donor_id").alias("donors"))
    return per.join(matching_rules(lines, rules), "donor_occupation", "left_anti")


UNCLASSIFIED_OCCUPATIONS_SQL = f"""
with {CURRENT_ONLY}
select donor_occupation, count(*) as lines, count(distinct {builds.KEY_SQL}) as donors
from current c where donor_occupation is not null
  and not exists (select 1 from career_rules r where regexp_matches(c.donor_occupation, r.token))
group by 1
"""


def suggest_occupation_careers(current: DataFrame, rules: DataFrame) -> DataFrame:
    """For each occupation text that no rule matches, the most similarly written one that a rule
    does match, and its career; none if more than a fifth of the text would have to change.

    Texts are compared as upper-case words.  Cut a text into one piece more than the changes it
    may have: one piece is then unchanged in any similar text, and if it is piece i (from 0), at
    most i characters away from its place.  So pieces, two to five characters long, find all
    candidates through a join, and only those are compared in full."""
    words = F.trim(F.regexp_replace(F.upper("donor_occupation"), r"[^\p{L}\p{Nd}]+", " "))
    texts = materialize(current.where("donor_occupation is not null").groupBy("donor_occupation").agg(F.count(F.lit(1)).alias("lines"))
                        .join(first_rules(current, rules), "donor_occupation", "left")
                        .withColumn("words", words).withColumn("size", F.length("words")), "texts")
    pieces = F.expr("""if(size < 2, array(struct(words as piece, 0 as at)), flatten(transform(sequence(2, least(5, size)), n ->
        transform(sequence(0, size - n), p -> struct(substring(words, p + 1, n) as piece, p as at)))))""")
    known = (texts.where("rule_no is not null").groupBy("words", "size")
             .agg(F.min(F.struct((-F.col("lines")).alias("order"), "donor_occupation", "career")).alias("best"))
             .select("best", F.col("words").alias("known"), F.col("size").alias("known_size"), F.inline(pieces)))
    unknown = (texts.where("rule_no is null").select("words", "size", F.expr("size div 5").cast("int").alias("most")).distinct()
               .withColumn("i", F.explode(F.sequence(F.lit(0), "most")))
               .withColumn("start", F.expr("cast(i * size div (most + 1) as int)"))
               .withColumn("piece", F.expr("substring(words, start + 1, cast((i + 1) * size div (most + 1) as int) - start)")))
    near = (unknown.join(known, "piece").where("abs(at - start) <= i and abs(size - known_size) <= most")
            .withColumn("distance", F.levenshtein("words", "known")).where("distance <= most")
            .groupBy("words").agg(F.min(F.struct("distance", "best")).alias("near")))
    return (texts.where("rule_no is null").join(near, "words", "left")
            .select("donor_occupation", "lines", F.col("near.best.donor_occupation").alias("similar_to"),
                    F.col("near.best.career").alias("career"), F.col("near.distance").alias("distance")))


def giving_by_profession(current: DataFrame, rules) -> DataFrame:
    """Giving per first-match profession of each line's occupation ('UNK' if none).
    Lines are first reduced to (occupation, donor key) totals, then labelled."""
    lines = current.withColumn("donor_id", donor_key())
    per = lines.groupBy("donor_occupation", "donor_id").agg(
        F.sum(amount()).alias("_d"), F.count(F.lit(1)).alias("_n"))
    labelled = per.withColumn("profession", first_match(F.col("donor_occupation"), as_rules(rules))["career"])
    return labelled.groupBy("profession").agg(
        money_sum(F.col("_d")).alias("dollars"), F.sum("_n").alias("gifts"),
        F.countDistinct("donor_id").alias("donors"))


GIVING_BY_PROFESSION_SQL = f"""
with {CURRENT_ONLY},
occ as (select distinct donor_occupation from current where donor_occupation is not null),
fm as ({builds.FIRST_MATCH_SQL})
select coalesce(fm.label, 'UNK') as profession, coalesce(sum(contribution_amount), 0) as dollars,
       count(*) as gifts, count(distinct {builds.KEY_SQL}) as donors
from current c left join fm on c.donor_occupation = fm.donor_occupation group by 1
"""


def approx_top_occupations(current: DataFrame, top: int = TOP_OCCUPATIONS) -> DataFrame:
    """The ``top`` most frequent cleaned occupation texts (trimmed, upper case) and all
    others that make up more than COMMON_SHARE of the lines with an occupation, with
    their line counts; none has less than LEAST_SHARE.  Counts are exact: they combine
    map-side, the total is one more group among them, and the top is taken on that."""
    text = F.upper(F.regexp_replace(F.col("donor_occupation"), r"^\s+|\s+$", ""))
    counts = (current.select(text.alias("occupation"))
              .where(F.col("occupation").isNotNull() & (F.col("occupation") != ""))
              .rollup("occupation").agg(F.count(F.lit(1)).alias("lines_estimate")))
    order = [F.col("lines_estimate").desc(), F.col("occupation").asc_nulls_first()]
    first = counts.orderBy(*order).limit(max(top, round(1 / COMMON_SHARE)) + 1)  # no more texts can be common
    everything = Window.partitionBy(F.lit(0))  # only the rows of ``first``
    share = F.col("lines_estimate") / F.max("lines_estimate").over(everything)
    return (first.withColumn("share", share).withColumn("place", F.row_number().over(everything.orderBy(*order)))
            .where(F.col("occupation").isNotNull() & (F.col("share") >= LEAST_SHARE)
                   & ((F.col("place") <= top + 1) | (F.col("share") > COMMON_SHARE)))  # the total has place 1
            .select("occupation", "lines_estimate"))
