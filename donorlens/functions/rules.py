"""Ordered occupation rules, as a join and as Column expressions.

Rules are (rule_no, token, career) rows; a token is a regular expression
searched for anywhere in the text, case-sensitively unless it carries an
inline flag.  Reports over distinct texts join them with the rules table.  Builds
that label a row where it lies read the hand-kept rules once and turn them into a
single expression that runs on every executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNK"
NO_OCCUPATION = "No Occupation Listed"


@dataclass(frozen=True)
class Rule:
    rule_no: int
    token: str
    career: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rules table in rule_no order."""
    rows = rules.select("rule_no", "token", "career").orderBy("rule_no").collect()
    return [Rule(int(r.rule_no), r.token, r.career) for r in rows]


def as_rules(rules) -> list[Rule]:
    if isinstance(rules, DataFrame):
        return load_rules(rules)
    return [r if isinstance(r, Rule) else Rule(*r) for r in rules]


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _for_text(text: Column, sql: str) -> Column:
    """The SQL expression ``sql`` for the text ``t``.  As one parsed expression, thousands of rules
    are planned in seconds; inside a lambda Spark generates no code for it, so the number of
    rules is not limited by the size of a generated method."""
    return F.get(F.call_function("transform", F.array(text), F.expr(f"t -> {sql}")), F.lit(0))


def _entry(rule: Rule) -> str:
    return f"named_struct('rule_no', {rule.rule_no}L, 'career', {_quoted(rule.career)})"


def first_match(text: Column, rules, default: str = UNKNOWN) -> Column:
    """struct(rule_no, career) of the first rule whose token occurs in ``text``;
    (NULL, ``default``) when the text is NULL or nothing matches."""
    fallback = f"named_struct('rule_no', cast(null as bigint), 'career', {_quoted(default)})"
    cases = " ".join(f"when t rlike {_quoted(r.token)} then {_entry(r)}" for r in as_rules(rules))
    return _for_text(text, f"case {cases} else {fallback} end" if cases else fallback)


def first_match_label(text: Column, rules, default: str = UNKNOWN) -> Column:
    return first_match(text, rules, default)["career"]


def all_matches(text: Column, rules) -> Column:
    """Array of struct(rule_no, career) for every rule whose token occurs in ``text``,
    in rule order; empty for a NULL text."""
    cases = ", ".join(f"case when t rlike {_quoted(r.token)} then {_entry(r)} end" for r in as_rules(rules))
    return _for_text(text, f"array_compact(array({cases}))") if cases else F.array().cast(
        "array<struct<rule_no:bigint,career:string>>")


def matching_rules(texts: DataFrame, rules: DataFrame, text: str = "donor_occupation") -> DataFrame:
    """(``text``, rule_no, career) for every distinct text of ``texts`` and every row of ``rules`` whose
    token occurs in it.  The rules stay a table, which Spark sends to the texts by its size; every
    text is tested once however many lines have it."""
    spread = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small texts, much work for each
    distinct = texts.select(text).where(F.col(text).isNotNull()).distinct().repartition(spread, text)
    return distinct.join(rules.select("rule_no", "token", "career"), F.expr(f"rlike({text}, token)")).drop("token")


def first_rules(texts: DataFrame, rules: DataFrame, text: str = "donor_occupation") -> DataFrame:
    """(``text``, rule_no, career): the matching rule with the smallest number, for texts that have one."""
    return (matching_rules(texts, rules, text).groupBy(text).agg(F.min(F.struct("rule_no", "career")).alias("first"))
            .select(text, "first.*"))


# Default profession rules of the donor build: (label, patterns), tried top to
# bottom and left to right; the first pattern found in the upper-case occupation
# decides.  Spelling (including HOLLISTERR) is kept as the rule set has it.
DEFAULT_PROFESSION_RULES = [
    ("Legal", ["ATTORNEY", "ATTORNEY", "COUNCIL", "LAW", "COUNSEL", "ATTY", "PORTER WRIGHT",
               "ROETZEL & ANDRESS", "DICKINSON WRIGHT PLLC", "JONES DAY", "BRICKER & ECKLER",
               "TAFT STETTINIUS & HOLLISTERR"]),
    ("Energy", ["OIL", "GAS", "HEATING", "COOLING"]),
    ("Farming", ["FARM"]),
    ("Petcare", ["OWNER OF DOG BOARDING KENNEL"]),
    ("Student", ["STUDENT"]),
    ("Tourism", ["TRAVEL"]),
    ("Education", ["TEACHER", "SCHOOL", "UNIVERSITY", "PROF", "GUIDANCE", "PROFESSOR"]),
    ("Insurance", ["INSUR"]),
    ("Automotive", ["AUTO", "MOTOR"]),
    ("Government", ["MUNICIPAL", "CITY", "COUNTY", "GOVERN", "TOWN", "OHIO", "STATE", "DISTRICT",
                    "FEDERA", "LOBBYIST", "JUDG"]),
    ("Healthcare", ["PHARMACY", "HEALTH", "DOCT", "CHIRO", "SURGER", "NURSE", "PHYSIC", "DENTIST",
                    "OPTOM", "COUNSELOR", "COUNSELING", "HOSPIT", "CLINIC"]),
    ("Non-Profit", ["FOUNDATION"]),
    ("Technology", ["DEVELOPER", "TECH", "IT", "PROGRAMMER"]),
    ("Unemployed", ["NOT EMPLOYED", "NONE"]),
    ("Real Estate", ["REAL ESTATE", "ESTAT", "REALTY"]),
    ("Food Services", ["RESTAUR", "GROCE", "FOOD"]),
    ("Self-Employed", ["HOMEMAK", "HOUSEWIFE", "SALES"]),
    ("Sales (Generic)", ["BUSINESS OWNER"]),
    ("Finance/Accounting", ["CPA", "FINANC", "AUDITOR", "TAX", "INVEST", "WEALTH", "BANK"]),
    ("No Occupation Listed", ["No Occupation Listed", "NOT REQUIRED", "N/A", "NA"]),
    ("Professional Services", ["CONSULT", "WRITER", "THERAPIST"]),
    ("Self-Employed/Retired", ["RETIR", "SELF", "ARTIST", "NOT EMPLOYED/RETIRED"]),
    ("Industrial/Manufacturing", ["LUMBER", "ELECTR", "METAL", "MACHINE", "MANUFAC"]),
    ("Engineering, Design, Architecture", ["ENGINEER", "ARCHITECT"]),
]


def default_profession_rules() -> list[Rule]:
    """The default rule set as numbered plain-text rules (patterns are escaped)."""
    import re
    out, n = [], 0
    for label, patterns in DEFAULT_PROFESSION_RULES:
        for p in patterns:
            n += 1
            out.append(Rule(n, re.escape(p), label))
    return out
