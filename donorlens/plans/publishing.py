"""Public tables that do not give away what a few people gave.

Rows with few donors are hidden.  That is not enough: totals are published too, so a hidden row
could be had by subtracting the shown ones.  Think of every ZIP code (and of all together) as a
node, of every cycle (and of all together) as another, and of a hidden row as a link between its
two.  The sums of a node's rows are known, so a hidden row follows from the shown ones exactly
where its link is a bridge: the only connection between what lies on its two sides.  So further
rows are hidden until no row with few donors is a bridge, and none that is not needed for that.

A ZIP code matters to the others only by which of its cycles are hidden.  There are few such
patterns however many ZIP codes there are, so the graph that is examined stays small.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.money import cents, from_cents
from donorlens.plans.giving import with_key_and_cycle
from donorlens.session import materialize

FEWEST_DONORS = 10
ALL = 0  # stands for all cycles together


def zip_cycle_totals(current: DataFrame) -> DataFrame:
    """(zip, cycle, donors, cents) per ZIP code and cycle, with NULL for all of them together."""
    gifts = with_key_and_cycle(current).where("donor_id is not null and cycle is not null and contribution_amount > 0")
    return (gifts.select(F.substring("donor_zip", 1, 5).alias("zip"), "cycle", "donor_id", cents(F.col("contribution_amount")).alias("cents"))
            .groupBy("zip", "cycle", "donor_id").agg(F.sum("cents").alias("cents"))
            .cube("zip", "cycle").agg(F.countDistinct("donor_id").alias("donors"), F.sum("cents").alias("cents")))


def bridges(rows: list[set[int]]) -> set[tuple[int, int]]:
    """(row, column) of the hidden cells that follow from the shown ones; ``rows`` has the hidden columns of each row."""
    near = defaultdict(list)
    for row, columns in enumerate(rows):
        for column in columns:
            near["row", row].append(("column", column))
            near["column", column].append(("row", row))
    seen, found = {}, set()

    def earliest(node, origin):
        """The earliest node seen that ``node`` reaches without the link it was reached by.  A path
        visits each column once, so the calls are never deeper than twice the columns."""
        seen[node] = reach = len(seen)
        for other in near[node]:
            if other in seen:
                reach = reach if other == origin else min(reach, seen[other])
                continue
            beyond = earliest(other, node)
            if beyond > seen[node]:
                ends = dict((node, other))
                found.add((ends["row"], ends["column"]))
            reach = min(reach, beyond)
        return reach

    for node in list(near):
        if node not in seen:
            earliest(node, None)
    return found


def hidden_patterns(table: DataFrame) -> list[tuple[set[int], set[int]]]:
    """(hidden columns, columns with few donors) of the ZIP codes with hidden rows.  Two ZIP codes with one
    pattern connect all its columns in two ways, and more of them change nothing, so two are listed at most."""
    column = F.coalesce("cycle", F.lit(ALL))
    found = (table.where("hidden").groupBy("zip").agg(F.sort_array(F.collect_list(column)).alias("hidden"),
                                                      F.sort_array(F.collect_list(F.when(F.col("small"), column))).alias("small"))
             .groupBy("hidden", "small").agg(F.count(F.lit(1)).alias("n")).orderBy("hidden", "small").collect())
    return [(set(r.hidden), set(r.small)) for r in found for _ in range(min(r.n, 2))]


def given_away(patterns: list[tuple[set[int], set[int]]]) -> bool:
    """Whether a row with few donors follows from the shown rows."""
    return any(column in patterns[row][1] for row, column in bridges([hidden for hidden, _ in patterns]))


def rows_to_hide(table: DataFrame) -> list[tuple[str | None, int | None]]:
    """(zip, cycle) of further rows to hide, so that no row with few donors follows from shown ones.

    Hiding the totals of all ZIP codes together always suffices.  Rather than these, it hides rows of
    a few ZIP codes with little money: starting from all of them, it shows again what it can,
    the largest amounts first."""
    patterns = hidden_patterns(table.where("zip is not null"))
    shown = table.where("zip is not null").groupBy("zip").agg(F.max("hidden").alias("any")).where("not any").select("zip")
    least = (table.where("cycle is not null").join(shown, "zip").groupBy("cycle")
             .agg(F.min(F.struct("cents", "zip"))["zip"].alias("zip")).select("zip").distinct())  # a row for each cycle at most
    cells = table.where("zip is null").unionByName(table.join(F.broadcast(least), "zip", "left_semi")).collect()
    rows = defaultdict(lambda: (set(), set()))
    for c in cells:
        rows[c.zip][0].add(c.cycle or ALL)
        if c.small:
            rows[c.zip][1].add(c.cycle or ALL)
    patterns += rows.values()
    hidden = []
    for c in sorted((c for c in cells if not c.small), key=lambda c: (-c.cents, c.zip or "", c.cycle or ALL)):
        rows[c.zip][0].remove(c.cycle or ALL)
        if given_away(patterns):
            rows[c.zip][0].add(c.cycle or ALL)
            hidden.append((c.zip, c.cycle))
    return hidden


def protected_totals(current: DataFrame, fewest: int = FEWEST_DONORS) -> DataFrame:
    """The totals with small (fewer than ``fewest`` donors) and hidden.

    A ZIP code with one small row gets a second hidden one, its cycle with the least money, since
    its own total would give the first away.  The rest is left to ``rows_to_hide``."""
    own = Window.partitionBy("zip")
    second = F.row_number().over(own.orderBy("small", F.col("cycle").isNull(), "cents", "cycle")) == 1
    alone = F.col("zip").isNotNull() & (F.sum(F.col("small").cast("int")).over(own) == 1)
    table = materialize(zip_cycle_totals(current).withColumn("small", F.col("donors") < fewest)
                        .withColumn("hidden", F.col("small") | (alone & second)), "totals")
    more = table.sparkSession.createDataFrame(rows_to_hide(table), "more_zip string, more_cycle int")
    same = F.col("zip").eqNullSafe(F.col("more_zip")) & F.col("cycle").eqNullSafe(F.col("more_cycle"))
    return (table.join(F.broadcast(more), same, "left")  # a few rows for each cycle at most
            .withColumn("hidden", F.col("hidden") | F.coalesce(F.col("more_zip").isNotNull() | F.col("more_cycle").isNotNull(), F.lit(False))))


def public_zip_giving(protected: DataFrame) -> DataFrame:
    """The table to publish.  Fails if a row with few donors is shown or follows from shown rows."""
    if protected.where("small and not hidden").limit(1).count() or given_away(hidden_patterns(protected)):
        raise ValueError("the table would give away what a few donors gave")
    shown = lambda column: F.when(~F.col("hidden"), column)
    return protected.select("zip", "cycle", shown(F.col("donors")).alias("donors"), shown(from_cents(F.col("cents"))).alias("dollars"))
