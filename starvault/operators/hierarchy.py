"""Management chains: each employee's path of managers up to the top, by pointer doubling.

Every employee starts with its direct manager as the furthest known ancestor. In each
round an unfinished employee borrows its ancestor's own path, so the known path doubles
and the number of rounds is the logarithm of the deepest chain, each round one join. A
path that repeats an employee, or passes through the employee itself, is a cycle: its
top manager, depth and chain are NULL. A manager id that names no employee ends the
chain at the employee who names it.

The state is checkpointed every round (to the session's shared checkpoint folder), so the
lineage stays short however deep the hierarchy is and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reporting_chain(employee: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(employee_id, top_manager_id, depth, chain)`` for every employee id."""
    people = employee.select("employee_id", "reports_to").where(F.col("employee_id").isNotNull()).distinct()
    ids = people.select(F.col("employee_id").alias("_mid"))
    # A manager id counts only if it names an existing employee.
    parent = (
        people.join(ids, people.reports_to == ids._mid, "left")
        .groupBy("employee_id")
        .agg(F.max("_mid").alias("parent"))
    )
    state = parent.select(
        "employee_id",
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNull(), F.array().cast("array<bigint>"))
        .otherwise(F.array(F.col("parent")))
        .alias("path"),
        F.col("parent").isNull().alias("done"),
        F.lit(False).alias("cycle"),
    )
    for i in range(max_rounds):
        state = state.checkpoint()
        active = state.where(~F.col("done") & ~F.col("cycle"))
        if active.limit(1).count() == 0:
            break
        lookup = state.select(
            F.col("employee_id").alias("_a"),
            F.col("anc").alias("_a_anc"),
            F.col("path").alias("_a_path"),
            F.col("done").alias("_a_done"),
            F.col("cycle").alias("_a_cycle"),
        )
        stepped = state.join(lookup, state.anc == lookup._a, "left")
        extend = ~F.col("done") & ~F.col("cycle")
        new_path = F.when(extend, F.concat("path", "_a_path")).otherwise(F.col("path"))
        looped = F.array_contains(new_path, F.col("employee_id")) | (
            F.size(F.array_distinct(new_path)) < F.size(new_path)
        )
        state = stepped.select(
            "employee_id",
            F.when(extend & (F.size("_a_path") > 0), F.col("_a_anc")).otherwise(F.col("anc")).alias("anc"),
            new_path.alias("path"),
            F.when(extend, F.col("_a_done")).otherwise(F.col("done")).alias("done"),
            (F.col("cycle") | (extend & (looped | F.col("_a_cycle")))).alias("cycle"),
        )
    else:
        raise RuntimeError(f"management chains did not resolve in {max_rounds} rounds")
    return state.select(
        "employee_id",
        F.when(F.col("cycle"), None).otherwise(F.coalesce("anc", "employee_id")).alias("top_manager_id"),
        F.when(F.col("cycle"), None).otherwise(F.size("path")).cast("int").alias("depth"),
        F.when(F.col("cycle"), None).otherwise(F.col("path")).alias("chain"),
    )


def teams(employee: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(employee_id, member_id)`` for every employee and each member of the team below, itself included.

    Members are all from whom following managers leads to the employee, each once, also in a
    loop of managers, whose members are in each other's teams. Every round joins the known
    pairs with themselves, so the reach doubles; pairs are checkpointed like the chains above.
    """
    people = employee.select("employee_id", "reports_to").where(F.col("employee_id").isNotNull()).distinct()
    ids = people.select("employee_id").distinct()
    own = ids.select("employee_id", F.col("employee_id").alias("member_id"))
    direct = people.select(F.col("reports_to").alias("employee_id"), F.col("employee_id").alias("member_id"))
    pairs = own.unionByName(direct.join(ids, "employee_id", "left_semi")).distinct().checkpoint()
    known = pairs.count()
    for _ in range(max_rounds):
        below = pairs.select(F.col("employee_id").alias("_via"), F.col("member_id").alias("_member"))
        reached = pairs.where("employee_id <> member_id").join(below, F.col("member_id") == F.col("_via"))
        pairs = pairs.unionByName(reached.select("employee_id", F.col("_member").alias("member_id"))).distinct().checkpoint()
        before, known = known, pairs.count()
        if known == before:
            return pairs
    raise RuntimeError(f"teams did not resolve in {max_rounds} rounds")
