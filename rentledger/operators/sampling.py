"""Reproducible random selection.

Every draw is a keyed hash (``functions.draws.uniform``), so a choice depends on
the seed and the row's key only, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentledger.functions.draws import uniform
from rentledger.operators.ids import number_rows
from rentledger.operators.joins import small_side


def sample_n(df: DataFrame, n: int, key: str, seed: int, salt: str = "sample") -> DataFrame:
    """Exactly ``min(n, distinct keys)`` rows with distinct keys, each key equally likely.

    The keys with the ``n`` smallest draws, ties broken by the key. ``dense_rank() <= n``
    plans a partial ``WindowGroupLimit`` in every task, so only about ``n`` rows per task
    reach the final ranking; repeated rows of one key share a rank and are reduced to
    one afterwards, without shuffling the whole input.
    """
    u = uniform(seed, salt, key)
    ranked = df.withColumn("__rank", F.dense_rank().over(Window.orderBy(u, F.col(key))))
    return ranked.where(F.col("__rank") <= n).dropDuplicates([key]).drop("__rank")


def sample_per_group(groups: DataFrame, group_cols: list[str], candidates: DataFrame, key: str,
                     n: int, seed: int, salt: str = "group_sample") -> DataFrame:
    """For every group, ``min(n, candidates)`` distinct candidates, each equally likely.

    Pairing every group with every candidate would cost groups x candidates. The
    candidates are instead numbered 0 .. c-1 by key (distributed numbering), and
    each group draws slot positions with keyed draws, without replacement: draw
    ``j`` picks uniformly among the ``c - j`` slots not yet taken. The slots are then
    equi-joined to the numbered candidates, so the work is groups x n + candidates.
    Draws are independent across groups; one candidate may serve several groups.
    """
    numbered = number_rows(candidates.select(key).dropDuplicates(), [key], "__slot", start=-1)
    c = numbered.select(F.count(F.lit(1))).scalar()
    k = F.least(F.lit(n), c)
    g = groups.select(*group_cols).dropDuplicates()
    # For each group and draw index j < min(n, c): a raw position r_j in [0, c - j).
    seq = F.when(k > 0, F.sequence(F.lit(0).cast("bigint"), (k - 1).cast("bigint")))
    draws = g.select(*group_cols, F.explode(seq).alias("__j"))
    raw = F.floor(uniform(seed, salt, *group_cols, "__j") * (c - F.col("__j"))).cast("bigint")
    draws = draws.withColumn("__r", raw)
    # Map raw positions to distinct slots (sequential selection without replacement):
    # slot_j is the r_j-th slot, counting from 0, that earlier draws left free.
    picked = draws.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("__j", "__r"))).alias("__d"))
    to_slots = F.aggregate(
        F.col("__d"),
        F.array().cast("array<bigint>"),
        lambda acc, d: F.concat(acc, F.array(F.aggregate(
            F.array_sort(acc), d["__r"], lambda pos, taken: F.when(taken <= pos, pos + 1).otherwise(pos)
        ))),
    )
    slots = picked.select(*group_cols, F.explode(to_slots).alias("__slot"))
    # Few candidates means each slot is drawn by many groups; the size-checked broadcast keeps
    # those hot slots from landing in one task. Many candidates spread the draws evenly.
    return slots.join(small_side(numbered), "__slot").select(*group_cols, key)


def assign_member(df: DataFrame, key: str, pool: DataFrame, member: str, seed: int,
                  out: str | None = None, per_row: bool = True, salt: str = "member") -> DataFrame:
    """Attach a pool member to each row, every member equally likely, drawn per row by key.

    The pool is numbered 0 .. p-1 and each row draws a position, then an equi-join
    fetches the member: no cross join. With ``per_row=False`` all rows share one
    draw. An empty pool gives NULL.
    """
    numbered = number_rows(pool.select(member).dropDuplicates(), [member], "__slot", start=-1)
    p = numbered.select(F.count(F.lit(1))).scalar()
    u = uniform(seed, salt, key) if per_row else uniform(seed, salt)
    pos = F.when(p > 0, F.floor(u * p).cast("bigint"))
    members = small_side(numbered.withColumnRenamed(member, out or member))
    return df.withColumn("__slot", pos).join(members, "__slot", "left").drop("__slot")
