"""Groups of near-equal shingle sets: banded MinHash families, then exact comparison inside each.

Ids whose MinHash bands agree anywhere form a family, which one task compares whole and
on full sets. Small families share a task, but each is compared by itself, so the links
do not depend on how many there are. A family beyond ``BLOCK_IDS`` members or
``BLOCK_SHINGLES`` shingles is cut into blocks and compared block by block, and once that
would copy its members more often than they have bands, bucket by bucket instead. A task
returns one link per member, not the pairs it compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.llm.components import connected_components
from rentledger.llm.storage import stage

BLOCK_IDS = 2_000
BLOCK_SHINGLES = 1_000_000
SMALL_FAMILY = 100
SHARED_TASK = 1_000
#: Comparison groups of one id: kind of group, its number, the pair of blocks, and what to compare apart inside.
TEAMS = "array<struct<kind:int,team:bigint,i:int,j:int,part:bigint>>"


def families(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Families (id, family) of ids that share a bucket, and the shared buckets' (id, key, hub).

    ``keys`` (id, key) has one row per id and band.
    """
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = stage(keys.join(hubs.drop("n"), "key").select("id", "key", "hub"), "shared-buckets")
    linked = connected_components(shared.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    return linked.withColumnRenamed("component", "family"), shared


def link_sets(sets: list[np.ndarray], least: int, alike=None) -> np.ndarray:
    """Component (smallest index) of each set, linking sets with 100 * intersection >= least * union.

    ``alike(k)``, when given, marks the sets worth comparing with set k.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    value, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    component = np.arange(n)
    for k in range(n):
        other = component != component[k]
        other[:k] = False  # compared already
        if alike is not None:
            other &= alike(k)
        if not other.any():
            continue
        lo, hi = np.searchsorted(value, sets[k]), np.searchsorted(value, sets[k], "right")
        count = hi - lo
        at = np.repeat(lo - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        both = np.bincount(owner[at], minlength=n)
        near = other & (100 * both >= least * (size + size[k] - both))
        if near.any():
            joined = np.unique(np.append(component[near], component[k]))
            component[np.isin(component, joined)] = joined[0]
    return component


def _blocks(held: DataFrame) -> DataFrame:
    """(id, kind, team, i, j, part): each member of a team once for every other block of its team."""
    sizes = (held.groupBy("kind", "team").agg(F.count("*").alias("ids"), F.sum("n").alias("total"))
             .select("kind", "team", F.when(F.col("kind") == 0, 1).otherwise(
                 F.ceil(F.greatest(F.col("ids") / BLOCK_IDS, F.col("total") / BLOCK_SHINGLES))).cast("int").alias("blocks")))
    return (held.join(sizes, ["kind", "team"])
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.when(F.col("blocks") < 2, F.array(F.lit(0))).otherwise(
                F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))))
            .select("id", "kind", "team", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "part"))


def comparison_teams(members: DataFrame, keys: DataFrame, bands: int) -> DataFrame:
    """(id, teams): the groups in which each of ``members`` (id, family, n) is compared.

    ``keys`` are the shared buckets that ``families`` gave; ``n`` is the size of the id's set.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("ids"), F.sum("n").alias("total"))
    held = stage(members.join(sizes, "family"), "families")
    small = (F.col("ids") <= SMALL_FAMILY) & (F.col("total") <= BLOCK_SHINGLES // 10)
    wide = F.greatest(F.col("ids") / BLOCK_IDS, F.col("total") / BLOCK_SHINGLES) > bands
    ids, total = held.where(small).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shared = max(1, ids // SHARED_TASK, total // BLOCK_SHINGLES)
    teams = _blocks(held.where(~wide).select(
        "id", "n", F.when(small, 0).otherwise(1).alias("kind"),
        F.when(small, F.pmod(F.xxhash64("family"), F.lit(shared))).otherwise(F.col("family")).alias("team"),
        F.when(small, F.col("family")).otherwise(0).alias("part")
    ).unionByName(held.where(wide).join(keys, "id").select(
        "id", "n", F.lit(2).alias("kind"), F.col("key").alias("team"), F.lit(0).cast("long").alias("part"))))
    return teams.groupBy("id").agg(F.collect_list(F.struct("kind", "team", "i", "j", "part")).alias("teams"))


def link_teams(sets: DataFrame, least: int, alike=None, unpack=None) -> DataFrame:
    """(id, component) of linked ids from ``sets`` (id, teams, shingles, sketch).

    ``alike(sketches)`` returns the function that ``link_sets`` takes; without it every
    pair of a team is compared. ``unpack(shingles)``, when given, makes the sets from a
    column that holds something shorter, such as the text itself.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "id"])
        ids, part = rows["id"].to_numpy(), rows["part"].to_numpy()
        sets = unpack(rows["shingles"]) if unpack else [np.asarray(s, np.int64) for s in rows["shingles"]]
        found = np.arange(len(ids))
        edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(ids))
        for a, b in zip(edges[:-1], edges[1:]):
            found[a:b] = a + link_sets(sets[a:b], least, alike(rows["sketch"].iloc[a:b]) if alike else None)
        moved = found != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[found[moved]]})

    links = (sets.select("id", "shingles", "sketch", F.explode("teams").alias("t")).select("id", "shingles", "sketch", "t.*")
             .groupBy("kind", "team", "i", "j").applyInPandas(compare, "a long, b long"))
    return connected_components(stage(links, "near-links"))
