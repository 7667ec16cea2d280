"""Link tool calls in conversations to their results, in an order that respects their dependencies.

A call may use another call's result by naming it, ``{"$result": "<call id>"}``, anywhere
in its arguments. Everything is joins and SQL functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.llm.storage import stage

_USES = r'"\$result":"([^"\\]+)"'
#: Parameter types, and how Spark names the values of each.
TYPES = {"string": "STRING", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
         "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}
#: Turns numbered in one group; longer conversations are numbered group by group.
TURNS_AT_ONCE = 10_000


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no spaces; null for text that isn't JSON."""
    return F.to_json(F.try_parse_json(json))


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that use no other, else one more than the deepest they use.

    Calls in a cycle, or behind one, have no row. There are as many steps as the longest chain has calls.
    """
    ids = calls.select("conv_id", "call_id")
    uses = stage(calls.select("conv_id", "call_id", F.explode(F.array_distinct(
        F.regexp_extract_all("canonical", F.lit(_USES), F.lit(1)))).alias("used"))
        .join(ids.withColumnRenamed("call_id", "used"), ["conv_id", "used"]), "call-uses")
    done = stage(ids.join(uses, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), "call-levels")
    level = 0
    while True:
        waiting = uses.join(done.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
        ready = (waiting.join(done.select("conv_id", F.col("call_id").alias("used"), F.lit(1).alias("known")),
                              ["conv_id", "used"], "left")
                 .groupBy("conv_id", "call_id").agg(F.count("*").alias("n"), F.count("known").alias("known")).where("n = known"))
        level += 1
        new = stage(ready.select("conv_id", "call_id", F.lit(level).alias("level")), "call-levels")
        if new.isEmpty():
            return done
        done = done.unionByName(new)


def _positions(ranked: DataFrame) -> DataFrame:
    """(conv_id, call_id, position) from ``ranked`` (conv_id, call_id, level, turn), counting each conversation from 1.

    Calls are numbered inside blocks of a level's turns, then moved on by the size of the
    blocks before, so no task sorts a whole long conversation.
    """
    block = ["conv_id", "level", "block"]
    placed = ranked.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(-(1 << 62))))
    before = Window.partitionBy("conv_id").orderBy("level", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*block).agg(F.count("*").alias("n"))
               .select(*block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (placed.withColumn("place", F.row_number().over(Window.partitionBy(*block).orderBy("turn", "call_id")))
            .join(offsets, block).select("conv_id", "call_id", (F.col("offset") + F.col("place")).alias("position")))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: (conv_id, call_id, position, name, problem, record).

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text); ``results`` has
    conv_id, turn, call_id and content; ``parameters`` has name, parameter, type (one
    of ``TYPES``) and required, one row per parameter of each tool, and may have ``allowed``,
    an array of the values a parameter may take, as canonical JSON. Other columns are ignored.

    ``position`` counts a conversation's calls from 1, used calls first, then by turn.
    ``record`` is canonical JSON of the call and its result. ``problem`` is null for a
    sound call, or the first that holds of: ``bad json`` (arguments are null or not an
    object), ``unknown tool``, ``missing parameter``, ``unknown parameter``, ``wrong type``
    (JSON null has none of the types), ``value not allowed``, ``cycle`` (the call depends on itself; placed last), ``no result``. Of repeated calls or results with
    one id in a conversation, the earliest counts. Rows without conv_id or call_id are left out.
    """
    key = ["conv_id", "call_id"]

    def earliest(df: DataFrame, *columns: str) -> DataFrame:
        row = F.min(F.struct("turn", *columns)).alias("row")
        return df.dropna(subset=key).groupBy(*key).agg(row).select(*key, "row.*")

    called = stage(earliest(calls, "name", "arguments").withColumn("canonical", canonical(F.col("arguments"))), "calls")
    given = F.when(F.col("canonical").startswith("{"), F.from_json("canonical", "map<string,variant>"))
    allowed = F.col("allowed") if "allowed" in parameters.columns else F.lit(None).cast("array<string>").alias("allowed")
    tools = parameters.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required", allowed)).alias("parameters"))
    answered = earliest(results, "content").select(*key, F.col("content"), F.lit(True).alias("answered"))

    def breaks(p: Column, rule) -> Column:
        """Whether a value was given for ``p`` that is no other call's result and for which ``rule`` holds."""
        value = F.try_element_at("given", p["parameter"])
        return F.coalesce(~F.to_json(value).startswith('{"$result"') & rule(value), F.lit(False))

    def wrong_type(p: Column) -> Column:
        kinds = F.create_map(*[F.lit(f"^({v})$" if k else v) for pair in TYPES.items() for k, v in enumerate(pair)])
        return breaks(p, lambda value: ~F.regexp(F.schema_of_variant(value), F.try_element_at(kinds, p["type"])))

    def not_allowed(p: Column) -> Column:
        return breaks(p, lambda value: ~F.array_contains(p["allowed"], F.to_json(value)))

    names = F.transform("parameters", lambda p: p["parameter"])
    problem = (F.when(F.col("given").isNull(), "bad json").when(F.col("parameters").isNull(), "unknown tool")
               .when(F.exists("parameters", lambda p: p["required"] & ~F.array_contains(F.map_keys("given"), p["parameter"])),
                     "missing parameter")
               .when(F.size(F.array_except(F.map_keys("given"), names)) > 0, "unknown parameter")
               .when(F.exists("parameters", wrong_type), "wrong type")
               .when(F.exists("parameters", not_allowed), "value not allowed").when(F.col("level").isNull(), "cycle")
               .when(F.col("answered").isNull(), "no result"))
    record = F.to_json(F.struct(F.try_parse_json("canonical").alias("arguments"), F.col("call_id").alias("id"), "name",
                                F.col("content").alias("result")))
    levels = _levels(called)
    ranked = called.select(*key, "turn").join(levels, key, "left").withColumn("level", F.coalesce("level", F.lit(1 << 30)))
    return (called.join(answered, key, "left").join(levels, key, "left").join(_positions(ranked), key)
            .join(tools, "name", "left").withColumn("given", given)
            .select(*key, "position", "name", problem.alias("problem"), record.alias("record")))
