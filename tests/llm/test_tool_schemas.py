"""Arguments of tool calls against their tools' schemas. The calls are made up for the test."""

import json

from rentledger.llm.tool_calls import link_tool_calls

VALUES = {"string": ["", "5", "true", "{}"], "integer": [0, -7, 10**25], "number": [1.5, 1e300], "boolean": [True, False],
          "array": [[], [1, "a"]], "object": [{}, {"z": 1}], None: [None]}
ACCEPTS = {"string": {"string"}, "integer": {"integer"}, "number": {"integer", "number"}, "boolean": {"boolean"},
           "array": {"array"}, "object": {"object"}}


def problems(spark, cases, tools, columns):
    calls = spark.createDataFrame([(1, k, str(k), name, json.dumps(given)) for k, (name, given) in enumerate(cases)],
                                  "conv_id long, turn long, call_id string, name string, arguments string")
    results = calls.selectExpr("conv_id", "turn", "call_id", "'ok' AS content")
    found = link_tool_calls(calls, results, spark.createDataFrame(tools, columns)).collect()
    return [r.problem for r in sorted(found, key=lambda r: int(r.call_id))]


def test_each_type_takes_its_own_values_only(spark):
    cases = [(f"f-{wanted}", {"x": v}, kind in ACCEPTS[wanted]) for wanted in ACCEPTS for kind, vs in VALUES.items() for v in vs]
    found = problems(spark, [c[:2] for c in cases], [(f"f-{t}", "x", t, True) for t in ACCEPTS],
                     "name string, parameter string, type string, required boolean")
    assert found == [None if good else "wrong type" for *_, good in cases]


def test_allowed_values_and_results_of_other_calls(spark):
    cases = [("f", {"unit": "km"}), ("f", {"unit": "mile"}), ("f", {"unit": {"$result": "0"}}), ("f", {}), ("f", {"unit": 3})]
    found = problems(spark, cases, [("f", "unit", "string", False, ['"km"', '"m"'])],
                     "name string, parameter string, type string, required boolean, allowed array<string>")
    assert found == [None, "value not allowed", None, None, "wrong type"]
