"""Tests for tool call linking, ordering, validation and serialization, on synthetic chat turns."""

import json
import re
from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit, parse_json, spark_partition_id

from jobsift.llm.tool_calls import canonical_json, link_tool_calls, schema_errors
from tests.llm.builders import table

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["c", 1]},
        "mode": {"const": {"a": 1, "b": 2}},
        "stops": {
            "maxItems": 2,
            "items": {"required": ["at"], "additionalProperties": {"type": "number"}},
        },
    },
}


def make_tool_call(
    id_: str | None, *deps: str, name: str = "any", arguments: str = ""
) -> dict:
    arguments = arguments or json.dumps({"in": [f"${{{dep}}}" for dep in deps]})
    return {"id": id_, "name": name, "arguments": arguments}


def run_link_tool_calls(spark, rows, **options):
    schemas = [
        ("any", "{}"),
        ("any", "not JSON"),
        ("weather", json.dumps(TOOL_SCHEMA)),
        (None, None),
    ]
    conflicting_columns = {
        name: lit(name) for name in ("event", "kind", "name", "calls", "position")
    }
    messages_df = table(spark, MESSAGES_SCHEMA, rows).withColumns(conflicting_columns)
    tools_df = table(spark, "name string, parameters string", schemas)
    return link_tool_calls(messages_df, tools_df, **options)


@pytest.fixture(scope="module")
def linked(spark) -> dict:
    non_canonical_json = (
        '{ "days": 2.0, "city": "K\\u00f6ln", "stops": [{"z": 1, "at": 2}] }'
    )
    invalid_calls = [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "b"),
        make_tool_call("d", "nowhere"),
        make_tool_call("e", "later"),
        make_tool_call("d", name="unheard"),
        make_tool_call(None, arguments="{oops"),
        make_tool_call("f", name="weather", arguments='{"days": 9}'),
    ]
    rows = [
        (1, 0, "user", "Weather?"),
        (1, 0, "user", "Weather?"),
        (1, 1, "tool", "B", None, "b"),
        (
            1,
            2,
            "assistant",
            "Wait.",
            [
                make_tool_call("c", "a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("a"),
                make_tool_call("d"),
            ],
        ),
        (1, 3, "tool", "D", None, "d"),
        (1, 4, "tool", "C", None, "c"),
        (
            1,
            5,
            "assistant",
            None,
            [
                make_tool_call("w", name="weather", arguments=non_canonical_json),
                make_tool_call("e", "c"),
            ],
        ),
        (1, 6, "tool", "A", None, "a"),
        (1, 7, "tool", 'Say "sun"\n', None, "w"),
        (2, 0, "assistant", "", invalid_calls),
        *((2, 1, "tool", "first", None, id_) for id_ in "abcdef"),
        (2, 2, "tool", "again", None, "f"),
        (2, 3, "tool", "stray", None, "w"),
        (2, 4, "assistant", "", [make_tool_call("later")]),
        (None, None, None, None),
        (None, 1, "tool", "x" * 2_000_000),
        (None, 1, "assistant", None, [None, {"id": "n", "name": "any"}]),
    ]
    events_by_conv = {}
    for row in sorted(
        run_link_tool_calls(spark, rows).collect(), key=lambda row: row.position
    ):
        events_by_conv.setdefault(row.conv_id, []).append(row)
    return events_by_conv


def test_orders_calls_after_dependencies_and_results_after_calls(linked):
    order = " ".join(f"{row.kind}:{row.call_id or row.turn}" for row in linked[1])
    assert order == (
        "message:0 message:2 call:a call:d result:a result:d call:b result:b call:c result:c"
        " call:w call:e result:w"
    )
    assert [row.position for row in linked[1]] == list(range(13))
    assert {row.call_id: row.faults for row in linked[1] if row.faults} == {
        "e": ["unanswered"]
    }


def test_json_is_canonical(linked):
    assert [linked[1][n].json for n in (0, 10, 12)] == [
        '{"content":"Weather?","role":"user","type":"message"}',
        '{"arguments":{"city":"Köln","days":2,"stops":[{"at":2,"z":1}]},"call_id":"w",'
        '"name":"weather","role":"assistant","type":"call"}',
        '{"call_id":"w","content":"Say \\"sun\\"\\n","name":"weather","role":"tool",'
        '"type":"result"}',
    ]
    options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    texts = [row.json for rows in linked.values() for row in rows]
    assert all(json.dumps(json.loads(text), **options) == text for text in texts)


def test_reports_all_faults_without_dropping_rows(linked):
    assert len(linked[2]) == 17
    assert [
        (row.kind, row.call_id, *row.faults) for row in linked[2] if row.faults
    ] == [
        ("call", "d", "unknown_reference"),
        ("call", "e", "forward_reference"),
        ("call", "d", "duplicate_id", "unknown_tool"),
        ("call", None, "missing_id", "unanswered", "invalid_json"),
        ("call", "f", "maximum:$.days", "required:$.city"),
        ("result", "f", "duplicate_result"),
        *(("call", id_, "cyclic_reference") for id_ in "abc"),
        ("result", "w", "orphan"),
        ("call", "later", "unanswered"),
    ]


def test_handles_nulls_ties_and_very_long_text(linked):
    rows = linked[None]
    assert [row.position for row in rows] == [0, 1, 2, 3]
    assert rows[0].json == '{"type":"message"}'
    assert (
        max(len(json.loads(row.json).get("content", "")) for row in rows) == 2_000_000
    )
    assert [
        json.loads(row.json)["arguments"] for row in rows if row.kind == "call"
    ] == [{}, {}]


def test_validates_top_level_and_nested_schema_keywords(spark):
    cases = {
        '{"city": "Oslo", "days": null, "unit": 1, "mode": {"b": 2, "a": 1}}': [],
        '{"city": 5, "days": "3"}': ["type:$.city", "type:$.days"],
        '{"city": "X", "days": 0.5}': [
            "minLength:$.city",
            "minimum:$.days",
            "type:$.days",
        ],
        '{"city": null, "unit": "1", "mode": 1}': [
            "const:$.mode",
            "enum:$.unit",
            "type:$.city",
        ],
        '{"city": "Lisbon", "a.b": 1}': ["maxLength:$.city", "unexpected:$.a.b"],
        '{"city": "Rome", "stops": [{"at": 1}, {"on": "x"}, 3]}': [
            "maxItems:$.stops",
            "required:$.stops[1].at",
            "type:$.stops[1].on",
        ],
        "[]": ["type:$"],
    }
    values_df = table(spark, "value string", [(value,) for value in cases])
    errors = schema_errors(
        parse_json("value"), parse_json(lit(json.dumps(TOOL_SCHEMA)))
    )
    assert dict(values_df.select("value", errors).collect()) == cases


def test_reports_unsupported_schema_keywords(spark):
    cases = [
        ("x", {"pattern": "^a"}, ["pattern:$"]),
        (
            {"n": 0},
            {"properties": {"n": {"exclusiveMinimum": 0}}},
            ["exclusiveMinimum:$.n"],
        ),
        *(
            (1, {name: [{"type": "string"}]}, [f"{name}:$"])
            for name in ("anyOf", "oneOf", "allOf")
        ),
        ([1], {"items": {"$ref": "#/$defs/a"}, "$defs": {"a": False}}, ["$ref:$[0]"]),
        ([1], {"items": [{"type": "string"}]}, ["items:$"]),
        ([1], {"prefixItems": [{}], "items": False}, ["prefixItems:$"]),
        (
            {"a": 1},
            {"patternProperties": {"a": {}}, "additionalProperties": False},
            ["patternProperties:$"],
        ),
        ({"pattern": 1}, {"title": "T", "properties": {"pattern": {"default": 2}}}, []),
        ({}, {"properties": {"absent": {"pattern": "^a"}}}, []),
    ]
    rows = [(n, *map(json.dumps, case[:2])) for n, case in enumerate(cases)]
    errors = schema_errors(parse_json("value"), parse_json("schema"))
    actual = dict(
        table(spark, "n int, value string, schema string", rows)["n", errors].collect()
    )
    for n, (_, _, expected) in enumerate(cases):
        assert actual[n] == [f"unsupported_keyword:{error}" for error in expected]


def test_orders_large_conversation_across_partitions_without_python_udfs(
    spark, as_if_large
):
    rng, rows, deps = Random(0), [], {}
    for turn in range(300):
        ids = [f"{turn}.{n}" for n in range(5)]
        deps |= {
            id_: rng.sample(ids[:n], rng.randint(0, n)) for n, id_ in enumerate(ids)
        }
        calls = [make_tool_call(id_, *deps[id_]) for id_ in rng.sample(ids, 5)]
        rows.append((7, turn, "assistant", None, calls))
        rows += [(7, rng.randrange(300), "tool", "done", None, id_) for id_ in ids]
    result_df = run_link_tool_calls(spark, rows).withColumn(
        "task", spark_partition_id()
    )
    events = result_df.collect()
    assert sorted(row.position for row in events) == list(range(3_000))
    assert not any(row.faults for row in events)
    positions = {(row.kind, row.call_id): row.position for row in events}
    for id_, dep_ids in deps.items():
        assert all(
            positions["result", dep_id] < positions["call", id_] for dep_id in dep_ids
        )
        assert (
            positions["call", id_]
            < positions["result", id_]
            < 10 * (int(float(id_)) + 1)
        )
    assert max(Counter(row.task for row in events).values()) < 1_000
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def reference_links(rows: list[tuple]) -> list[tuple]:
    """Return the ordered (turn, kind, call ID, faults) events of one acyclic conversation."""
    call_info, events, answered = {}, [], set()
    for _, turn, _, _, calls, _ in rows:
        levels = dict.fromkeys([call["id"] for call in calls], 0)
        deps = {
            call["id"]: re.findall(r"\$\{(\w+)\}", call["arguments"]) for call in calls
        }
        for id_ in [*levels] * len(levels):
            levels[id_] = max([1 + levels.get(dep, -1) for dep in deps[id_]], default=0)
        call_info |= {
            (turn, id_): (levels[id_], n, deps[id_]) for n, id_ in enumerate(levels)
        }

    def resolve_call_turn(id_: str, turn: int) -> int | None:
        turns = sorted(t for t, call_id in call_info if call_id == id_)
        return max([t for t in turns if t <= turn] or turns[:1], default=None)

    for _, turn, role, text, _, id_ in sorted(rows, key=lambda row: row[1]):
        if role != "tool":
            events += [((turn, -1), turn, "message", None, [])] * bool(text)
        elif (call_turn := resolve_call_turn(id_, turn)) is None:
            events.append(((turn, -1), turn, "result", id_, ["orphan"]))
        else:
            level, index, _ = call_info[call_turn, id_]
            faults = ["duplicate_result"] * ((call_turn, id_) in answered)
            events.append(
                ((call_turn, level, 1, index, turn), turn, "result", id_, faults)
            )
            answered.add((call_turn, id_))
    for (turn, id_), (level, index, deps) in call_info.items():
        dep_turns = [resolve_call_turn(dep, turn) for dep in deps]
        faults = ["unanswered"] * ((turn, id_) not in answered)
        faults += ["unknown_reference"] * (None in dep_turns)
        faults += ["forward_reference"] * any((t or 0) > turn for t in dep_turns)
        events.append(((turn, level, 0, index), turn, "call", id_, faults))
    return [event[1:] for event in sorted(events)]


def test_random_conversations_with_reused_ids_match_reference_implementation(spark):
    rng, rows, expected = Random(1), [], []
    for conv_id in range(40):
        conv_rows = []
        for turn in rng.sample(range(12), 12):
            role = rng.choice(["user", "assistant", "tool", "tool"])
            ids = rng.sample("abcde", 5)
            call_indices = rng.sample(range(5), 2 * (role == "assistant"))
            calls = [
                make_tool_call(ids[n], *rng.sample(ids[:n], n // 2))
                for n in call_indices
            ]
            text = rng.choice(["Hm.", ""]) if calls else "So."
            conv_rows.append(
                (conv_id, turn, role, text, calls, ids[0] if role == "tool" else None)
            )
        rows += conv_rows
        expected += [
            (conv_id, n, *event) for n, event in enumerate(reference_links(conv_rows))
        ]
    linked_df = run_link_tool_calls(spark, rows).select(
        "conv_id", "position", "turn", "kind", "call_id", "faults"
    )
    assert sorted(map(tuple, linked_df.collect())) == expected


def test_canonicalizes_numbers_without_losing_precision(spark):
    variants = {
        "100": ["1e2", "100.0", "0.1E+3", "10000e-2"],
        "1e-7": ["0.0000001", "10E-8"],
        "-0.0000015": ["-15e-7"],
        "0": ["-0", "-0.0e5"],
        "12.5": ["1.250e1"],
        "1e+400": ["1e400", "1" + "0" * 400],
        "1234567" * 6: ["1234567" * 6 + ".00"],
    }
    assert all(
        Decimal(canonical) == Decimal(variant)
        for canonical in variants
        for variant in variants[canonical]
    )
    template = '{"s1e2":"n1.0 \\"2.50\\\\","z":[%s,true,null]}'
    cases = {
        template % variant: template % canonical
        for canonical in variants
        for variant in [canonical, *variants[canonical]]
    }
    cases |= {
        '{"b" : 1.0, "": "", "a\\u0041": {}}': '{"":"","aA":{},"b":1}',
        "[1.]": None,
    }
    texts_df = table(spark, "text string", zip(cases))
    assert dict(texts_df.select("text", canonical_json(col("text"))).collect()) == cases


def test_references_can_be_disabled_and_large_numbers_are_flagged(spark):
    texts = [
        '{"run":"echo ${HOME}","x":0.1}',
        '{"x":1e+400}',
        '{"x":12345678901234567891}',
    ]
    calls = [make_tool_call(str(n), arguments=text) for n, text in enumerate(texts)]
    events = sorted(
        run_link_tool_calls(
            spark, [(1, 0, "assistant", None, calls)], reference=None
        ).collect()
    )
    assert [event.faults[1:] for event in events] == [[], *[["unchecked_number"]] * 2]
    assert all(text in event.json for text, event in zip(texts, events))


def test_empty_input_returns_no_rows(spark):
    assert run_link_tool_calls(spark, []).collect() == []
