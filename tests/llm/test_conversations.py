"""The repair of conversations against its plain statement, on made-up turns."""

from __future__ import annotations

import random
from collections import defaultdict

from tests.llm.plain_repair import in_order, repaired
from tripmart.llm.conversations import RepairTables, repair_conversations, repair_summary

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at int, place int"


def some_turns(seed: int, conversations: int) -> list[tuple]:
    """Made-up turns with gaps, repeats, blank and cut-off texts, odd roles and nulls."""
    draw, rows = random.Random(seed), []
    for conv_id in range(conversations):
        for _ in range(draw.choice([1, 2, 5, 9, 30])):
            rows.append((conv_id, draw.choice([None, *range(12)]),
                         draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                         draw.choice(["Yes.", "No!", "Why? ", "so", "é", " \t", "", None, f"{draw.random()}."]),
                         7, 8))
    return rows


def test_summary_equals_the_plain_repair(spark):
    rows, by_conversation = some_turns(1, 150), defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        by_conversation[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    found = repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {
        conv_id: repaired(in_order(turns)) for conv_id, turns in by_conversation.items()}


def test_one_long_conversation_is_spread_over_tasks(spark):
    draw = random.Random(2)
    turns = [(i, draw.choice(["user", "assistant"]), f"{draw.randrange(3000)}.") for i in range(4000)]
    frame = spark.createDataFrame([(None, *turn, 0, 0) for turn in turns], SCHEMA)
    [found] = repair_summary(frame).collect()
    assert tuple(found) == (None, *repaired(turns))


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes.")]
    found = repair_conversations(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    assert [(r["role"], r["text"]) for r in found.orderBy("at", "place").collect()] == [
        ("user", "Hello."), ("assistant", ""), ("user", "Hello?"), ("assistant", "Yes.")]
    assert repair_summary(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ties_take_the_first_letters():
    # An answer before its question: a turn inserted at both ends costs as much as two new roles.
    cost, edits = RepairTables().repair("au")
    assert (cost, edits.upper()) == (4, "IKKI")
    assert RepairTables().repair("x") == (3, "D")
    assert RepairTables().repair("") == (0, "")
