"""Repair of chat transcripts: the cheapest edits that restore the order of the roles.

A conversation is sound when it is empty, or holds pairs of a user's and an
assistant's turn after at most one system turn. The edits are a shortest path
over the turns and the states of that pattern. Its costs are tabled for every
short block of turns and every cost vector that can stand behind one, so a
conversation takes one lookup for each block. The tables are applied from the
end; the blocks are then expanded the other way, which settles ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructType

from tripmart.llm.common import saved

# What an edit costs. A cut-off turn that is not deleted adds CUT_OFF.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# States of the pattern: nothing yet, after a system, a user's and an assistant's turn.
# By state: where each role leads, and the initial of the role that a new turn gets.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEW_ROLE = "uuau"
COMPLETE = (0, 3)
# A turn's symbol: its role's initial, "-" for other roles, upper case or "_" where it is cut off,
# and "x" where it must go.
SYMBOLS = "suaSUA-_x"
BLOCK = 4
FAULTS = ("blank", "duplicate", "truncated")
# Spaces and the ASCII controls 9 to 13.
WHITE = " \t\n\x0b\x0c\r"


def insertion(state: int) -> tuple[str, int]:
    """The edit that inserts the turn due in a state, and the state after it."""
    role = NEW_ROLE[state]
    return "i" if role == "u" else "I", FOLLOWS[state][role]


def uses_of_turn(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of the edits that use up a turn, in the order of their letters.

    D deletes and K keeps it; r and R make it a user's or an assistant's.
    """
    yield "D", DELETE, state
    if symbol != "x":
        added = CUT_OFF if symbol in "SUA_" else 0
        if (kept := FOLLOWS[state].get(symbol.lower())) is not None:
            yield "K", added, kept
        role = NEW_ROLE[state]
        yield "r" if role == "u" else "R", RENAME + added, FOLLOWS[state][role]


def with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs by state where turns may be inserted first."""
    for _ in costs:
        costs = [min(cost, INSERT + costs[insertion(state)[1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def costs_before(symbol: str, after: tuple[float, ...]) -> tuple[float, ...]:
    """The least costs by state before a turn, given those behind it."""
    return with_inserts([min(cost + after[goal] for _, cost, goal in uses_of_turn(symbol, state))
                         for state in range(len(FOLLOWS))])


class RepairTables:
    """Finds the cheapest edits of a string of symbols; of equally cheap ones the least in ASCII."""

    def __init__(self):
        self.vectors = [with_inserts([0 if state in COMPLETE else float("inf")
                                      for state in range(len(FOLLOWS))])]
        number, steps = {self.vectors[0]: 0}, {symbol: [] for symbol in SYMBOLS}
        for vector in self.vectors:  # grows while it is read, until no new vector comes up
            for symbol in SYMBOLS:
                costs = costs_before(symbol, vector)
                normal = tuple(cost - min(costs) for cost in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                steps[symbol].append((number[normal], min(costs)))
        # For each block, by the vector behind it: the vector before it, and what was taken off that.
        self.moves = {"": [(vector, 0) for vector in range(len(self.vectors))]}
        for length in range(1, BLOCK + 1):
            for block in map("".join, product(SYMBOLS, repeat=length)):
                first = steps[block[0]]
                self.moves[block] = [(first[vector][0], first[vector][1] + cost)
                                     for vector, cost in self.moves[block[1:]]]
        self.expanded: dict[tuple[str, int, int], tuple[str, int]] = {}

    def expand(self, block: str, behind: int, state: int) -> tuple[str, int]:
        """The edits within a block, and the state after it."""
        key = block, behind, state
        if key not in self.expanded:
            costs = [self.vectors[behind]]
            for symbol in reversed(block):
                costs.append(costs_before(symbol, costs[-1]))
            edits = ""
            for symbol in block:
                here, after = costs.pop(), costs[-1]
                edit = "i"
                while edit in "iI":
                    (deletion, cost, _), *others = uses_of_turn(symbol, state)
                    edit, goal = insertion(state)
                    if cost + after[state] == here[state]:
                        edit, goal = deletion, state
                    elif INSERT + here[goal] != here[state]:
                        edit, goal = next((edit, goal) for edit, cost, goal in others
                                          if cost + after[goal] == here[state])
                    edits, state = edits + edit, goal
            self.expanded[key] = edits, state
        return self.expanded[key]

    def repair(self, symbols: str) -> tuple[int, str]:
        """The least cost and the edits; i and I insert a user's or an assistant's turn."""
        blocks = [symbols[at:at + BLOCK] for at in range(0, len(symbols), BLOCK)]
        vector, total, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            vector, cost = self.moves[block][vector]
            total += cost
        total += self.vectors[vector][0]
        state, edits = 0, []
        for block in blocks:
            text, state = self.expand(block, behind.pop(), state)
            edits.append(text)
        while state not in COMPLETE:
            text, state = insertion(state)
            edits.append(text)
        return total, "".join(edits)


@lru_cache(maxsize=1)
def _tables() -> RepairTables:
    return RepairTables()


@arrow_udf(StructType().add("cost", LongType()).add("edits", StringType()).add("illegal", LongType()))
def _repaired(symbols: pa.Array, roles: pa.Array) -> pa.Array:
    found, tables = [], _tables()
    for text, initials in zip(symbols.to_pylist(), roles.to_pylist()):
        cost, edits = tables.repair(text)
        found.append({"cost": cost, "edits": edits, "illegal": sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(initials))})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("edits", pa.string()),
                                      ("illegal", pa.int64())]))


def turns_in_order(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, at)`` of every row; ``at`` rises along a conversation.

    Turns without a number come first, and turns of one number stand by role
    and text. A null role or text counts as one space. Other columns are
    ignored. A conversation of any length is sorted in ranges, by several tasks.
    """
    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit(" ")).alias(name)

    rows = turns.select("conv_id", "turn", filled("role"), filled("text"))
    rows = (rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return saved(rows.withColumn("at", F.monotonically_increasing_id()), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """Adds each turn's first ``fault``: blank, duplicate, truncated or null.

    A duplicate's role and text stood earlier in the conversation. A truncated
    turn does not end with a full stop, exclamation or question mark.
    """
    first = (ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("first")))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return ordered.withColumn("last", last).drop("text").join(first, "at", "left").select(
        "conv_id", "role", "at", F.when(F.col("last") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated").alias("fault"))


def _text_of(rows: str, field: str) -> Column:
    """One field of all structs in an array, as one text."""
    return F.array_join(F.transform(rows, lambda row: row[field]), "")


def repair_edits(ordered: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation in the result of ``turns_in_order``.

    ``places`` holds the ``at`` of its turns. Ranges of turns are reduced to one
    letter a turn before a conversation comes together.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.translate(role, "sua-", "SUA_")).otherwise(role))
    ranges = (with_faults(ordered).groupBy("conv_id", F.shiftright("at", 33).alias("range"))
              .agg(F.sort_array(F.collect_list(F.struct("at", symbol.alias("symbol"),
                                                        role.alias("role")))).alias("rows"),
                   *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS])
              .select("conv_id", *FAULTS, F.struct(
                  F.col("rows")[0]["at"].alias("at"), _text_of("rows", "symbol").alias("symbols"),
                  _text_of("rows", "role").alias("roles")).alias("piece")))
    whole = ranges.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"),
                                          *[F.sum(fault).alias(fault) for fault in FAULTS])
    places = F.flatten(F.transform("pieces", lambda piece: F.sequence(
        piece["at"], piece["at"] + F.length(piece["symbols"]) - 1)))
    return saved(whole.select("conv_id", *FAULTS, places.alias("places"), _repaired(
        _text_of("pieces", "symbols"), _text_of("pieces", "roles")).alias("repair"))
        .select("conv_id", *FAULTS, "places", "repair.*"), "edits")


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, at, place, role, text)``: the turns after the edits, in the order of at and place.

    Inserted turns have an empty text.
    """
    by_turn = F.regexp_extract_all("edits", F.lit("[iI]*[DKrR](?:[iI]+$)?"), 0)
    edit = (edits.select(F.explode(F.arrays_zip("places", by_turn.alias("edit"))).alias("turn"))
            .select(F.col("turn.places").alias("at"), "turn.edit"))

    def turn(letter: Column) -> Column:
        return F.struct(F.when(letter == "K", F.col("role")).when(letter.isin("i", "r"), "user")
                        .otherwise("assistant").alias("role"),
                        F.when(letter.isin("i", "I"), "").otherwise(F.col("text")).alias("text"))

    letters = F.regexp_extract_all("edit", F.lit("[^D]"), 0)
    return (ordered.join(edit, "at")
            .select("conv_id", "at", F.posexplode(F.transform(letters, turn)).alias("place", "made"))
            .select("conv_id", "at", "place", "made.*"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations; see ``repaired_turns``."""
    ordered = turns_in_order(turns)
    return repaired_turns(ordered, repair_edits(ordered))


def digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of the lines ``role:text``, read as a stream.

    A digest has to read a conversation's lines in order, so one task reads
    them all, but keeps none.
    """
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, digest = [], [], None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "role", "text")]
            for conv_id, role, text in zip(*columns):
                if digest is None or conv_id != ids[-1]:
                    if digest is not None:
                        found.append(digest.hexdigest())
                    ids.append(conv_id)
                    digest = hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if len(found) >= 10_000:
                yield rows(ids[:-1], found, batch)
                ids, found = ids[-1:], []
        if digest is not None:
            yield rows(ids, [*found, digest.hexdigest()], batch)

    def rows(ids: list, found: list[str], like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.array(ids, like.schema.field("conv_id").type),
                                "repaired_sha256": pa.array(found, pa.string())})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")
            .select("conv_id", "role", "text")
            .mapInArrow(apply, f"conv_id {kind}, repaired_sha256 string"))


def repair_summary(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired turns, one row per conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other. ``audit`` has a letter for each edit: Delete,
    Insert, Keep, Rerole. Turns without a conversation id form one.
    """
    ordered = turns_in_order(turns)
    edits = repair_edits(ordered)
    gaps = (ordered.groupBy("conv_id", "turn").agg(F.count("*")).groupBy("conv_id")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    parts = (edits.withColumn("audit", F.upper("edits")).drop("places", "edits")
             .unionByName(gaps, allowMissingColumns=True)
             .unionByName(digests(repaired_turns(ordered, edits)), allowMissingColumns=True))
    found = parts.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in parts.columns if c != "conv_id"])
    return found.select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit",
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
