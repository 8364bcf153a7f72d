"""Conversation repair against trying every edit.  All turns are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

from sensorframe.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")
NEW = ["", "u", "a", "ua", "au"]


def try_everything(turns):
    """(cost, edits) of the best repair of (role initial, fault) turns."""
    choices = []
    for role, fault in turns:
        edits = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            edits += [(more, "K", role), (3 + more, "R", "u"), (3 + more, "R", "a")]
        choices.append([(cost + 3 * len(new), "I" * len(new) + edit, new + left)
                        for new, (cost, edit, left) in product(NEW, edits)])
    choices.append([(3 * len(new), "I" * len(new), new) for new in NEW])
    found = []
    for parts in product(*choices):
        if SOUND.fullmatch("".join(p[2] for p in parts)):
            found.append((sum(p[0] for p in parts), "".join(p[1] for p in parts)))
    return min(found)


def plain_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        rest = text.rstrip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen
                      else None if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def test_repairs_are_the_cheapest(spark):
    # Small batches cut conversations into pieces.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rng = random.Random(4)
    chats = {i: [(rng.choice(["user", "assistant", "system", "user", "assistant", " ", "tool"]),
                  rng.choice(["Yes.", "No!", "cut", " \n", "Why?\n", "Yes.", ""])) for _ in range(rng.randint(1, 3))]
             for i in range(120)}
    rows = [(i, n or None, role, text, "extra") for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string")
    found = {}
    for row in sorted(turn_repair.repair(table).collect(), key=lambda r: (r["conv_id"], r["turn"] or 0)):
        found.setdefault(row["conv_id"], []).append(row)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        faults = plain_faults(turns)
        assert [r["fault"] for r in found[i]] == faults
        _, edits = try_everything([(role[0], fault) for (role, _), fault in zip(turns, faults)])
        assert "".join(r["edits"] for r in found[i]) == edits, turns
        left = [t for r in found[i] for t in r["repaired"]]
        assert SOUND.fullmatch("".join(t["role"][0] for t in left))
        assert [t["text"] for t in left if t["text"]] == [
            text for r, (_, text) in zip(found[i], turns) if "D" not in r["edits"]]


def test_pieces_of_a_long_conversation_give_what_one_gives():
    rng = random.Random(2)
    symbols = bytes(rng.choices([0, 3, 1, 4, 2, 6, 9], [9, 9, 2, 2, 2, 1, 1], k=400))
    whole, _ = turn_repair.trace(symbols, turn_repair.END, turn_repair.START, True)
    pieces = [symbols[i : i + 7] for i in range(0, 400, 7)]
    tails = [turn_repair.GUESS] * (len(pieces) - 1) + [turn_repair.END]
    heads = [turn_repair.head_costs(p, t) for p, t in zip(pieces, tails)]
    while (real := [*heads[1:], turn_repair.END]) != tails:
        heads = [turn_repair.head_costs(p, new, old, head) for p, new, old, head in zip(pieces, real, tails, heads)]
        tails = real
    edits, state = [], turn_repair.START
    for n, (piece, tail) in enumerate(zip(pieces, tails)):
        found, state = turn_repair.trace(piece, tail, state, n == len(pieces) - 1)
        edits += found
    assert edits == whole


def test_empty_and_missing_values(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert turn_repair.repair(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yo."), (1, None, None, None), (1, 5, "user", "x" * 100_000)]
    found = {(r["conv_id"], r["turn"]): (r["fault"], r["edits"])
             for r in turn_repair.repair(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(None, 1): (None, "K"), (None, 2): (None, "K"), (1, None): ("blank", "D"), (1, 5): ("truncated", "D")}
