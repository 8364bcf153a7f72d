"""Cheapest repair of conversations whose turns are lost, doubled, empty or misattributed.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted or inserted at a
cost each; of all cheapest repairs the one whose edit letters sort first is
taken.  That is a shortest path over four states, found by Viterbi's recursion
from the last turn to the first.

The recursion runs on all pieces of a conversation at once.  Every piece starts
from a guessed cost vector; passes then hand each piece the vector of the piece
after it and run it again until the new vector differs from the old one only by
a constant, from where on nothing changes.  The stitched vectors say which edit
is least at each turn, whatever piece it is in.

Pieces are the stretches of a conversation within one batch of sorted rows, so
no task holds a whole conversation.  Null roles and texts count as a space; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe.llm.common import SPACE, cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
END = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)
FOREVER = 10**6
# A turn's symbol is three times its role's place in ROLES (3: any other) plus its fault.
ROLES = "uas"
SOUND, CUT_OFF, UNUSABLE = range(3)

Costs = tuple[int, int, int, int]


def emitted(state: int, role: int) -> int | None:
    """The state after keeping a turn of ``role``, or None if it may not stand there."""
    if role == 2:
        return SYSTEM if state == START else None
    if role < 2 and NEXT[state] == (USER, ASSISTANT)[role]:
        return NEXT[state]
    return None


@lru_cache(None)
def options(symbol: int, after: Costs) -> tuple[tuple[tuple[int, str, int], ...], ...]:
    """Per state before a turn: (cost to the end, edit, next state) of its edits but insertion."""
    role, fault = divmod(symbol, 3)
    more = TRUNCATED if fault == CUT_OFF else 0
    out = []
    for state in range(4):
        edits = [(DELETE + after[state], "D", state)]
        if fault != UNUSABLE:
            kept = emitted(state, role)
            if kept is not None:
                edits.append((more + after[kept], "K", kept))
            edits.append((REROLE + more + after[NEXT[state]], "R", NEXT[state]))
        out.append(tuple(edits))
    return tuple(out)


@lru_cache(None)
def before(symbol: int, after: Costs) -> Costs:
    """Costs to the end before a turn, less their minimum: constants change no decision."""
    plain = [min(edits)[0] for edits in options(symbol, after)]
    costs = [min(plain[s], INSERT + plain[NEXT[s]], 2 * INSERT + plain[NEXT[NEXT[s]]]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def step(symbol: int, after: Costs, state: int) -> tuple[str, int]:
    """The first edits in order of letters that cost least, up to and with the turn's own edit."""
    found = []
    letters = ""
    for _ in range(3):
        found += [(cost + INSERT * len(letters), letters + as_role(edit, to), to)
                  for cost, edit, to in options(symbol, after)[state]]
        letters, state = letters + as_role("I", NEXT[state]), NEXT[state]
    _, edits, to = min(found, key=lambda f: (f[0], f[1].upper()))
    return edits, to


def as_role(edit: str, to: int) -> str:
    """The letter of an edit, small if it makes an assistant turn."""
    return edit.lower() if edit in "IR" and to == ASSISTANT else edit


def head_costs(symbols: bytes, tail: Costs, old_tail: Costs | None = None, old_head: Costs | None = None) -> Costs:
    """Costs before a piece from those after it.

    With the vectors of an earlier pass the run ends where both agree.
    """
    for symbol in reversed(symbols):
        if tail == old_tail:
            return old_head
        tail = before(symbol, tail)
        old_tail = before(symbol, old_tail) if old_tail is not None else None
    return tail


def trace(symbols: bytes, tail: Costs, state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each turn of a piece entered in ``state``, and the state after it."""
    after = [tail]
    for symbol in reversed(symbols[1:]):
        after.append(before(symbol, after[-1]))
    edits = []
    for symbol, costs in zip(symbols, reversed(after)):
        edit, state = step(symbol, costs, state)
        edits.append(edit)
    if last and edits:
        edits[-1] += {SYSTEM: "Ii", USER: "i"}.get(state, "")
    return edits, state


def with_faults(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Turns with ``fault``: blank, duplicate, truncated or null, the first that holds.

    A duplicate's role and text occur earlier in its conversation.  Only texts
    that occur more than once there take part in a join.
    """
    text = F.regexp_replace("text", f"{SPACE}$", "")
    key = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    named = turns.withColumn("_text", key).withColumn("_order", F.struct(*order))
    repeated = named.groupBy("conv_id", "_text").agg(
        F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_n")
    ).filter("_n > 1").select(F.col("conv_id").alias("_conv"), F.col("_text").alias("_same"), "_first")
    found = named.join(
        repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_text") == F.col("_same")), "left")
    fault = (
        F.when(text == "", "blank").when(F.col("_order") > F.col("_first"), "duplicate")
        .when(~text.rlike(r"[.!?]\z"), "truncated")
    )
    return found.select(*turns.columns, fault.alias("fault"))


def in_pieces(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Turns in order with the number of their piece, their place in it, and its symbols on its first turn."""
    place = F.position(F.substring("role", 1, 1), F.lit(ROLES)) - 1
    role = F.when((F.col("role") == "") | (place < 0), 3).otherwise(place)
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT_OFF).otherwise(UNUSABLE)
    rows = turns.withColumn("symbol", (role * 3 + fault).cast("tinyint"))
    rows = rows.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    schema = T.StructType([*rows.schema.fields, T.StructField("piece", T.LongType()),
                           T.StructField("place", T.IntegerType()), T.StructField("symbols", T.BinaryType())])
    conv, symbol = rows.columns.index("conv_id"), rows.columns.index("symbol")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(conv).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            starts = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
            sizes = np.diff(np.append(starts, len(ids)))
            codes = batch.column(symbol).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
            symbols = [None] * len(ids)
            for start, size in zip(starts.tolist(), sizes.tolist()):
                symbols[start] = codes[start : start + size]
            pieces = piece + np.repeat(np.arange(len(starts)), sizes)
            places = np.arange(len(ids)) - np.repeat(starts, sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pieces), pa.array(places.astype(np.int32)), pa.array(symbols, pa.binary())],
                names=schema.names)
            piece += len(starts)

    return rows.mapInArrow(run, schema)


COSTS = T.ArrayType(T.IntegerType())


@F.pandas_udf(COSTS)
def _head(symbols: pd.Series, tail: pd.Series, old_tail: pd.Series, old_head: pd.Series) -> pd.Series:
    def costs(values):
        return None if values is None else tuple(int(v) for v in values)

    return pd.Series([head_costs(s, costs(t), costs(a), costs(b))
                      for s, t, a, b in zip(symbols, tail, old_tail, old_head)])


@F.pandas_udf(COSTS)
def _exits(symbols: pd.Series, tail: pd.Series) -> pd.Series:
    return pd.Series([[trace(s, tuple(map(int, t)), state, False)[1] for state in range(4)]
                      for s, t in zip(symbols, tail)])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(symbols: pd.Series, tail: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([trace(s, tuple(map(int, t)), int(a), bool(z))[0]
                      for s, t, a, z in zip(symbols, tail, state, last)])


def stitch(pieces: DataFrame) -> DataFrame:
    """(piece, edits) from (conv, piece, symbols).

    A pass renews the pieces whose costs at the end were wrong by more than a
    constant; the last piece of a conversation knows them from the start.
    """
    following = "lead({}) over (partition by conv order by piece)"
    none = F.lit(None).cast(COSTS)
    guess = F.array(*map(F.lit, GUESS))
    found = pieces.withColumn("last", F.expr(following.format("piece")).isNull())
    found = found.withColumn("tail", F.when(F.col("last"), F.array(*map(F.lit, END))).otherwise(guess))
    found = cut_lineage(found.withColumn("head", _head("symbols", "tail", none, none)))
    while True:
        real = F.coalesce(F.expr(following.format("head")), F.col("tail"))
        handed = found.withColumn("real", real)
        if handed.filter("real != tail").isEmpty():
            break
        found = cut_lineage(handed.select(
            "conv", "piece", "symbols", "last", F.col("real").alias("tail"),
            F.when(F.col("real") == F.col("tail"), F.col("head")).otherwise(
                _head("symbols", "real", "tail", "head")).alias("head")))
    # The state in which a piece is entered follows from the pieces before it.
    spread = found.filter(~F.col("last")).select("conv").distinct()
    exits = found.join(spread, "conv", "left_semi").withColumn("exits", _exits("symbols", "tail"))
    entered = exits.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("piece", "exits"))).alias("all")).select(
        F.explode(F.aggregate(
            "all", F.struct(F.lit(START).alias("state"), F.array().cast("array<struct<piece:long,state:int>>").alias("out")),
            lambda a, x: F.struct(
                F.get(x["exits"], a["state"]).alias("state"),
                F.concat(a["out"], F.array(F.struct(x["piece"].alias("piece"), a["state"].alias("state")))).alias("out")),
            lambda a: a["out"])).alias("entry")
    ).select("entry.*")
    return found.join(entered, "piece", "left").select(
        "piece", _edits("symbols", "tail", F.coalesce("state", F.lit(START)), "last").alias("edits"))


def repair(turns: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """Every turn with its fault, its edits and the turns that stand in its place afterwards.

    ``turns`` has conv_id, role and text; the columns ``order``, nulls first,
    put the turns of a conversation in an order without ties; rows without a
    conv_id are one conversation.  Added columns:
    fault; edits, letters of the edits up to this turn (K kept, R other role, D
    deleted, I inserted; the last turn may end with insertions); repaired, an
    array of (role, text).  A conversation without turns has no rows.
    """
    keep = [c for c in turns.columns if c not in ("fault", "edits", "repaired", "symbol", "piece", "place", "symbols")]
    plain = turns.select(*[
        F.coalesce(c, F.lit(" ")).alias(c) if c in ("role", "text") else F.col(c) for c in keep])
    rows = cut_lineage(in_pieces(with_faults(plain, order), order))
    pieces = rows.filter(F.col("symbols").isNotNull()).select(F.struct("conv_id").alias("conv"), "piece", "symbols")
    found = rows.join(stitch(pieces), "piece").withColumn("edits", F.get("edits", F.col("place")))

    def turn(edit):
        role = F.when(edit == "K", F.col("role")).when(edit.isin("i", "r"), "assistant").otherwise("user")
        text = F.when(F.lower(edit) == "i", "").otherwise(F.col("text"))
        return F.struct(role.alias("role"), text.alias("text"))

    stays = F.filter(F.split("edits", ""), lambda e: F.lower(e).isin("i", "k", "r"))
    return found.select(*keep, "fault", F.upper("edits").alias("edits"), F.transform(stays, turn).alias("repaired"))
