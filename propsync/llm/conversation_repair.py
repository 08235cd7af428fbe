"""Repair of conversations: the cheapest edits after which roles alternate and no turn is blank or repeated.

A repaired conversation is empty or has an optional system turn and then pairs of a user's and an
assistant's turn.  The edits of one conversation, in order, are its audit:

* ``K`` keeps a turn (0),
* ``R`` gives it the role that is due, user or assistant (2),
* ``D`` deletes it (3), the only edit for a blank or repeated turn,
* ``I`` inserts an empty turn of the role that is due (2).

A turn that ends without ``.``, ``!`` or ``?`` and isn't deleted costs one more.  Among equally
cheap audits the first in ASCII order counts.

The costs come from dynamic programming over four states (nothing yet, after a system, a user's, an
assistant's turn) by the method of four Russians: what a state costs up to the end is a vector of
four numbers, and less their minimum there are only a few such vectors.  For every block of
``BLOCK`` turns a table says which vector stands before it, given the one after it.  A conversation
is read backward block by block by look-up; then each block is expanded from the vector behind it,
so that its edits can be chosen forward, the first in order among those that stay cheapest.

No task holds the texts of a conversation: the plan needs two letters for each turn, and the repaired
turns pass through a task in batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The state after a turn of the role that is due: user, unless a user spoke last.
DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# The state after keeping a turn with this initial.
LEGAL = {(START, "s"): AFTER_SYSTEM, **{(q, "a" if q == AFTER_USER else "u"): DUE[q] for q in range(4)}}
LEGAL_PAIRS = {"su", "ua", "au"}
# What the end of a conversation costs in each state: the turns that are still due.
AT_END = (0, 4, 2, 0)
# Turns as the plan sees them: X must go; else the role's initial, in upper case if the turn is truncated.
SYMBOLS = "XsuaoSUAO"
BLOCK = 4
SEGMENT_BITS = 12


def _options(symbol: str, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """(cost up to the end, edit, next state) of the edits that use up a turn."""
    found = [(3 + after[state], "D", state)]
    if symbol != "X":
        extra = int(symbol.isupper())
        if (kept := LEGAL.get((state, symbol.lower()))) is not None:
            found.append((extra + after[kept], "K", kept))
        found.append((2 + extra + after[DUE[state]], "R", DUE[state]))
    return found


def before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn, given the one after it."""
    costs = [min(_options(symbol, after, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(own, 2 + costs[DUE[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


def _normal(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], dict[str, np.ndarray]]:
    """All normalised cost vectors, and for each block of symbols the number of the vector before it by that after it."""
    vectors = [AT_END]
    steps: dict[str, list[int]] = {s: [] for s in SYMBOLS}
    for vector in vectors:  # grows while it is read
        for symbol in SYMBOLS:
            found = _normal(before(symbol, vector))
            if found not in vectors:
                vectors.append(found)
            steps[symbol].append(vectors.index(found))
    single = {s: np.array(own, np.int16) for s, own in steps.items()}
    tables = {"": np.arange(len(vectors), dtype=np.int16)}
    for _ in range(BLOCK):
        tables = {s + block: single[s][own] for s, (block, own) in product(SYMBOLS, tables.items())}
    return vectors, tables


@lru_cache(maxsize=1 << 17)
def _expanded(block: str, after: int, state: int) -> tuple[str, int, int]:
    """Edits, their cost and the state at the end for a block that is entered in ``state``."""
    costs = [block_tables()[0][after]]
    for symbol in reversed(block):
        costs.append(before(symbol, costs[-1]))
    costs.reverse()
    edits, spent = "", costs[0][state]
    for symbol, own, rest in zip(block, costs, costs[1:]):
        while True:
            choices = [*_options(symbol, rest, state), (2 + own[DUE[state]], "I", DUE[state])]
            edit, state = min((edit, then) for cost, edit, then in choices if cost == own[state])
            edits += edit
            if edit != "I":
                break
    return edits, spent - costs[-1][state], state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and audit of one conversation, given as a string of ``SYMBOLS``."""
    tables = block_tables()[1]
    # turns that must go change no vector, so they can fill up the first block
    filled = "X" * (-len(symbols) % BLOCK)
    padded = filled + symbols
    blocks = [padded[at:at + BLOCK] for at in range(0, len(padded), BLOCK)]
    behind, vector = [], 0
    for block in reversed(blocks):
        behind.append(vector)
        vector = tables[block][vector]
    total, state, parts = 0, START, []
    for block, after in zip(blocks, reversed(behind)):
        edits, cost, state = _expanded(block, int(after), state)
        total += cost
        parts.append(edits)
    due = AT_END[state]
    return total + due - 3 * len(filled), "".join(parts)[len(filled):] + "I" * (due // 2)


def _turns(rows: DataFrame) -> DataFrame:
    """The four columns that matter, with a digest that orders texts of equal turn and role."""
    text = F.coalesce("text", F.lit(""))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


ORDER = ("conv_id", "turn", "role", "digest")
WHITE_SPACE = r"[\x20\x09-\x0D]"


def _fault(text: Column, first: Column) -> Column:
    """One letter for the first fault of a turn: blank, duplicate, truncated or none (``-``)."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b").when(~first, "d")
            .when(~text.rlike(rf"[.!?]{WHITE_SPACE}*\z"), "t").otherwise("-"))


def plans(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, and the cheapest edits that repair it.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as an
    empty one, a null turn comes first.  Equal turns are ordered by role, then by the text's digest.
    Rows of null ``conv_id`` form one conversation.  Other columns are ignored, and an empty table
    gives no row.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by
    their first fault, ``illegal`` the neighbouring roles that can't follow each other.

    Turns are ordered by ranges, so one conversation may spread over many tasks; only its letters,
    two for each turn and as many as its audit has, come together.
    """
    turns = _turns(rows)
    # whether a turn is blank or truncated is known at once, whether it repeats one only in order
    marks = turns.select(*ORDER, _fault(F.col("text"), F.lit(True)).alias("fault"))
    placed = materialize(marks.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                         .withColumn("place", F.monotonically_increasing_id()), "turns")
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    known = F.substring("role", 1, 1)
    letters = placed.join(first, "place", "left").select(
        "conv_id", "place", F.when(known.isin("s", "u", "a"), known).otherwise("o").alias("initial"),
        F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault")).alias("fault"))

    def joined(rows: DataFrame, keys: list[str], place: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct(place, "initial", "fault")))
        return rows.groupBy(*keys).agg(ordered.alias("all")).select(
            *keys, *(F.array_join(F.col("all")[c], "").alias(c) for c in ("initial", "fault")))

    segments = joined(letters.withColumn("segment", F.shiftright("place", SEGMENT_BITS)), ["conv_id", "segment"], "place")
    whole = joined(segments, ["conv_id"], "segment")

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def planned(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        out = []
        for roles, marks in zip(initials, faults):
            symbols = "".join("X" if m in "bd" else r.upper() if m == "t" else r for r, m in zip(roles, marks))
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            out.append((*map(marks.count, "bdt"), illegal, *cheapest_edits(symbols)))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    numbers = placed.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    plan = whole.select("conv_id", planned("initial", "fault").alias("plan"))
    return (plan.join(numbers.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")))
            .select("conv_id", "gaps", "plan.*"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, str]]:
    """(conversation, role, text) of all turns after their edits; each conversation's audit comes before its turns."""
    current, edits, role = None, iter(()), ""

    def due() -> str:
        return "assistant" if role.startswith("u") else "user"

    for batch in batches:
        for conv, audit, old, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                for _ in edits:
                    role = due()
                    yield current, role, ""
                current, edits, role = conv, iter(audit), ""
                continue
            for edit in edits:
                if edit != "D":
                    role = old if edit == "K" else due()
                    yield current, role, "" if edit == "I" else text
                if edit != "I":
                    break
    for _ in edits:
        role = due()
        yield current, role, ""


def _with_audits(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Turns in order, each conversation's audit before them; texts are shuffled once."""
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = plan.select("conv_id", "audit")
    return (heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]))


def repaired_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns that the edits of ``plans(rows)`` leave: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, turn, last = [], 0, 0, object()
        for conv, role, text in _edited(batches):
            turn = turn + 1 if conv == last else 0
            last = conv
            out.append((conv, turn, role, text))
            size += len(text)
            if size > 1 << 20 or len(out) == 10_000:
                yield pa.record_batch(list(zip(*out)), schema=schema)
                out, size = [], 0
        if out:
            yield pa.record_batch(list(zip(*out)), schema=schema)

    return _with_audits(rows, plan).mapInArrow(edit, "conv_id long, turn long, role string, text string")


def repaired_digests(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation written as ``role:text`` lines, without holding it in memory.

    A conversation with no turn left has no row.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, out = None, None, []
        for conv, role, text in _edited(batches):
            if own is None or conv != current:
                if own is not None:
                    out.append((current, own.hexdigest()))
                current, own = conv, hashlib.sha256()
            else:
                own.update(b"\n")
            own.update(f"{role}:{text}".encode())
            if len(out) == 10_000:
                yield pa.record_batch(list(zip(*out)), schema=schema)
                out = []
        if own is not None:
            out.append((current, own.hexdigest()))
        if out:
            yield pa.record_batch(list(zip(*out)), schema=schema)

    return _with_audits(rows, plan).mapInArrow(digest, "conv_id long, sha256 string")
