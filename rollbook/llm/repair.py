"""Repairing conversations whose turns are missing, empty, repeated, cut off or out of order.

A conversation in order is an optional system turn followed by pairs of a user's and an assistant's
turn. The cheapest edits that lead there are the shortest way through a small state machine, one
step for each turn, found by dynamic programming from the end. Of the cost vectors, only about the
square root of their number is stored, at checkpoints. Walking forward again, each block's vectors
are recomputed from the checkpoint after it, and the way is read off: at every step the edit that
comes first in the alphabet among those that lose nothing.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What an unfinished turn costs unless it is deleted.
UNFINISHED = 5

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# The state is what the last turn was: nothing yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# Which state a kept turn leads to, by its role's initial; other turns can't be kept there.
FOLLOWS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
# The state after a turn that was inserted or given a new role, which is then the role due.
DUE = (USER, USER, ASSISTANT, USER)
ROLE_DUE = ("user", "user", "assistant", "user")
# What is left to pay in each state after the last turn: inserts, until an assistant's turn is last.
AT_THE_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

# A turn as the program sees it: its role's initial and whether it is sound, unfinished or useless.
SOUND, CUT_OFF, USELESS = ".", "~", "x"
Turn = tuple[str, str]
Costs = tuple[float, ...]


def _edits(turn: Turn, state: int) -> list[tuple[str, float, int]]:
    """The edits of a turn in a state, in alphabetical order: (edit, cost, next state)."""
    initial, condition = turn
    found = [(DELETE, COSTS[DELETE], state)]
    if condition != USELESS:
        extra = UNFINISHED if condition == CUT_OFF else 0
        if (state, initial) in FOLLOWS:
            found.append((KEEP, COSTS[KEEP] + extra, FOLLOWS[state, initial]))
        found.append((REROLE, COSTS[REROLE] + extra, DUE[state]))
    return found


@lru_cache(maxsize=1024)
def _all_edits(turn: Turn) -> list[list[tuple[str, float, int]]]:
    return [_edits(turn, state) for state in range(len(DUE))]


def _costs_before(turn: Turn, after: Costs) -> Costs:
    """The least cost from each state before a turn to the end, given those after it."""
    least = [min(cost + after[to] for _, cost, to in edits) for edits in _all_edits(turn)]
    # An insert leads from one state to another at the same place; two in a row lead no further.
    user = min(least[USER], COSTS[INSERT] + least[ASSISTANT])
    assistant = min(least[ASSISTANT], COSTS[INSERT] + least[USER])
    start, system = (min(least[s], COSTS[INSERT] + user) for s in (START, SYSTEM))
    return start, system, user, assistant


def cheapest_edits(turns: tuple[Turn, ...]) -> tuple[int, list[tuple[str, str | None]]]:
    """The least cost of repairing a conversation, and its edits as (edit, new role).

    Of equally cheap ways, the one whose edits' letters come first in the alphabet. The role is None
    for turns that are kept or deleted.
    """
    size = max(1, isqrt(len(turns)))
    starts = range(0, len(turns), size)
    checkpoints: dict[int, Costs] = {}
    costs: Costs = AT_THE_END
    for start in reversed(starts):
        checkpoints[start] = costs
        for turn in reversed(turns[start : start + size]):
            costs = _costs_before(turn, costs)
    total, state, way = costs[START], START, []

    def insert() -> None:
        nonlocal state
        way.append((INSERT, ROLE_DUE[state]))
        state = DUE[state]

    for start in starts:
        block = turns[start : start + size]
        ahead = [checkpoints[start]]
        for turn in reversed(block):
            ahead.append(_costs_before(turn, ahead[-1]))
        here = ahead.pop()
        for turn in block:
            after = ahead.pop()
            while True:
                tight = [e for e in _all_edits(turn)[state] if e[1] + after[e[2]] == here[state]]
                may_insert = COSTS[INSERT] + here[DUE[state]] == here[state]
                if may_insert and (not tight or INSERT < tight[0][0]):
                    insert()
                    continue
                edit, _, to = tight[0]
                way.append((edit, ROLE_DUE[state] if edit == REROLE else None))
                state = to
                break
            here = after
    while AT_THE_END[state]:
        insert()
    return int(total), way


# Most conversations are short and of few shapes, so their edits are looked up.
REMEMBERED_TURNS = 32
_remembered = lru_cache(maxsize=100_000)(cheapest_edits)

_DIAGNOSIS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "edits array<struct<edit: string, role: string, source: int>>"
)


def diagnose(numbers: list[int | None], roles: list[str], texts: list[str]) -> dict:
    """A conversation's faults and cheapest edits, from its turns in order."""
    seen: set[tuple[str, str]] = set()
    turns: list[Turn] = []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        written = text.rstrip(WHITE_SPACE)
        condition, fault = SOUND, None
        if not written:
            condition, fault = USELESS, "blank"
        elif (role, text) in seen:
            condition, fault = USELESS, "duplicate"
        elif not written.endswith(SENTENCE_ENDS):
            condition, fault = CUT_OFF, "truncated"
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        turns.append((role[:1], condition))
    known = {n for n in numbers if n is not None}
    initials = [initial for initial, _ in turns]
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    solve = _remembered if len(turns) <= REMEMBERED_TURNS else cheapest_edits
    cost, way = solve(tuple(turns))
    edits, source = [], 0
    for edit, new_role in way:
        if edit == INSERT:
            edits.append({"edit": edit, "role": new_role, "source": None})
            continue
        edits.append({"edit": edit, "role": new_role or roles[source], "source": source})
        source += 1
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **faults,
        "illegal": sum(pair not in legal for pair in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(edit for edit, _ in way),
        "edits": edits,
    }


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that mend it, and the result.

    Adds to ``conv_id``: ``gaps`` (numbers missing between the first and the last turn); how many
    turns are ``blank``, a ``duplicate`` of an earlier one, or ``truncated`` (no full stop at the
    end), each counted under the first that applies; ``illegal`` (neighbours whose roles may not
    follow each other); ``cost`` and ``audit`` (an initial per edit: Delete, Insert, Keep, Rerole);
    and ``repaired``, the mended turns as (role, text), inserted ones with an empty text.

    Turns stand by number, NULL first, equal numbers by role and text. A NULL role or text is empty.
    Repeated rows are repeated turns, and rows with a NULL id form one conversation. Other columns
    are ignored. A conversation is one value, as when it is formatted for training, so it must fit
    in a worker's memory; the search itself stores few costs however long it is.
    """
    found = F.arrow_udf(_diagnoses, _DIAGNOSIS)
    turn = F.struct(
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(id_column).alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    diagnosed = chats.withColumn("found", found("turns"))
    left = F.filter("found.edits", lambda e: e["edit"] != DELETE)
    mended = F.transform(
        left,
        lambda e: F.struct(
            e["role"].alias("role"),
            F.coalesce(F.get(F.col("turns.text"), e["source"]), F.lit("")).alias("text"),
        ),
    )
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return diagnosed.select(
        "conv_id", *[F.col(f"found.{n}").alias(n) for n in names], mended.alias("repaired")
    )


def _diagnoses(chats: pa.Array) -> pa.Array:
    fields = chats.flatten()
    numbers, roles, texts = (fields.field(i).to_pylist() for i in range(3))
    found, start = [], 0
    for size in chats.value_lengths().to_pylist():
        span = slice(start, start + size)
        found.append(diagnose(numbers[span], roles[span], texts[span]))
        start += size
    edit = pa.struct([("edit", pa.string()), ("role", pa.string()), ("source", pa.int32())])
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = pa.struct(
        [*[(n, pa.int64()) for n in counts], ("audit", pa.string()), ("edits", pa.list_(edit))]
    )
    return pa.array(found, kind)


def repair_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The repairs of all conversations in ``ids`` (conv_id), the result as a fingerprint.

    ``repaired_sha256`` covers the mended turns, written ``role:text`` and joined by line breaks.
    A conversation without any turn has no faults and an empty result.
    """
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repairs = repair_conversations(turns).select(
        "*", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    )
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.select("conv_id").distinct().join(repairs, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
