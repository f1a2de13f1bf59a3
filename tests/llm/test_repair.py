"""Conversation repair against trying every edit. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from rollbook.llm.repair import cheapest_edits, repair_conversations, repair_digests

IN_ORDER = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, note string"


def every_repair(turns):
    """(cost, letters, roles) of all edits that cost no more than deleting every turn."""
    most = 2 * len(turns)

    def go(i, cost, letters, roles):
        if cost > most:
            return
        if i == len(turns) and IN_ORDER.fullmatch(roles):
            yield cost, letters, roles
        for r in "ua":
            yield from go(i, cost + 5, letters + "I", roles + r)
        if i == len(turns):
            return
        initial, condition = turns[i]
        yield from go(i + 1, cost + 2, letters + "D", roles)
        if condition != "x":
            extra = 5 if condition == "~" else 0
            yield from go(i + 1, cost + extra, letters + "K", roles + initial)
            for r in "ua":
                yield from go(i + 1, cost + extra + 1, letters + "R", roles + r)

    return go(0, 0, "", "")


def test_cheapest_edits_equal_the_best_of_all_edits():
    rng = random.Random(3)
    cases = [tuple(c) for n in (0, 1, 2) for c in itertools.product(itertools.product("sua?", ".~x"), repeat=n)]
    cases += [tuple((rng.choice("ssuuaa?"), rng.choice("....~x")) for _ in range(n)) for n in (3, 4, 5, 6) for _ in range(60)]
    for turns in cases:
        cost, letters, _ = min(every_repair(turns))
        found, way = cheapest_edits(turns)
        assert (found, "".join(edit for edit, _ in way)) == (cost, letters), turns


def test_long_conversation_is_solved_from_its_checkpoints():
    turns = (("u", "."), ("a", ".")) * 20_000
    broken = turns[:9_999] + (("a", "x"),) + turns[9_999:]
    cost, way = cheapest_edits(broken)
    assert cost == 2 and len(way) == 40_001
    assert [i for i, (edit, _) in enumerate(way) if edit != "K"] == [9_999]


def _repairs(spark, rows):
    df = spark.createDataFrame([(*r, "ignored") for r in rows], TURNS)
    return {r["conv_id"]: r for r in repair_conversations(df).collect()}


def test_faults_are_counted_once_and_the_result_is_in_order(spark):
    found = _repairs(
        spark,
        [
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hello?"),
            (1, 1, "user", "Hello?"),
            (1, 4, "user", "Hi there! \n"),
            (1, 7, "assistant", " \t"),
            (2, None, "user", "First."),
            (2, 3, "assistant", "cut of"),
            (2, 3, "assistant", "cut of"),
            (3, None, None, None),
            (None, 5, "user", "Alone."),
        ],
    )
    r = found[1]
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"]) == (4, 1, 1, 0, 2)
    assert (r["cost"], r["audit"]) == (5, "KKDRD")
    assert [tuple(t) for t in r["repaired"]] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi there! \n"),
    ]
    r = found[2]
    assert (r["gaps"], r["duplicate"], r["truncated"], r["cost"], r["audit"]) == (0, 1, 1, 6, "DDD")
    assert r["repaired"] == []
    assert (found[3]["blank"], found[3]["audit"], found[3]["gaps"]) == (1, "D", 0)
    assert (found[None]["cost"], found[None]["audit"]) == (2, "D")


def test_digest_covers_the_mended_turns(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Text {i}.") for i in range(20)]
    # Without turn 9, two users follow each other in the middle of a long conversation.
    rows = [r for r in rows if r[1] != 9]
    r = _repairs(spark, rows)[1]
    assert (r["gaps"], r["illegal"], r["cost"]) == (1, 1, 2)
    digests = spark.createDataFrame([(*x, "") for x in rows], TURNS)
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    found = {d["conv_id"]: d for d in repair_digests(digests, ids).collect()}
    text = "\n".join(f"{t['role']}:{t['text']}" for t in r["repaired"])
    assert found[1]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table_gives_no_rows(spark):
    assert _repairs(spark, []) == {}
