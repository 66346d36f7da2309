"""The cheapest repair of a conversation is the one that trying all of them finds."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm import conversations
from learnlake.llm.conversations import Endings, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(symbols, room):
    """Least cost and first audit over all edits of the symbols, with at most ``room`` insertions."""
    found = []

    def go(i, roles, cost, audit, left):
        if i == len(symbols) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        if left:
            for role in "ua":
                go(i, roles + role, cost + 5, audit + "I", left - 1)
        if i == len(symbols):
            return
        c = symbols[i]
        go(i + 1, roles, cost + 2, audit + "D", left)
        if c != "-":
            extra = 5 if c.isupper() else 0
            go(i + 1, roles + c.lower(), cost + extra, audit + "K", left)
            for role in "ua":
                go(i + 1, roles + role, cost + extra + 1, audit + "R", left)

    go(0, "", 0, "", room)
    return min(found)


def test_repairs_equal_trying_all_edits():
    endings = Endings()
    for size in range(5):
        for number, symbols in enumerate(itertools.product("suaoUA-", repeat=size)):
            if size < 4 or number % 7 == 0:
                assert endings.repair("".join(reversed(symbols))) == cheapest("".join(symbols), 2), symbols


def test_a_common_ending_is_worked_out_once():
    endings = Endings()
    for start in ("", "s", "sau", "u"):
        endings.repair("au" * 50 + start)
    assert endings.computed == 100 + 1 + 2 + 1


def plain(rows):
    """What the job returns for the turns (turn, role, text) of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    symbols, seen = "", set()
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        ink = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += {"blank": "-", "duplicate": "-", "truncated": initial.upper()}.get(fault, initial)
        if fault:
            count[fault] += 1
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = Endings().repair(symbols[::-1])
    said, left, expected = [], iter(rows), "user"
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else expected
            said.append(f"{role}:{text}")
            expected = "assistant" if role[0] == "u" else "user"
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *count.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(said).encode()).hexdigest())


# Conversations made up for these tests, faults and odd characters included.
ODD = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 5, "assistant", "cut of"), (2, None, None, None), (2, 7, "assistant", "Two\x1f."),
    (3, None, "user", None), (3, None, "tool", "\n\t "),
    (4, 1, "unknown", "Kept?"), (4, 2, "assistant", "A\nB."), (4, 3, "", "No role."), (4, 4, "User", "É!"),
    (None, 0, "user", "Lost."), (None, 1, "assistant", "Found."),
]


def made_up(seed=3, many=60):
    rng = np.random.default_rng(seed)
    rows = []
    for key in range(10, 10 + many):
        for turn in range(int(rng.integers(1, 9))):
            for _ in range(1 + (rng.random() < 0.1)):
                rows.append((key, turn + int(turn > 3), str(rng.choice(["system", "user", "assistant", "user", "assistant"])),
                             str(rng.choice(["Yes.", "No!", "", "And then", "Why? ", "long " * 50 + "."]))))
    return rows


def test_whole_conversations(spark):
    rows = ODD + made_up() + [(5, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("found", F.lit("x"))
    every = spark.createDataFrame([(1,), (999,), (999,)], "conv_id long")
    result = repair_conversations(turns.repartition(5), every)
    got = {r[0]: tuple(r)[1:] for r in result.collect()}
    groups = {}
    for key, *turn in rows:
        groups.setdefault(key, []).append(turn)
    want = {key: plain(turns) for key, turns in groups.items()}
    want[999] = plain([])
    assert got == want
    assert want[999] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert result.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


@pytest.mark.parametrize("every", [True, False])
def test_empty_table(spark, every):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair_conversations(turns, turns if every else None).count() == 0


def test_long_results_leave_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_BATCH_BYTES", 100)
    turns = spark.createDataFrame(made_up(5), "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).count() == 60
