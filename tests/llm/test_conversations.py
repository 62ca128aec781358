"""Conversation repair against every possible edit sequence and a plain reading of single conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from dropline.llm import alternation
from dropline.llm.alternation import cheapest_edits
from dropline.llm.conversations import repair_audits, repaired_turns

ALTERNATING = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place string, code string"


def every_repair(turns, budget):
    """Cost and edits of all ways to mend ``turns`` within a cost, found by trying each edit at each turn."""
    found, open_ = [], [(0, "", "", 0)]
    while open_:
        cost, edits, roles, at = open_.pop()
        if cost > budget:
            continue
        if at == len(turns) and ALTERNATING.fullmatch(roles):
            found.append((cost, edits))
        open_ += [(cost + 3, edits + "I", roles + r, at) for r in "ua"]
        if at < len(turns):
            turn, broken = turns[at].lower(), 3 if turns[at].isupper() else 0
            open_.append((cost + 4, edits + "D", roles, at + 1))
            if turn != "-":
                open_.append((cost + broken, edits + "K", roles + turn, at + 1))
                open_ += [(cost + 3 + broken, edits + "R", roles + r, at + 1) for r in "ua" if r != turn]
    return found


def test_edits_are_the_cheapest_and_first_in_order():
    for turns in ("".join(t) for n in range(4) for t in product("suaxUA-", repeat=n)):
        cost, edits = cheapest_edits(turns)
        assert (cost, edits) == min(every_repair(turns, cost)), turns


def test_long_sequences_are_mended_alike_in_pieces_of_any_size(monkeypatch):
    rng = random.Random(5)
    for _ in range(40):
        turns = "".join(rng.choice("sUAx-") if rng.random() < .3 else "ua"[i % 2] for i in range(rng.randrange(60)))
        found = []
        for size in (3, 7, 64):
            monkeypatch.setattr(alternation, "PIECE", size)
            found.append(cheapest_edits(turns))
        assert found[0] == found[1] == found[2]


@pytest.fixture(scope="module")
def conversations(spark):
    # Made-up chat turns, damaged on purpose.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "user", " \n"), (2, 9, "user", "Two"),
        (3, None, "assistant", "Lost turn."), (3, 1, None, None), (3, 2, "tool", "42."),
        (4, 1, "user", ""),
        (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's."),
        *((5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(900) if i != 450),
    ]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_audits(conversations):
    got = {r[0]: tuple(r)[1:] for r in repair_audits(conversations).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:Because."))
    # gaps 6 and 7; the copy and the blank go, the last turn breaks off and changes its role
    assert got[2] == (2, 1, 1, 1, 3, 14, "KDDR", digest("user:One.", "assistant:Two"))
    assert got[3] == (0, 1, 0, 0, 2, 10, "RDR", digest("user:Lost turn.", "assistant:42."))
    assert got[4] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert got[None][:6] == (0, 0, 0, 0, 0, 0)
    assert got[5][:6] == (1, 0, 0, 0, 1, 3) and got[5][6].count("K") == 899 and got[5][6].count("I") == 1


def test_repaired_turns_alternate_and_match_the_digests(conversations):
    audits = {r.conv_id: r for r in repair_audits(conversations).collect()}
    turns = {}
    for r in repaired_turns(conversations).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append(r)
    assert set(turns) == set(audits) - {4}
    for name, rows in turns.items():
        assert [r.place for r in rows] == list(range(len(rows)))
        assert ALTERNATING.fullmatch("".join(r.role[0] for r in rows))
        assert digest(*(f"{r.role}:{r.text}" for r in rows)) == audits[name].repaired_sha256
        assert "".join(r.edit for r in rows) == audits[name].audit.replace("D", "")


def test_no_conversations(conversations):
    assert repair_audits(conversations.where("false")).collect() == []
    assert repaired_turns(conversations.where("false")).collect() == []
