"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from chairlift.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
BLANKS = " \t\n\x0b\x0c\r"


def conversations():
    rng = random.Random(3)
    texts = ["Hello there.", "And why?", "cut of", "Yes!", "", " \n", "Fine. \t", None, "é..."]
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""]), rng.choice(texts), "x")
            for c in range(150) for _ in range(rng.randrange(1, 8))]
    rows += [(None, t, "user", "Who am I?", "x") for t in range(3)]
    return rows + [(200, t, role, f"No {t // 3}.", "x") for t, role in enumerate(["user", "assistant"] * 40)]


def plain_repair(rows):
    """Faults, cost, edits and digest of (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted):
        follows = "assistant" if last == "user" else "user"
        ways = []
        add = lambda cost, letter, turn, rest: ways.append((cost + rest[0], letter + rest[1], turn + rest[2]))
        if i == len(rows):
            if last in ("", "assistant"):
                return 0, "", ()
        else:
            _, role, text = rows[i]
            add(3, "D", (), best(i + 1, last, 0))
            if faults[i] not in ("blank", "duplicate"):
                left = faults[i] == "truncated"
                add(2 + left, "R", (f"{follows}:{text}",), best(i + 1, follows, 0))
                if role == follows or role == "system" and last == "":
                    add(left, "K", (f"{role}:{text}",), best(i + 1, role, 0))
        if inserted < 3:
            add(2, "I", (f"{follows}:",), best(i, follows, inserted + 1))
        return min(ways, default=(10**9, "", ()))

    cost, edits, turns = best(0, "", 0)
    known = [t for t, *_ in rows if t is not None]
    return {"gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), "cost": cost, "audit": edits,
            "repaired_sha256": hashlib.sha256("\n".join(turns).encode()).hexdigest()}


@pytest.mark.parametrize("piece", [1024, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rows = conversations()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = table.select("conv_id").union(spark.range(300, 301))
    found = {r.conv_id: r.asDict() for r in conversation_repair.repair_report(table, ids).collect()}
    assert set(found) == {c for c, *_ in rows} | {300}
    for conv_id, row in found.items():
        own = [r[1:4] for r in rows if r[0] == conv_id]
        assert row == {"conv_id": conv_id} | plain_repair(own)


def test_repaired_turns_alternate_and_lose_no_text(spark):
    table = spark.createDataFrame(conversations(), SCHEMA)
    turns, _ = conversation_repair.repair(table)
    turns = turns.toPandas()
    assert (turns["edit"] != "I").sum() == table.count()
    for _, own in turns[turns["edit"] != "D"].groupby("conv_id", dropna=False):
        roles = own["role"].tolist()
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(none, none).count() == 0
