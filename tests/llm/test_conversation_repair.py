"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from quarry.llm import conversation_repair

SHAPE = "conv_id long, turn long, role string, text string, place string, part int"
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """(cost, edits, roles and texts) of every repair with at most one insert in a place."""
    found = [(0, "", [])]
    for role, text, fault in turns:
        after = []
        for cost, edits, said in found:
            for name in (None, "user", "assistant"):
                c, e, s = (cost, edits, said) if name is None else (cost + 5, edits + "I", said + [(name, "")])
                after.append((c + 2, e + "D", s))
                if fault not in ("blank", "duplicate"):
                    extra = 5 if fault == "truncated" else 0
                    after.append((c + extra, e + "K", s + [(role, text)]))
                    after += [(c + extra + 1, e + "R", s + [(new, text)]) for new in ("user", "assistant")]
        found = after
    found += [(c + 5, e + "I", s + [(name, "")]) for c, e, s in found for name in ("user", "assistant")]
    return min((c, e, s) for c, e, s in found if SOUND.fullmatch("".join(r[:1] or "?" for r, _ in s)))


def results(df):
    found = defaultdict(lambda: [0, "", [], []])
    for r in sorted(df.collect(), key=lambda r: r["place"]):
        own = found[r["conversation"]]
        own[0] += r["cost"]
        own[1] += "I" * len(r["before"]) + r["edit"] + "I" * len(r["after"])
        own[2] += [(n, "") for n in r["before"]] + ([] if r["edit"] == "D" else [(r["new_role"], r["text"])])
        own[2] += [(n, "") for n in r["after"]]
        own[3].append((r["role"], r["text"], r["fault"]))
    return found


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(6)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"])
            text = rng.choice(["Fine.", "Why?", "cut off", "", " \n", None, f"Turn {turn}.", "end. \t"])
            rows.append((conv, rng.choice([turn, turn, None]), role, text, "x", 1))
    rows += [(500, None, "user", None, None, None), (None, 1, "user", "No name.", "", 0), rows[0]]
    return spark.createDataFrame(rows, SHAPE)


def test_repairs_are_the_cheapest_and_alphabetically_first(turns):
    found = results(conversation_repair.repaired(turns))
    assert len(found) == turns.select("conv_id").distinct().count()
    for cost, edits, said, given in found.values():
        assert (cost, edits, said) == all_repairs(given)


def test_a_conversation_over_many_ranges_is_repaired_as_one(spark):
    rng = random.Random(7)
    rows = [(1 if i % 3 else i, i, rng.choice(["user", "assistant", "assistant", "system", "bot"]),
             rng.choice([f"Say {i}.", f"Say {i}", "Twice."]), "", 0) for i in range(3000)]
    found = results(conversation_repair.repaired(spark.createDataFrame(rows, SHAPE).repartition(5)))
    cost, edits, said, given = found[1]
    assert len(given) == 2000 and SOUND.fullmatch("".join(r[0] for r, _ in said))
    faults = {"blank": 1, "duplicate": 1, "truncated": 2, None: 0}
    codes = bytes(3 * conversation_repair.ROLES.get(role[:1], 0) + faults[fault] for role, _, fault in given)
    costs, ranks = conversation_repair.forward(codes, conversation_repair.EMPTY)
    end = conversation_repair.best_end(costs, ranks)
    assert cost == costs[end] + conversation_repair.ending(end)[0]
    assert edits == conversation_repair.repair(codes) + conversation_repair.ending(end)[1]


def test_empty_table(turns):
    assert conversation_repair.repaired(turns.where("conv_id < -1")).count() == 0
