"""Conversation repair against a search through all ways to edit. All turns are made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.conversations import Lattice, repair_conversations, repaired, with_faults

SOUND = re.compile("(s?(ua)+)?")
TURNS = st.tuples(st.sampled_from(["system", "user", "assistant", "tool", " ", ""]), st.sampled_from(["Hi.", "Why?", "cut off", "", " \n"]))


def every_way(turns, limit):
    """(cost, initials, roles) of each way that costs ``limit`` at most, without regard to what is sound on the way."""
    out = []

    def go(i, cost, audit, roles):
        if cost > limit:
            return
        if i == len(turns):
            initials = "".join(r[:1] or "-" for r, _ in roles)
            if SOUND.fullmatch(initials):
                out.append((cost, audit, roles))
        for role in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*roles, (role, "")])
        if i < len(turns):
            turn = turns[i]
            go(i + 1, cost + 4, audit + "D", roles)
            if turn.fault not in ("blank", "duplicate"):
                extra = 3 if turn.fault else 0
                go(i + 1, cost + extra, audit + "K", [*roles, (turn.role, turn.text)])
                for role in ("user", "assistant"):
                    go(i + 1, cost + extra + 3, audit + "R", [*roles, (role, turn.text)])

    go(0, 0, "", [])
    return out


@settings(max_examples=150, deadline=None)
@given(st.lists(TURNS, min_size=1, max_size=4))
def test_cheapest_way_is_the_least_of_all(rows):
    turns = with_faults(rows)
    cost, way = Lattice(turns).cheapest()
    want = min(every_way(turns, cost), key=lambda x: x[:2])
    assert (cost, "".join(e.name for e in way)) == want[:2]
    assert [(x["role"], x["text"]) for x in repaired(turns, way)] == want[2]


def test_repair(spark):
    rows = [
        (1, 0, "user", "Hello.", "x"),
        (1, 1, "assistant", "Good day.", "x"),
        (2, 3, "user", "One.", "x"),
        (2, 3, "user", "One.", "x"),
        (2, 6, "user", "two", "x"),
        (3, None, None, None, "x"),
        (None, 1, "system", "Be kind.", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[2])[1:8] == (2, 0, 1, 1, 2, 10, "KDR")
    assert [tuple(x) for x in got[2].repaired] == [("user", "One."), ("assistant", "two")]
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 4, "D")
    assert repair_conversations(table.limit(0)).count() == 0


def test_very_long_conversation(spark):
    """A task repairs thousands of turns in one go; the missing answers are inserted."""
    turns = spark.range(6000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 4 = 3, 'user', if(id % 2 = 0, 'user', 'assistant')) AS role", "concat(repeat('word ', 200), id, '.') AS text")
    row = repair_conversations(turns).first()
    assert row.cost == 1500 * 3 and [x.role for x in row.repaired[:4]] == ["user", "assistant"] * 2
