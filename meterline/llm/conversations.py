"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn, then user and assistant
turns in alternation, and ends with the assistant.  Edits keep, rerole, delete
or insert turns.  All ways to edit a conversation form a lattice: a node is a
number of turns read and the role written last.  Two Dijkstra searches, one
from each end, meet in the middle; of all cheapest ways through, the one whose
edits read least as text is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WRITTEN_ROLES = {"u": "user", "a": "assistant"}

#: What was written last (nothing, system, user, assistant), and where each role's initial leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (START, ASSISTANT)
SOUND_PAIRS = {"su", "ua", "au"}

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)
#: Text that a task gathers before it hands conversations on.
BATCH_CHARACTERS = 1 << 21


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """An edge of the lattice: its initial, cost and ends, and the role that it writes."""

    name: str
    cost: int
    tail: tuple[int, int]
    head: tuple[int, int]
    role: str | None


def with_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """Each turn with its first fault: blank, duplicate of an earlier turn, or truncated."""
    seen: set[tuple[str, str]] = set()
    turns = []
    for role, text in rows:
        said = text.rstrip(WHITE_SPACE)
        fault = None
        if not said:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not said.endswith(SENTENCE_ENDS):
            fault = "truncated"
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    return turns


class Lattice:
    """All ways to edit a conversation."""

    def __init__(self, turns: list[Turn]):
        self.turns = turns

    def reading(self, i: int, before: int) -> Iterator[Edit]:
        """Edits that read turn i when ``before`` was written last."""
        turn, tail = self.turns[i], (i, before)
        yield Edit("D", DELETE, tail, (i + 1, before), None)
        if turn.fault in ("blank", "duplicate"):
            return
        extra = TRUNCATED if turn.fault else 0
        if (before, turn.role[:1]) in NEXT:
            yield Edit("K", extra, tail, (i + 1, NEXT[before, turn.role[:1]]), turn.role)
        for initial, role in WRITTEN_ROLES.items():
            if (before, initial) in NEXT:
                yield Edit("R", REROLE + extra, tail, (i + 1, NEXT[before, initial]), role)

    def inserting(self, i: int, before: int) -> Iterator[Edit]:
        for initial, role in WRITTEN_ROLES.items():
            if (before, initial) in NEXT:
                yield Edit("I", INSERT, (i, before), (i, NEXT[before, initial]), role)

    def leaving(self, node: tuple[int, int]) -> list[Edit]:
        return [*self.inserting(*node), *(self.reading(*node) if node[0] < len(self.turns) else ())]

    def entering(self, node: tuple[int, int]) -> list[Edit]:
        i, last = node
        found = [e for before in range(4) for e in self.inserting(i, before)]
        if i:
            found += [e for before in range(4) for e in self.reading(i - 1, before)]
        return [e for e in found if e.head == node]

    def cheapest(self) -> tuple[int, list[Edit]]:
        """The least cost, and of all ways with that cost the one whose initials are least as text.

        The searches go on until no crossing as cheap as the best can be left.
        Then every cheapest way has an edit from a node that the forward search
        settled to one that the reverse search settled.
        """
        heaps = [[(0, (0, START))], [(0, (len(self.turns), last)) for last in SOUND_ENDS]]
        settled: list[dict[tuple[int, int], int]] = [{}, {}]
        best = float("inf")
        while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
            side = int(heaps[1][0][0] <= heaps[0][0][0])  # the reverse search first, so that it settles every end
            cost, node = heappop(heaps[side])
            if node in settled[side]:
                continue
            settled[side][node] = cost
            best = min(best, cost + settled[1 - side].get(node, best))
            for edit in self.entering(node) if side else self.leaving(node):
                other = edit.tail if side else edit.head
                best = min(best, cost + edit.cost + settled[1 - side].get(other, best))
                if other not in settled[side]:
                    heappush(heaps[side], (cost + edit.cost, other))
        return int(best), self.least_way(int(best), *settled)

    def least_way(self, best: int, forward: dict, reverse: dict) -> list[Edit]:
        """Follow the least initial that still lies on a cheapest way; each node has one edit per initial."""

        def crosses(cost: int, edit: Edit) -> bool:
            return edit.head in reverse and cost + edit.cost + reverse[edit.head] == best

        leads = {x for x, cost in forward.items() if any(crosses(cost, e) for e in self.leaving(x))}
        left = list(leads)
        while left:
            node = left.pop()
            for edit in self.entering(node):
                if edit.tail not in leads and forward.get(edit.tail) == forward[node] - edit.cost:
                    leads.add(edit.tail)
                    left.append(edit.tail)
        node, cost, way = (0, START), 0, []
        while node[0] < len(self.turns) or node[1] not in SOUND_ENDS or cost < best:
            for edit in sorted(self.leaving(node)):
                if crosses(cost, edit) or (edit.head in leads and forward[edit.head] == cost + edit.cost):
                    break
            way.append(edit)
            node, cost = edit.head, cost + edit.cost
        return way


def repaired(turns: list[Turn], way: list[Edit]) -> list[dict[str, str]]:
    """The turns that the edits leave."""
    return [
        {"role": e.role, "text": "" if e.name == "I" else turns[e.tail[0]].text} for e in way if e.role is not None
    ]


def report(numbers: tuple[int | None, ...], rows: list[tuple[str, str]]) -> dict:
    turns = with_faults(rows)
    cost, way = Lattice(turns).cheapest()
    known = {x for x in numbers if x is not None}
    initials = [t.role[:1] for t in turns]
    faults = [t.fault for t in turns]
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(e.name for e in way),
        "repaired": repaired(turns, way),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, the edits that mend it, and the mended turns.

    ``turns`` has conv_id, turn, role and text; other columns play no part.
    Turns are taken by number, nulls first, those of one number by role and
    text.  Null roles and texts count as one space.  The result has conv_id,
    ``gaps`` (numbers missing between the first and the last), the numbers of
    turns that are ``blank``, ``duplicate`` or else ``truncated``, ``illegal``
    (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the
    edits' initials: Delete, Insert, Keep, Rerole) and ``repaired``.  Turns
    without a conv_id form one conversation; a role without a legal initial
    is reroled or deleted; an empty table gives no rows.

    A conversation is one row of the result, so a task holds one at a time.
    """
    known = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    result = StructType([known.schema["conv_id"], *_parse_datatype_string(REPORT).fields])
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        found, size = [], 0
        for conversation, group in groupby(rows, key=lambda row: row[0]):
            _, numbers, roles, texts = zip(*group, strict=True)
            found.append({"conv_id": conversation} | report(numbers, list(zip(roles, texts, strict=True))))
            size += sum(map(len, texts))
            if size > BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(found, schema=arrow)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema=arrow)

    by_conversation = known.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return by_conversation.mapInArrow(run, result)
