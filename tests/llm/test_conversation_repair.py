"""Conversation repair against trying all edits of one conversation after the other."""

import functools
import random

import pytest

from shopflow.llm import conversation_repair
from shopflow.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, number int"
SPACE = " \t\n\v\f\r"


def serial_repair(rows):
    """Faults and cheapest edits of one conversation's (turn, role, text) rows, in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.cache
    def best(i, before, inserts=0):
        """Cost, edits and turns from row i on; roles so far end in ``before``."""
        ways = []
        if i == len(rows) and before in ("", "a"):
            ways.append((0, "", ()))
        new = "a" if before == "u" else "u"
        if inserts < 3:
            cost, edits, turns = best(i, new, inserts + 1)
            ways.append((cost + 5, "I" + edits, ({"u": "user:", "a": "assistant:"}[new], *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, turns = best(i + 1, before)
            ways.append((cost + 2, "D" + edits, turns))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                if role and before + role[0] in ("s", "u", "su", "ua", "au"):
                    cost, edits, turns = best(i + 1, role[0])
                    ways.append((cost + more, "K" + edits, (f"{role}:{text}", *turns)))
                cost, edits, turns = best(i + 1, new)
                ways.append((cost + more + 1, "R" + edits, ({"u": "user:", "a": "assistant:"}[new] + text, *turns)))
        return min(ways, default=(10 ** 6, "", ()))

    cost, edits, turns = best(0, "")
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, turns


def damaged_conversations(count, length):
    """Made-up turns in damaged order; no two rows of a conversation with the same number differ."""
    rng = random.Random(count)
    out = {}
    for conversation in range(count):
        rows = []
        for turn in range(rng.randrange(1, length)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["Yes.", "No!", "cut off", "", " \n", f"turn {turn}?", f"turn {turn}.", "Well. \t"])
            rows += [(turn if rng.random() < 0.9 or turn else None, role, text)] * rng.choice([1, 1, 1, 1, 2])
            if rng.random() < 0.1:
                rows = rows[:-1]
        out[conversation] = rows
    return out


@pytest.mark.parametrize("count,length,bits", [(300, 9, 12), (40, 60, 2), (3, 120, 0)])
def test_repairs_equal_trying_all_edits(spark, count, length, bits):
    made = damaged_conversations(count, length)
    rows = [(i, t, r, x, "x", 1) for i, turns in made.items() for t, r, x in turns]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk_bits=bits)
    reports = {r.conv_id: tuple(r)[1:] for r in repair.reports.collect()}
    left = {}
    for row in repair.turns.collect():
        left.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        assert row.place == len(left[row.conv_id])
    assert set(reports) == {i for i, turns in made.items() if turns}
    for i, turns in made.items():
        if turns:
            *report, kept = serial_repair(turns)
            assert reports[i] == tuple(report), turns
            assert left.get(i, []) == list(kept), turns


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, "", 0), (None, 1, "user", "Hi.", "", 0), (2, 1, "user", "Hi.", "", 0), (2, 2, "assistant", "Yes.", "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    repair = repair_conversations(table)
    assert sorted(map(tuple, repair.reports.collect())) == [(1, 0, 1, 0, 0, 0, 2, "D"), (2, 0, 0, 0, 0, 0, 0, "KK")]
    assert repair.turns.count() == 2
    assert repair_conversations(table.limit(0)).reports.count() == 0


def test_few_cost_vectors_exist():
    """So fix-up passes end soon, however long a conversation is."""
    seen = todo = {conversation_repair.LAST}
    while todo:
        todo = {conversation_repair._scaled(conversation_repair._before(v, s)) for v in todo for s in "0123456789abcdef"} - seen
        seen = seen | todo
    assert len(seen) < 30
