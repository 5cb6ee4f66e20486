"""Conversation repair against a search through all edits. The turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random
import re
from hashlib import sha256

from driftwood.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def described(rows):
    """Initial, whether it must go, and whether its text is cut short, of every row; and the report."""
    seen, out, count = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn, role, text in rows:
        role, text = (" " if value is None else value for value in (role, text))
        letters = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        out.append((role, text, fault))
    known = [turn for turn, *_ in rows if turn is not None]
    count["gaps"] = max(known) - min(known) + 1 - len(set(known)) if known else 0
    count["illegal"] = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(out, out[1:]))
    return out, count


def cheapest(rows):
    """Cost, edits and repaired lines, by trying edits in order of cost, then of their letters."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, "\n".join(lines)
        if len(roles) > len(rows) + 3 or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles, lines))
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + (role[:1] or " "), (*lines, f"{role}:{text}")))
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def check(spark, conversations):
    rows = [(conv_id, *row) for conv_id, found in conversations.items() for row in found]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = turns.plans(frame)
    digests = {row.conv_id: row.sha256 for row in turns.text_digests(turns.repaired(frame, plans)).collect()}
    found = {row.conv_id: row for row in plans.collect()}
    assert set(found) == set(conversations)
    for conv_id, rows in conversations.items():
        in_order = sorted(rows, key=lambda row: (row[0] is not None, *[(" " if v is None else v) for v in row]))
        facts, count = described(in_order)
        cost, edits, text = cheapest(facts)
        row = found[conv_id]
        assert {name: row[name] for name in count} == count, rows
        assert (row.cost, row.audit) == (cost, edits), rows
        assert digests.get(conv_id, sha256(b"").hexdigest()) == sha256(text.encode()).hexdigest(), rows


def test_all_short_orders_of_roles(spark):
    texts = itertools.cycle(["Yes.", "No", "Why?", "A b."])
    orders = [order for n in range(1, 5) for order in itertools.product(["system", "user", "assistant"], repeat=n)]
    check(spark, {i: [(turn, role, f"{turn} {next(texts)}") for turn, role in enumerate(order)] for i, order in enumerate(orders)})


def test_faults_nulls_ties_and_odd_roles(spark):
    pick = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    texts = ["Fine.", "Cut", "", " \t", None, "Ok!\n", "Same?", "Ünï.", "x" * 40 + "."]
    conversations = {
        i: [(pick.choice([None, 0, 1, 2, 3, 5, 9]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 6))]
        for i in range(150)
    }
    check(spark, conversations | {None: [(1, "user", "Alone.")]})


def test_a_conversation_over_many_tasks_and_an_empty_table(spark):
    rows = [(turn, "user" if turn % 2 else "assistant", f"{turn}.") for turn in range(1, 3001)]
    frame = spark.createDataFrame([(7, *row) for row in rows + rows[:1]], SCHEMA)
    plan = turns.plans(frame).collect()
    assert [(row.gaps, row.duplicate, row.illegal, row.cost) for row in plan] == [(0, 1, 1, 3)]
    assert sorted(plan[0].audit) == ["D"] + ["K"] * 3000
    none = turns.plans(frame.limit(0))
    assert none.count() == turns.repaired(frame.limit(0), none).count() == 0
