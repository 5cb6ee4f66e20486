"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or alternates between user and assistant, starting with the user
and ending with the assistant, perhaps after one system turn. Blank and duplicate turns must be
deleted. Every edit has a cost (`COSTS`), a kept or re-roled turn whose text is cut short another 1.

Each conversation's rows make a signature, one letter a row, for its role and fault. What the
best repair of the rest of a conversation costs depends on that rest alone, so signatures that
end alike share those endings: they are sorted from the end, and a stack holds the nodes of the
current ending. Each node is visited once among all signatures of a task and knows, for every
state of the grammar, the best edit and how much dearer the rest is than from the best state;
nodes that agree in both are one.

Null roles and texts count as one space, and a null turn comes first. Rows of the same turn are
ordered by role, the first 32 characters of their text and its hash. A long conversation is
spread over many tasks, which pass on a letter a row; only its repaired text, whose digest has to
be taken in order, runs through one task, a batch at a time.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import release_memory, stored
from driftwood.session import ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_SHORT = 1
GOOD_PAIRS = {"su", "ua", "au"}

# States of the grammar: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# Which speaker may follow each state, and the state after that.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
SPEAKERS = {"u": "user", "a": "assistant"}

# A signature has a letter for each row: its role's initial (x for all but s, u and a), in upper case
# if its text is cut short, or a digit if it is blank or a duplicate.
ROLES, CUT, BLANK, DUPLICATE = "suax", "SUAX", "1234", "5678"
TO_ROLES = str.maketrans(CUT + BLANK + DUPLICATE, ROLES * 3)
# Blank and duplicate turns are deleted, whatever their role.
MUST_GO = str.maketrans(BLANK + DUPLICATE, "-" * 8)

SPACE = r"\x20\x09-\x0D"
IN_ORDER = ["conv_id", "turn", "role", "head", "digest"]


class Node:
    """An ending of signatures: per state of the grammar, the best edit and its cost above the least."""

    __slots__ = ("above", "edits", "before")

    def __init__(self, above: tuple[int, ...], edits: str):
        self.above, self.edits, self.before = above, edits, {}


class Automaton:
    """Nodes by what they know; each is worked out once, from the letter before and the node after."""

    def __init__(self):
        self.nodes: dict[tuple, Node] = {}
        self.end = self._node([(0, ""), None, None, (0, "")])

    def _node(self, choices: list[tuple[int, str] | None]) -> Node:
        """The node whose best choices without insertions are given; an insertion leads on at the same place."""
        best = [choice or (1 << 30, "") for choice in choices]
        for _ in best:
            for state, (_, following) in NEXT.items():
                best[state] = min(best[state], (COSTS[INSERT] + best[following][0], INSERT))
        least = min(cost for cost, _ in best)
        key = tuple(cost - least for cost, _ in best), tuple(edit for _, edit in best)
        return self.nodes.setdefault(key, Node(*key))

    def before(self, letter: str, rest: Node) -> Node:
        """The node of `letter` followed by the ending `rest`."""
        if letter not in rest.before:
            role, extra = letter.lower(), CUT_SHORT * (letter in CUT)
            choices = []
            for state, (speaker, following) in NEXT.items():
                ways = [(COSTS[DELETE] + rest.above[state], DELETE)]
                if letter != "-":
                    ways.append((COSTS[REROLE] + extra + rest.above[following], REROLE))
                    if role == speaker:
                        ways.append((extra + rest.above[following], KEEP))
                    elif role == "s" and state == START:
                        ways.append((extra + rest.above[SYSTEM], KEEP))
                choices.append(min(ways))
            rest.before[letter] = self._node(choices)
        return rest.before[letter]


def repairs(reversed_signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of signatures, which come reversed and sorted."""
    automaton = Automaton()
    path, previous = [automaton.end], ""
    for signature in reversed_signatures:
        shared = 0
        if signature.startswith(previous):
            shared = len(previous)
        else:
            while signature[shared : shared + 1] == previous[shared : shared + 1] != "":
                shared += 1
        del path[shared + 1 :]
        for letter in signature[shared:]:
            path.append(automaton.before(letter, path[-1]))
        previous = signature
        cost, state, place, edits = 0, START, len(signature), []
        while edit := path[place].edits[state]:
            edits.append(edit)
            cost += COSTS[edit]
            if edit != INSERT:
                place -= 1
                letter = signature[place]
                cost += CUT_SHORT * (edit != DELETE and letter in CUT)
            if edit == KEEP and letter in "sS":
                state = SYSTEM
            elif edit != DELETE:
                state = NEXT[state][1]
        yield cost, "".join(edits)


def prepared(conversations: DataFrame) -> DataFrame:
    """Rows of `conv_id`, `turn`, `role` and `text` without null roles and texts, with what orders them."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 32), "digest": F.xxhash64("text")})


def repeated_turns(rows: DataFrame) -> DataFrame:
    """Roles and texts that stand in several turns of a conversation, with the first of these turns."""
    turn = F.struct("turn")
    same = rows.groupBy("conv_id", "role", "head", "digest").agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
    return stored(same.where("first <> last").drop("last"), "repeated-turns")


def signature_parts(conversations: DataFrame) -> DataFrame:
    """The signature of every conversation in parts, one for each range of rows that holds some of it."""
    last = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "cut")
    rows = prepared(conversations).select(*IN_ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    again = repeated_turns(rows)
    same = [rows[name].eqNullSafe(again[name]) for name in ("conv_id", "role", "head", "digest")]
    later = F.coalesce(again["first"] < F.struct(rows["turn"]), F.lit(False)).alias("later")
    rows = rows.join(again, same, "left").select(*[rows[name] for name in rows.columns], later)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *IN_ORDER).sortWithinPartitions(*IN_ORDER)
    kinds = {"conv_id": pa.int64(), "first_turn": pa.int64(), "last_turn": pa.int64(), "turns": pa.int64(), "letters": pa.string()}

    def task(batches):
        part, letters, before = None, array("B"), None
        for batch in chain(batches, [None]):
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)) if batch else [None]:
                if part and (row is None or row[0] != part["conv_id"]):
                    done.append(part | {"letters": letters.tobytes().decode()})
                    part, letters, before = None, array("B"), None
                if row is None:
                    break
                conv_id, turn, role, head, digest, initial, fault, later = row
                part = part or {"conv_id": conv_id, "first_turn": turn, "last_turn": None, "turns": 0}
                if turn is not None and turn != part["last_turn"]:
                    part["turns"] += 1
                    part["last_turn"] = turn
                    if part["first_turn"] is None:
                        part["first_turn"] = turn
                duplicate = later or before == (turn, role, head, digest)
                before = turn, role, head, digest
                alphabet = BLANK if fault == "blank" else DUPLICATE if duplicate else CUT if fault else ROLES
                letters.append(ord(alphabet[ROLES.find(initial or "x") % 4]))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=pa.schema(kinds))
        release_memory()

    ship_package(rows.sparkSession)
    found = rows.mapInArrow(task, "conv_id long, first_turn long, last_turn long, turns long, letters string")
    return found.withColumn("part", F.spark_partition_id())


def report(parts: list[dict]) -> dict:
    """Gaps, faults, illegal neighbours and the signature of one conversation, from its parts in order."""
    letters = "".join(part["letters"] for part in parts)
    turns = [part for part in parts if part["turns"]]
    twice = sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
    span = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 if turns else 0
    count = Counter(letters)
    roles = letters.translate(TO_ROLES)
    pairs = sum(roles.count(pair) for pair in GOOD_PAIRS)
    return {
        "gaps": span - sum(part["turns"] for part in turns) + twice,
        "blank": sum(count[letter] for letter in BLANK),
        "duplicate": sum(count[letter] for letter in DUPLICATE),
        "truncated": sum(count[letter] for letter in CUT),
        "illegal": max(0, len(roles) - 1) - pairs,
        "backwards": letters.translate(MUST_GO)[::-1],
    }


REPORT = {name: pa.int64() for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal")} | {"backwards": pa.string()}


def plans(conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation and which edits repair it.

    Returns `conv_id`, the numbers `gaps`, `blank`, `duplicate`, `truncated` (each row counts for
    its first fault) and `illegal` (neighbours that may not follow each other), the `cost` of the
    cheapest repair and its edits, `audit`: K for a kept turn, R for one given to the other
    speaker, D for a deleted one, I for an inserted empty one. Of equally cheap repairs it is the
    alphabetically first.
    """
    part = F.struct("part", "letters", "turns", "first_turn", "last_turn")
    joined = signature_parts(conversations).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def describe(batches):
        for batch in batches:
            rows = [{"conv_id": row["conv_id"], **report(row["parts"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(REPORT))

    names = ", ".join(f"{name} long" for name in list(REPORT)[:-1])
    reports = stored(joined.mapInArrow(describe, f"{names}, backwards string"), "conversation-reports")

    def solve(batches):
        # One automaton for all batches of the task: its last path goes on with the next one.
        waiting: list[str] = []

        def endings():
            for batch in batches:
                waiting.extend(batch["backwards"].to_pylist())
                yield from waiting[-batch.num_rows :]

        rows: dict[str, list] = {"cost": [], "audit": []}
        for cost, audit in repairs(endings()):
            rows["cost"].append(cost)
            rows["audit"].append(audit)
            if len(waiting) == len(rows["cost"]):
                yield pa.RecordBatch.from_pydict({"backwards": list(waiting), **rows}, schema=solved)
                waiting.clear()
                rows = {"cost": [], "audit": []}

    solved = pa.schema({"backwards": pa.string(), "cost": pa.int64(), "audit": pa.string()})
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signatures = reports.select("backwards").distinct().repartitionByRange(parts, F.substring("backwards", 1, 64))
    best = signatures.sortWithinPartitions("backwards").mapInArrow(solve, "backwards string, cost long, audit string")
    return stored(reports.join(stored(best, "repairs"), "backwards").drop("backwards"), "plans")


def repaired(conversations: DataFrame, planned: DataFrame) -> DataFrame:
    """The repaired turns, `conv_id`, `role` and `text`, each conversation's in order in one partition."""
    rows = prepared(conversations).withColumn("audit", F.lit(None).cast("string"))
    plan = planned.select("conv_id", "audit")
    rows = rows.unionByName(plan, allowMissingColumns=True).withColumn("step", F.col("audit").isNull())
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "step", *IN_ORDER[1:])
    kinds = pa.schema({"conv_id": pa.int64(), "role": pa.string(), "text": pa.string()})

    def task(batches):
        edits, state, conv_id, out = iter(""), START, None, []

        def until_row():
            """Insert what comes before the next row, and return that row's edit."""
            nonlocal state
            for edit in edits:
                if edit != INSERT:
                    return edit
                speaker, state = NEXT[state]
                out.append({"conv_id": conv_id, "role": SPEAKERS[speaker], "text": ""})

        for batch in batches:
            for audit, here, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is not None:
                    until_row()
                    edits, state, conv_id = iter(audit), START, here
                    continue
                edit = until_row()
                if edit == KEEP and role[0] == "s":
                    state = SYSTEM
                elif edit != DELETE:
                    speaker, state = NEXT[state]
                    role = role if edit == KEEP else SPEAKERS[speaker]
                if edit != DELETE:
                    out.append({"conv_id": conv_id, "role": role, "text": text})
            yield pa.RecordBatch.from_pylist(out, schema=kinds)
            out.clear()
        until_row()
        yield pa.RecordBatch.from_pylist(out, schema=kinds)
        release_memory()

    return rows.select("audit", "conv_id", "role", "text").mapInArrow(task, "conv_id long, role string, text string")


def text_digests(turns: DataFrame) -> DataFrame:
    """`conv_id` and `sha256` of the lines `role:text` of every conversation in `repaired` turns."""
    kinds = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})

    def task(batches):
        digest, current = None, None
        for batch in chain(batches, [None]):
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)) if batch else [None]:
                if digest and (row is None or row[0] != current):
                    done.append({"conv_id": current, "sha256": digest.hexdigest()})
                    digest = None
                if row is None:
                    break
                line = f"{row[1]}:{row[2]}".encode()
                if digest:
                    digest.update(b"\n" + line)
                else:
                    current, digest = row[0], sha256(line)
            yield pa.RecordBatch.from_pylist(done, schema=kinds)

    return turns.mapInArrow(task, "conv_id long, sha256 string")
