"""The tree and its proofs against a plain recursive build."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from driftwood.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], place: int, folded: str) -> tuple[str, list[str], str]:
    """Root, siblings and folded root of one node, by plain lists."""
    siblings = []
    while len(nodes) > 1:
        first = place // 16 * 16
        run = nodes[first : first + 16]
        siblings += run[: place - first] + run[place - first + 1 :]
        folded = digest(*run[: place - first], folded, *run[place - first + 1 :])
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        place //= 16
    return nodes[0], siblings, folded


def now(row):
    """The text after every fifth row lost its capitals."""
    return row[4].lower() if row[4] and row[0] % 5 == 0 else row[4]


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: row[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subroots = [climb([leaf(row) for row in groups[name]], 0, "")[0] for name in names]
    out = {}
    for number, name in enumerate(names):
        leaves = [leaf(row) for row in groups[name]]
        for place, row in enumerate(groups[name]):
            subroot, low, folded = climb(leaves, place, leaf((*row[:4], now(row))))
            root, high, folded = climb(subroots, number, folded)
            out[row[0]] = (leaves[place], subroot, root, digest(*low, *high), folded, folded == root)
    return out


def made_up(sizes: dict):
    texts = ["Some Text", "", None, "ÀB\nC", "plain"]
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i * 7 % 1009 + 1000 * (i // 1009), source, None if i % 11 == 0 else "en", i % 5 or None, texts[i % 5]))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {"a": 16},
        {"a": 17, None: 1},
        {"web": 300, "B": 1, "é": 33, "": 2, None: 18},
        {f"s{i}": 1 + i % 3 for i in range(40)},
    ],
)
def test_proofs_equal_a_plain_build(spark, sizes):
    rows = made_up(sizes)
    docs = spark.createDataFrame([(*row, now(row)) for row in rows], SCHEMA + ", now string").repartition(3)
    found = merkle.manifest(docs, "doc_id", "source", ["doc_id", "source", "lang", "n_chars", "text"], {"text": "now"})
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected(rows)


def test_empty_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([(None, None, "x"), (1, None, "x"), (1, None, "x"), (1, None, "y")], "key long, group string, text string")
    rows = rows.withColumn("leaf", merkle.row_digest("key", "text"))
    found = merkle.proofs(rows.withColumn("present", F.col("leaf"))).collect()
    assert sorted((row.key is None, row.key) for row in found if row.folded_root == row.root) == [(False, 1)] * 3 + [(True, None)]
    assert merkle.proofs(rows.limit(0).withColumn("present", F.col("leaf"))).count() == 0
