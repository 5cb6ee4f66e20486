"""Person records: filter, projection, rendering, caller functions and JSON publishing."""

from __future__ import annotations
from driftwood.operators import people as P
from driftwood.schemas import PERSON_SCHEMA
from driftwood.sources.records import from_records

# The three records of the original examples, plus boundary ages and NULLs.
RECORDS = [("Fred", 35), ("Wilma", 35), ("Pebbles", 2), ("Teen", 17), ("Adult", 18), ("NoAge", None),
           (None, 40), (" Ann#Lee ", 30), ("", 19), ("#a##", 50), ("O'Neil", 20)]


def people(spark):
    return from_records(spark, RECORDS, PERSON_SCHEMA)


def test_adults_drop_minors_and_null_ages(spark):
    got = sorted(r["name"] or "" for r in P.adults(people(spark)).collect())
    assert got == sorted(["Fred", "Wilma", "Adult", "", " Ann#Lee ", "", "#a##", "O'Neil"])


def test_person_text(spark):
    got = {r["line"] for r in P.as_text(people(spark)).collect()}
    assert "Person{name='Fred', age=35}" in got
    assert "Person{name='NoAge', age=null}" in got
    assert "Person{name='null', age=40}" in got
    assert "Person{name='O'Neil', age=20}" in got


def test_flat_map_split_on_hash(spark):
    got = sorted(
        (r["name"], r["piece_no"], r["piece"])
        for r in P.flat_map(P.adults(people(spark)), "name", P.split_on_hash, P.NAME_PIECES, keep=("name",)).collect()
    )
    assert (" Ann#Lee ", 0, " Ann") in got and (" Ann#Lee ", 1, "Lee ") in got
    assert [g for g in got if g[0] == "#a##"] == [("#a##", 0, ""), ("#a##", 1, "a"), ("#a##", 2, ""), ("#a##", 3, "")]
    assert ("", 0, "") in got
    assert all(g[0] is not None for g in got)


def test_records_from_a_frame_are_cast(spark):
    raw = spark.createDataFrame([("x", "7"), (None, None)], "name string, age string")
    got = from_records(spark, raw, PERSON_SCHEMA)
    assert got.schema == PERSON_SCHEMA and got.count() == 2


def test_command_line_lists_every_job():
    from driftwood.__main__ import jobs

    names = set(jobs())
    assert {"word_totals", "cdc_net_changes", "filter_adults", "events_lateness_report"} <= names
    assert len(names) >= 55


def test_caller_predicate_matches_column_filter(spark):
    rows = people(spark)
    got = P.keep_where(rows, "age", lambda age: age is not None and age >= 18)
    want = P.adults(rows)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_python_operators_work_where_executors_lack_the_package(tmp_path):
    """Run from a folder where worker processes cannot import the package by themselves."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from driftwood.operators import people as P
from driftwood.schemas import PERSON_SCHEMA
from driftwood.sources.records import from_records
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
spark = builder.getOrCreate()
if not spark.conf.get("spark.checkpoint.dir", None):
    spark.conf.set("spark.checkpoint.dir", {str(tmp_path / "checkpoints")!r})
rows = from_records(spark, [("a#b", 30)], PERSON_SCHEMA)
print("PIECES", P.flat_map(rows, "name", P.split_on_hash, P.NAME_PIECES, keep=("name",)).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=300)
    assert "PIECES 2" in out.stdout, out.stderr[-2000:]


def test_command_line_list_and_explain(capsys, spark):
    from driftwood.__main__ import main
    from tests.conftest import data_dir

    main(["--list"])
    listed = capsys.readouterr().out
    assert "word_totals" in listed and "Occurrences of every word" in listed
    main(["word_totals", data_dir("sf0.001"), "--explain"])
    assert "Physical Plan" in capsys.readouterr().out
