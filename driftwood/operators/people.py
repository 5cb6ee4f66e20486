"""Person records: the adult filter, name projection, rendering and a caller's flat-map."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.render import person_line
from driftwood.session import ship_package

ADULT_AGE = 18


def adults(people: DataFrame, min_age: int = ADULT_AGE) -> DataFrame:
    """Rows with ``age >= min_age``; a NULL age is not an adult."""
    return people.where(F.col("age") >= min_age)


def names(people: DataFrame) -> DataFrame:
    """The ``name`` column, unchanged."""
    return people.select("name")


def as_text(people: DataFrame) -> DataFrame:
    """``Person{name='NAME', age=AGE}`` per row, as column ``line``."""
    return people.select(person_line(F.col("name"), F.col("age")).alias("line"))


def keep_where(rows: DataFrame, column: str, predicate: Callable[[object], bool]) -> DataFrame:
    """Rows whose ``column`` passes a caller's own Python predicate.

    Prefer a column expression (``adults`` is one) whenever the test can be written in
    SQL; this runs the caller's function on executors, an Arrow batch at a time. A NULL
    value is offered to the predicate as None; rows for which it returns a false value
    are dropped.
    """

    ship_package(rows.sparkSession)

    @F.pandas_udf(T.BooleanType())
    def passes(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(predicate(None if pd.isna(v) else v))).astype(bool)

    return rows.where(passes(F.col(column)))


def split_on_hash(name: str) -> list[str]:
    """Pieces of a name split on every ``#``, empty pieces kept."""
    return name.split("#")


def flat_map(
    rows: DataFrame,
    column: str,
    fn: Callable[[str], list],
    output: T.StructType,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a caller's one-to-many Python function to ``column``, Arrow batch at a time.

    Each input value yields one output row per element ``fn`` returns, with its 0-based
    ``piece_no``; ``keep`` columns are copied alongside. A NULL value or an empty list yields no rows.
    The output schema is declared by the caller: ``keep`` columns, then ``piece_no`` and
    the element column named by the last field of ``output``.
    """
    piece = output.fields[-1].name

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[pdf[column].notna()]
            pieces = pdf[column].map(fn)
            pieces = pieces[pieces.map(len) > 0]
            out = pdf.loc[pieces.index, list(keep)].assign(**{piece: pieces}).explode(piece, ignore_index=False)
            out["piece_no"] = out.groupby(level=0).cumcount().astype("int32")
            yield out.reset_index(drop=True)[[*keep, "piece_no", piece]]

    ship_package(rows.sparkSession)
    return rows.select(*dict.fromkeys([*keep, column])).mapInPandas(run, output)


NAME_PIECES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("piece_no", T.IntegerType()),
        T.StructField("piece", T.StringType()),
    ]
)
