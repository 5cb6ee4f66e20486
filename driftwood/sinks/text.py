"""Text outputs: line files and printing to standard output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one line per row of ``column`` as text files under ``path``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def print_lines(df: DataFrame, column: str = "value", limit: int = 20) -> None:
    """Print the first ``limit`` rows of ``column`` to the driver's standard output.

    It is a preview: :func:`write_lines` delivers all rows.
    """
    for row in df.select(F.col(column).cast("string")).limit(limit).collect():
        print(row[0])
