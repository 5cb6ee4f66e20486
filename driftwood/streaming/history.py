"""What the micro-batches of a stream add up to, at a cost that hardly grows with their number.

Every batch writes one Parquet folder. The n-th batch's folder holds the sum of as many batches,
up to and including it, as the largest power of two that divides n: 12 holds 9 to 12. So what
came before any batch adds up from the folders of at most log2(n) earlier ones, whose names
follow from n; nothing is listed, locked or deleted. A replayed batch reads the same folders and
replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from driftwood.streaming.runner import exists, subfolders


class History:
    """The merged rows of all batches of the queries that write to ``path``.

    ``merge`` takes the rows of several batches and returns what they add up to, with the same
    columns; merging merged rows again must change nothing but their number.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path, merge

    def _folders(self, query: str, last: int, first: int = 0) -> Iterator[str]:
        """Folders that together hold the batches after ``first`` up to ``last``."""
        while last > first:
            yield f"{self.path}/{query}/{last:012d}"
            last -= last & -last

    def before(self, batch_id: str) -> DataFrame | None:
        """The rows of all earlier batches of the query, merged in part; None for its first batch."""
        query, _, number = batch_id.rpartition("-")
        folders = list(self._folders(query, int(number)))
        return self.spark.read.parquet(*folders) if folders else None

    def add(self, batch_id: str, rows: DataFrame) -> None:
        """Record a batch, also if it has no rows."""
        query, _, number = batch_id.rpartition("-")
        last = int(number) + 1
        others = list(self._folders(query, last - 1, last - (last & -last)))
        if others:
            rows = rows.unionByName(self.spark.read.parquet(*others))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/{query}/{last:012d}")

    def total(self) -> DataFrame | None:
        """What all batches of all queries add up to; None before the first."""
        folders: list[str] = []
        for query in subfolders(self.spark, self.path):
            numbers = sorted(map(int, subfolders(self.spark, f"{self.path}/{query}")), reverse=True)
            written = (n for n in numbers if exists(self.spark, f"{self.path}/{query}/{n:012d}/_SUCCESS"))
            folders += self._folders(query, next(written, 0))
        return self.merge(self.spark.read.parquet(*folders)) if folders else None
