"""Tables that grow by small changes, which are merged when the table is read."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity.sources.storage import log_entries, record

MOST_CHANGES = 50


class ChangeTable:
    """A base and the changes since, each in a folder of its own.

    ``merge`` combines rows of the same key, whichever parts they come from,
    and may be applied to its own result: sums add up, of versions the latest
    stays.  A change is written once and never again, whatever the size of the
    table.  After ``most_changes`` of them the merged table becomes the new
    base, so reading stays cheap.

    Parts count once the log names them.  Each change has a number; one that
    the log has already is not written again, so a repeated batch changes
    nothing.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame], most_changes: int = MOST_CHANGES):
        self.spark, self.folder, self.merge, self.most_changes = spark, folder, merge, most_changes

    def _parts(self) -> tuple[list[str], list[str]]:
        """Folders of the newest base, if any, and of the changes after it."""
        log = log_entries(self.spark, self.folder)
        base = max((e for e in log if e.key == "base"), key=lambda e: (e.sequence, e.committed_ns), default=None)
        changes = {e.sequence: e.path for e in log if e.key == "change" and (base is None or e.sequence > base.sequence)}
        return [base.path] if base else [], list(changes.values())

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        path = f"{self.folder}/data/{kind}-{number}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        record(self.spark, self.folder, path, kind, number)

    def holds(self, number: int) -> bool:
        return any(e.sequence >= number for e in log_entries(self.spark, self.folder))

    def next_number(self) -> int:
        return max((e.sequence for e in log_entries(self.spark, self.folder)), default=-1) + 1

    def append(self, rows: DataFrame, number: int) -> None:
        """Add ``rows`` as change ``number``, unless it or a later one is there."""
        if self.holds(number):
            return
        self._write(rows, number, "change")
        if len(self._parts()[1]) >= self.most_changes:
            self._write(self.read(), number, "base")

    def read(self) -> DataFrame | None:
        """The merged table, or None when nothing was added yet."""
        base, changes = self._parts()
        return self.merge(self.spark.read.parquet(*base, *changes)) if base or changes else None


def summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Rows of equal ``keys`` become one with the sums of all other columns."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def latest(*keys: str, by: tuple[str, ...]) -> Callable[[DataFrame], DataFrame]:
    """Of rows with equal ``keys`` the greatest stays, compared by the columns ``by`` in order."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [*by, *[c for c in rows.columns if c not in keys and c not in by]]
        found = rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("newest"))
        return found.select(*[c if c in keys else F.col(f"newest.{c}").alias(c) for c in rows.columns])
    return merge
