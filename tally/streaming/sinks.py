"""Idempotent per-batch sinks for ``foreachBatch``.

Each micro-batch is written to its own ``batch_id=<n>`` folder (overwrite, so a
replayed batch replaces its own earlier attempt).  :class:`UpsertLog` keeps a
keyed result current under update output mode without a table format that
supports MERGE: the current table is the newest row per key.
:class:`IncrementLog` keeps additive totals: the current table is their sum per
key.  :class:`AppendLog` keeps appended rows.  :class:`SnapshotTable` replaces a
small table with each batch (for complete-mode results such as a top-k).

Every ``FOLD_EVERY`` batches the logs fold their batches together into one
``folded=<n>`` folder, so reading doesn't slow down as a stream grows old.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.storage import committed_children, remove_folder

FOLD_EVERY = 100


def _numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    return sorted(int(name.removeprefix(prefix)) for name in committed_children(spark, path, prefix))


class _BatchLog:
    def __init__(self, path: str, keys: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._written: list[str] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # That this batch began means that all before it are committed.
        if batch_id and batch_id % FOLD_EVERY == 0:
            self._fold(batch.sparkSession, batch_id - 1)
        self._put(batch, f"{self.path}/batch_id={batch_id}")

    def _put(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self._written.append(folder)

    def _since(self, spark: SparkSession, fold: int | None, upto: float = float("inf")) -> DataFrame | None:
        """The rows of all batches after ``fold``, with their batch_id."""
        later = [n for n in _numbers(spark, self.path, "batch_id=") if (fold is None or n > fold) and n <= upto]
        if not later:
            return None
        return spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch_id={n}" for n in later])

    def _rows(self, spark: SparkSession, folds: list[int], upto: float = float("inf")) -> DataFrame | None:
        later = self._since(spark, folds[-1] if folds else None, upto)
        kept = [f"{self.path}/folded={n}" for n in (folds if self._apart else folds[-1:])]
        if not kept:
            return later
        folded = spark.read.parquet(*kept)
        return folded if later is None else folded.unionByName(later)

    # Whether a fold holds only the batches since the one before it.
    _apart = False

    def _fold(self, spark: SparkSession, upto: int) -> None:
        folds = _numbers(spark, self.path, "folded=")
        if folds and folds[-1] >= upto:
            return
        rows = self._since(spark, folds[-1] if folds else None, upto) if self._apart else self._rows(spark, folds, upto)
        if rows is None:
            return
        known = set(self._written)
        self._put(self._merged(rows), f"{self.path}/folded={upto}")
        # Folders of this run that the fold before already replaced; readers may still hold the later ones.
        if folds:
            old = [f"batch_id={n}" for n in range(folds[-1] + 1)] + [f"folded={n}" for n in folds[:-1] if not self._apart]
            for folder in known.intersection(f"{self.path}/{name}" for name in old):
                remove_folder(spark, folder)
                self._written.remove(folder)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _all(self, spark: SparkSession) -> DataFrame:
        rows = self._rows(spark, _numbers(spark, self.path, "folded="))
        return rows if rows is not None else spark.read.parquet(self.path)


class UpsertLog(_BatchLog):
    """The newest row per key (a two-phase aggregate; no sort of the log)."""

    def _merged(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
        return newest.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame:
        return self._merged(self._all(spark)).drop("batch_id")


class IncrementLog(_BatchLog):
    """Additive per-key totals kept as per-batch increments (idempotent on replay)."""

    def _merged(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in values], F.max("batch_id").alias("batch_id"))

    def current(self, spark: SparkSession) -> DataFrame:
        return self._merged(self._all(spark)).drop("batch_id")


class AppendLog(_BatchLog):
    """Rows appended batch by batch."""

    _apart = True

    def current(self, spark: SparkSession) -> DataFrame:
        return self._all(spark).drop("batch_id")


class SnapshotTable:
    """A table that each batch writes anew; the newest complete one counts, and older ones of the same run go."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def write(self, table: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/batch_id={batch_id}"
        table.write.mode("overwrite").parquet(folder)
        self._written.append(folder)
        if len(self._written) > FOLD_EVERY:
            remove_folder(table.sparkSession, self._written.pop(0))

    def current(self, spark: SparkSession) -> DataFrame:
        # By folder, not by row: the newest snapshot may be empty.
        return spark.read.parquet(f"{self.path}/batch_id={_numbers(spark, self.path, 'batch_id=')[-1]}")
